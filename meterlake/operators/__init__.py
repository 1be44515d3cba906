"""DataFrame operators: relational, metrics, incremental, quality and audit."""
