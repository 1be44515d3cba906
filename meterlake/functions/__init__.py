"""Column expressions: code decoders, cleaning rules, keys and calendar."""
