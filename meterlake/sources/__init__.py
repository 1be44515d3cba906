"""Sources and sinks: landing scans and stored layer tables."""
