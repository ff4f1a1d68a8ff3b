"""Column expressions: identifier and number cleaning, payload JSON checks."""
