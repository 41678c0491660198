"""Column expressions: parsing, keys and classifications."""
