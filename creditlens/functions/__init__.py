"""Column expressions used by the plans."""
