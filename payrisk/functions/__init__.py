"""Column expressions for row-level billing rules."""
