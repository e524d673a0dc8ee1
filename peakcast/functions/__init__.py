"""Column expressions. Each takes columns and returns a column, and works in both batch and streaming queries."""
