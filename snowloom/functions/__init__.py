"""Column expressions for strict parsing of timestamps, numbers and CSV fields, and for text comparison."""
