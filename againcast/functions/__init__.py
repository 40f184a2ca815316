"""Column expressions for timestamps, JSON fields, features and confidence bands."""
