"""Column expressions for text, search patterns and constraints, using only Spark built-ins."""
