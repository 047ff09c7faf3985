"""Column expressions composed of Spark built-in functions, usable in both batch and streaming queries."""
