"""Column expressions composed of Spark built-in functions. Invalid input returns null instead of raising."""
