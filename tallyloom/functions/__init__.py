"""Column expressions. None of these trigger a Spark job or a shuffle."""
