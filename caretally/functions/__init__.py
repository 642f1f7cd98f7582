"""Column expressions. They use only built-in Spark functions, so they also work on streams."""
