"""Complete jobs. Each is a function of ``(spark, folder)`` returning a DataFrame."""
