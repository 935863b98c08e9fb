"""Column expressions shared by all jobs, implemented with Spark built-in functions."""
