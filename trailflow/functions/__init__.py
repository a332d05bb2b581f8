"""Column expressions using Spark built-in functions. All are independent of the session time zone and ANSI mode."""
