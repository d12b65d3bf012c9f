"""Column expressions that use Spark's built-in functions. None depends on ANSI mode or the session time zone."""
