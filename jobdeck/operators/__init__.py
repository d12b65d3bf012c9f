"""General-purpose DataFrame operators that return exact results and preserve parallelism on skewed data."""
