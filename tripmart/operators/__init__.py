"""General-purpose DataFrame operations that Spark lacks, designed for large and skewed data."""
