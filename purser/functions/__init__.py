"""Column expressions composed of built-in Spark functions, plus small helpers for Arrow batches."""
