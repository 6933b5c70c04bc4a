"""Column expressions shared by every job; all are built-in Spark expressions (no UDFs)."""
