"""Column-level helpers shared by the operators (native Spark expressions)."""
