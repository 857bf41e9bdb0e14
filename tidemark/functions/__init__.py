"""Column-to-column expressions built from ``pyspark.sql.functions``."""
