"""End-to-end jobs over the tables; each takes ``(spark, data_dir)``."""
