"""End-to-end jobs over a folder of raw tables; each takes ``(spark, root)``."""
