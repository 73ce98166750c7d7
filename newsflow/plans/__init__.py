"""End-to-end batch jobs and reports. Each takes ``(spark, data_dir, ...)``."""
