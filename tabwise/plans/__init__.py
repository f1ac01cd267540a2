"""Finished jobs: one function per question, each ``(spark, data_dir) -> DataFrame``."""
