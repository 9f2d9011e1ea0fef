"""Runnable jobs: ``job(spark, data_dir, ...)`` reads the bank tables of a folder and returns
the lazy result of one analysis. Reference SQL for a job sits beside it as ``<JOB>_SQL``."""
