"""Runnable jobs: each reads raw tables from a folder and returns a DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per raw source. Jobs that load tables write them below
the shared folder named by ``spark.checkpoint.dir``.
"""
