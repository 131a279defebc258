"""Batch jobs over a folder of input tables.

Every job takes ``(spark, folder, ...)``: ``folder`` holds the input tables as
``<name>.parquet``. Jobs that land a table write it under the session's shared
folder (``spark.checkpoint.dir``) unless an output path is given, and return
the written table read back.
"""
