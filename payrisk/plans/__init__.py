"""Jobs: operators composed over the payment tables, one function per job.

Every job takes ``(spark, root)`` where ``root`` is a folder holding the
tables as ``<name>.parquet``, and returns a DataFrame.
"""
