"""Clean messy retail order exports and analyse them with Spark DataFrame jobs.

Subpackages: ``functions`` (column rules), ``operators`` (generic DataFrame
operators), ``sources`` (readers and writers), ``plans`` (the retail jobs,
each ``job(spark, data_dir) -> DataFrame``) and ``streaming`` (jobs over
arriving files).
"""
