"""The school data jobs, each a declared pipeline over the raw tables.

Every public job function takes ``(spark, base)`` where ``base`` is the folder
holding the tables as ``<name>.parquet``, and returns a lazy DataFrame.  Jobs
that write output write it under the session's ``spark.checkpoint.dir`` and
return what they read back.
"""
