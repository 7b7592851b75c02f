"""End-to-end jobs.  Each is a function ``(spark, tables_dir, ...)`` returning a
DataFrame, plus where needed a ``*_job`` variant that also writes its sinks."""
