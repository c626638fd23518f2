"""End-to-end jobs.  Each job is a function of ``(spark, tables_dir)`` that reads the tables it
needs from ``tables_dir`` and returns its result as a DataFrame."""
