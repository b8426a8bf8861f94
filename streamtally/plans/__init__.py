"""Ready-made queries.  Each is a function of ``(spark, base_dir)`` that reads the
tables stored under ``base_dir`` and returns a DataFrame."""
