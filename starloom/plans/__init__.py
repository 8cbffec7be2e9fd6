"""Jobs and reports.  Each public job is a function of ``(spark, source_dir)``
that reads the raw tables from ``source_dir`` and returns a DataFrame."""
