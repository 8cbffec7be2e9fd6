"""starloom: a Spark-native warehouse for a B2B/B2C marketplace.

Raw order extracts and web access logs become a star schema: type-2 slowly
changing dimensions, a calendar, sales facts joined to the dimension version
valid at order time, parsed web logs, data-quality reports, audited loads and
sales and traffic reports.  Every job is a DataFrame plan; Catalyst and AQE
choose the physical strategy.

Layout:

* ``sources``   -- typed readers and writers for the raw tables and log files,
  and the versioned table store that publishes warehouse tables atomically.
* ``functions`` -- column expressions (calendar parts, log parsing pieces,
  address and time formatting).
* ``operators`` -- DataFrame -> DataFrame building blocks (order pricing,
  surrogate keys, SCD2 merge, point-in-time lookup, quality checks, log
  parsing, sessionization, sketches).
* ``plans``     -- the jobs and reports, each a function of
  ``(spark, source_dir)`` that reads the raw tables and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the log and fact loads.
"""

__version__ = "0.1.0"
