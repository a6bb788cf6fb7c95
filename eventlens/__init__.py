"""Event analytics on Spark: web access logs, app clickstreams and kiosk voting.

The package is organised the way a Spark job is written:

* ``sources``   -- declared schemas, table readers (batch and streaming) and sinks;
* ``functions`` -- column expressions (UTF-8 repair, log-line grammar, JSON votes, time);
* ``operators`` -- DataFrame-to-DataFrame building blocks (parse, count, rank, join, check);
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``;
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
