"""logroute: turn raw app logs and database change feeds into clean warehouse topics and tables.

The package is organised by layer:

* ``functions`` – column expressions (strict JSON parsing, typed field extraction,
  field rewriting, calendar days) that stay inside the JVM.
* ``sources``   – readers and writers at the edges: raw tables, topics kept as
  Kafka topics or folders, the daily raw archive and JDBC.
* ``operators`` – DataFrame → DataFrame steps of the log job and the change job.
* ``plans``     – the batch jobs and reports built from the operators.
* ``streaming`` – the same jobs as checkpointed Structured Streaming queries.
* ``jobs``      – one entry point per query over a folder of raw tables.
"""

__version__ = "0.1.0"
