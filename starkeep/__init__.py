"""starkeep: keep a sales star schema current from CSV exports and a message topic.

The library turns flat sales records into five dimension tables and one fact
table and keeps them current with last-arrival-wins upserts.  Every step is a
``DataFrame -> DataFrame`` function, so the same code serves batch backfills and
Structured Streaming micro-batches:

* ``sources``   -- read CSV export folders and the message topic (batch or stream)
* ``functions`` -- column expressions: strict casts, JSON encode/decode
* ``operators`` -- reusable relational operators: latest-per-key, upsert, numbering
* ``plans``     -- the sales star: typed view, star tables, audits and reports
* ``sinks``     -- topic publishing, per-batch Parquet upsert log, JDBC merge
* ``streaming`` -- the long-running jobs built from the pieces above
"""

__version__ = "0.1.0"
