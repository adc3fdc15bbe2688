"""placelens: review analytics for a local-business directory, on Spark.

The library turns raw place and review feeds into cleaned, deduplicated
tables, scores review sentiment, builds monthly, yearly and lifetime
rollups, checks data quality and answers search, facet, ranking and trend
queries.  Every operator is a DataFrame -> DataFrame function built from
Spark SQL expressions, so Catalyst plans the work and Spark distributes it.

Sub-packages:

* ``functions``  column expressions (text cleaning, ZIP and city parsing,
  hours encoding, exact half-up rounding, ranking helpers)
* ``sources``    feed parsing, landing, mapping documents, table IO, JDBC
* ``operators``  places, reviews, sentiment, rollups, quality checks,
  profiling, taxonomy and serving queries
* ``plans``      end-to-end batch jobs (silver, gold, upserts) and the
  runnable jobs that read a folder of raw tables
* ``streaming``  incremental review ingestion with Structured Streaming
"""

__version__ = "0.1.0"
