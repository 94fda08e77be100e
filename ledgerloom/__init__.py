"""ledgerloom: batch relational ETL, integrity checks, table maintenance and
reports for a small trading and services business, written as Spark
DataFrame jobs.

Layout:

* ``sources``   - declared schemas of the raw tables, readers and table sinks.
* ``functions`` - reusable column expressions (text keys, LIKE, money, formats).
* ``operators`` - generic building blocks: latest-per-key, integrity checks,
  set-based changes, dense keys, connected components, snapshots.
* ``plans``     - the business jobs (loads, reports, changes, checks), each
  a function of ``(spark, tables_dir, ...)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__all__ = ["session"]
