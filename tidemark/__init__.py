"""tidemark: profile, clean and synchronise customer/account snapshots on Spark.

Full snapshots of customers and accounts arrive repeatedly. tidemark turns them
into a cleaned customer-account table, merges each snapshot into a keyed account
store with upserts and soft deletes, emits change records, summarises change
streams and profiles raw data quality. Every operator is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function built on the public
PySpark API, so jobs compose with ``df.transform`` and Catalyst plans them.

Layout:

- ``functions``: column expressions (state names, recoding, years, text).
- ``operators``: DataFrame operators (cleaning, joins, merges, profiling,
  approximate statistics, ordering within groups, graph components).
- ``sources`` / ``sinks``: readers and writers (Parquet tables, CSV, JSON, JDBC,
  catalog tables, partitioned layouts).
- ``plans``: end-to-end jobs over a folder of raw tables, one function per job,
  each taking ``(spark, root)`` and returning a DataFrame.
- ``streaming``: Structured Streaming jobs (change batches, digests, alerts,
  deduplication, snapshot ingestion).
"""

__version__ = "0.1.0"
