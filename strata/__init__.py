"""strata: incremental ingestion and slowly changing dimensions on Spark.

The library loads staged CSV files and JSON API payloads into raw tables with
lineage, flattens semi-structured records, maintains type 2 history, flagged
(current-row) history and type 1 latest-state tables, and answers lookup,
audit and validation queries over them.

Layout:

* ``strata.functions``  column-level helpers (CSV line splitting, JSON checks,
  null-safe change predicates, sentinels, time zones)
* ``strata.sources``    readers for staged files, raw tables and HTTP sources
* ``strata.operators``  DataFrame -> DataFrame operators (history, merge, audit)
* ``strata.plans``      jobs that read tables, run operators and write tables
  with durable progress
* ``strata.streaming``  Structured Streaming front-ends for the same jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
