"""rulestream: rule-driven filtering and alerting over Spark DataFrames and streams.

Rules are data. A changelog table adds, replaces and deletes per-region metric
filters and per-scope alert rules; the jobs in this package replay those
changelogs against sensor data in batch, or apply them live in Structured
Streaming, without restarting anything when a rule changes.

Layout:
    sources    typed readers and writers of the five input tables, message parsing
    functions  Column builders: filter conditions, threshold checks, keys, windows
    operators  DataFrame -> DataFrame building blocks (changelog compaction,
               as-of joins, filtering, rule fan-out, window aggregation)
    plans      batch jobs over a folder of input tables
    streaming  live jobs built on readStream / foreachBatch
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
