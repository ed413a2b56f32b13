"""eventide: analytics jobs on Spark DataFrames for event streams, logs and documents.

- ``eventide.sources``: declared table schemas, readers and parsers, sinks.
- ``eventide.functions``: column expressions (Java-compatible strings, numbers, geo, IPs).
- ``eventide.operators``: reusable DataFrame operators (blocked running folds, windows,
  buckets, change feeds, key/value replays, search, percentiles, timers, log slices).
- ``eventide.plans``: the jobs, one module per domain, each a function of
  ``(spark, data_folder)`` returning a DataFrame.
- ``eventide.streaming``: Structured Streaming patterns (idempotent micro-batch sinks,
  keyed state, ranking closed windows).
"""
