"""Incremental warehouse updates from live feeds, using Structured Streaming.

Orders can be corrected weeks later and late data must never be dropped, so no watermark could safely evict
state. State is therefore kept in date-partitioned warehouse tables, and each micro-batch (`increment`) reads and
writes only the partitions it affects. Every handler is idempotent and produces the same tables regardless of how
rows are batched or ordered, which gives exactly-once semantics when Spark replays a micro-batch after a failure.
"""
