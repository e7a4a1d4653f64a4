"""Structured Streaming jobs: continuous refine, landing and monitoring counts.

Every job keeps its progress (source offsets) and its per-key or per-day state
in Spark's checkpoint, and writes results through ``foreachBatch`` into an
upsert log partitioned by micro-batch id.  A replayed micro-batch overwrites
its own partition, so a restart after a stop never applies a batch twice;
readers merge the log (latest entry per key wins).
"""
