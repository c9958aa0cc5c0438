"""Structured Streaming jobs over the event feeds.

Each stream reads a feed folder incrementally and merges every micro-batch
into month-partitioned tables with ``foreachBatch``.  The state lives in
those tables (not in executor memory), merges are idempotent (latest
version wins, ids inserted once, aggregates recomputed for touched keys),
so a replayed batch changes nothing and a restart from the checkpoint
neither loses nor double counts rows.
"""
