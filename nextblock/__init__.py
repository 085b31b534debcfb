"""Spark analytics for Bitcoin next-block feeds.

Loads landed NDJSON envelopes and block snapshots into raw tables,
deduplicates them (last load wins), flattens projected-block deltas into
typed transaction facts, and builds summaries, dashboard figures, delivery
checks and data tests, in batch or with Structured Streaming.
"""
