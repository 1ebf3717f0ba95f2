"""Structured Streaming jobs that update stored tables incrementally.

Late rows are never dropped, so there is no watermark. State per site and day is therefore kept in partitioned
tables rather than in the state store, where it would grow without bound. Batch writes are idempotent, so
restarting from a checkpoint neither loses nor duplicates data.
"""
