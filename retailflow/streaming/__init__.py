"""Structured Streaming jobs: the outbox relay, keyed merges and live aggregates.

Every job reads a folder of Parquet files as a stream in bounded micro-batches,
keeps its progress in a checkpoint folder (the checkpoint commit is the
acknowledgement), and writes idempotently per batch id, so a replayed batch after
a failure or restart changes nothing.
"""
