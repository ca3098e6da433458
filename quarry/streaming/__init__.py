"""Structured Streaming jobs: each takes a streaming DataFrame and writes tables.

Progress lives in a checkpoint folder; every write is either an exactly-once
file sink or a ``foreachBatch`` write that replaces the partition of its own
micro-batch, so a batch replayed after a failure or restart writes the same
rows again instead of adding to them.
"""
