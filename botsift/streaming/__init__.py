"""Structured Streaming jobs: raw lines and posts processed as they arrive, restart-safe.

Each job keeps its progress in a checkpoint folder and writes through ``foreachBatch`` with
writes keyed by the micro-batch id, so a batch replayed after a restart overwrites its own
output instead of adding to it.
"""
