"""Structured Streaming forms of the incremental jobs.

Sinks are written per micro-batch into ``batch=<id>`` partitions with
dynamic partition overwrite, so a batch replayed after a failure replaces
its own output instead of appending it twice; the checkpoint records which
batches are committed.  Readers take the latest value per key.
"""
