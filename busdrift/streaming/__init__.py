"""Structured Streaming jobs over poll files as they land.

Each job reads the landing folder as a file stream with the explicit poll schema and
does its work in ``foreachBatch``.  Every write of a batch is keyed by the batch id
(or replaces whole partitions), so replaying a batch after a failure, or restarting
from the checkpoint, changes nothing.
"""
