"""Structured Streaming jobs.

Event time in these jobs is exact per row: a row meets the largest event time
of rows that arrived before it (earlier micro-batches, then earlier rows of its
own batch).  Each micro-batch runs the batch operators under ``foreachBatch``,
seeded with what earlier batches recorded, and writes every output keyed by its
batch id, so a retried or restarted batch overwrites its own output.
"""
