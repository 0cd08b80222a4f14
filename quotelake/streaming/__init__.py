"""Structured Streaming jobs over landed files.

Each job reads its input folder as a file stream and merges every
micro-batch into partitioned tables with ``foreachBatch``.  A merge recomputes
the touched partitions from the stored rows plus the batch and keeps winners
under a total order, so replaying a batch after a failure or a restart from
the checkpoint writes the same rows: results are exactly-once and late rows
are never dropped.
"""
