"""Structured Streaming versions of the incremental jobs.

Each job reads a table folder as a file stream, keeps its running state in
Spark's state store (checkpointed), and writes each micro-batch's changed rows
to a change log (:class:`ChangeLog`).  The current table is the latest row per
key in the log.  A stopped job restarts from its checkpoint: a batch that was
written but not yet committed is replayed and its write is skipped, so no row
is lost or counted twice.
"""
