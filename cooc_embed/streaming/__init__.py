"""Structured Streaming jobs over the line feed.

The feed is read with the declared corpus_lines schema.  A stateful operator
keyed by (file_id, line_no) keeps, in Spark's checkpointed state store, the copy
of each line that currently wins and emits a change record whenever the winner
changes.  A ``foreachBatch`` sink writes each micro-batch's changes (and the
token-count deltas they imply) under the batch id, so a batch replayed after a
restart overwrites its own output instead of counting twice.
"""
