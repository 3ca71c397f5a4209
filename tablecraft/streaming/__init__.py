"""Structured Streaming versions of the incremental jobs.

Sources are the landing tables read as file streams; every query keeps its
progress (and any aggregation state) in a checkpoint below the session's
shared checkpoint folder.  Sinks write one folder per micro-batch with
overwrite semantics, so a batch replayed after a failure replaces its own
output instead of duplicating it.
"""
