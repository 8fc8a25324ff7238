"""Structured Streaming jobs over landed export lines.

Each keyed table is kept current with a stateful streaming aggregation (the
state store, checkpointed with the query, holds the newest row per key) whose
updates go to a change log: every micro-batch writes the rows it changed under
``batch_id=<n>``, replacing that folder.  A batch replayed after a failure
therefore rewrites the same folder instead of adding rows twice, and the
current table is the newest change per key.
"""
