"""Structured Streaming jobs over landing folders.

Every sink is keyed by micro-batch id: a batch writes its output under
``<sink>/batch_id=<id>`` with overwrite, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it.  With the
checkpoint this gives exactly-once results.  Running aggregates are kept in
Spark's state store and published as an update log (only the groups a batch
changed); the current value of a group is its row from the latest batch.
"""
