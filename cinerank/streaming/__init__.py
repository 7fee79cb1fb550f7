"""Structured Streaming jobs over the raw rating log.

Every job reads the log with ``readStream``, checkpoints to a shared folder
and writes its results so that a retried or resumed micro-batch never adds or
loses rows: either through Spark's exactly-once file sink, or by writing each
micro-batch into a folder named by its batch id (a retry overwrites the same
folder) and resolving versions per key on read.
"""
