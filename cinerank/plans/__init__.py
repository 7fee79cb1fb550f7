"""Batch jobs and request feeds.

Every public function here with the signature ``(spark, data_dir)`` reads the
stored tables from ``data_dir`` (one ``<table>.parquet`` per table) and returns
one result DataFrame.  Jobs that also write tables take an ``out_dir``; when it
is not given they write to a fresh folder under the session's shared output
location (see ``cinerank.session``).
"""
