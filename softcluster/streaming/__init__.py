"""Structured Streaming jobs: ingesting lines, scoring readings, merging change feeds.

Every job reads a folder of arriving Parquet files with ``readStream`` and
handles each micro-batch in ``foreachBatch``.  A batch writes its results as
``<table>/batch_id=<n>`` folders that are renamed into place whole, and a
replayed batch (after a restart) finds its folders already there and writes
nothing twice.  Together with the query checkpoint this gives exactly-once
tables without a transactional table format.
"""
