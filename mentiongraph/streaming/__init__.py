"""Structured Streaming versions of the jobs.

Feeds and the till stream are read with ``readStream`` from a landing folder of parquet files.
A batch takes all files that have landed since the last one, so rows of one batch may come in any order. Every job writes through
``foreachBatch`` into a per-batch folder (``batch_id=N``) with overwrite: a micro-batch that is
replayed after a failure rewrites its own folder, so sinks are exactly-once, and progress is
recorded in the query's checkpoint. State that must outlive a batch (open sessions, the
dedupe horizon) is a versioned table in the same shared folder, one version per batch.
"""
