"""Structured Streaming jobs that incrementally update tables from the feeds.

Each job is called like a batch job. It processes new feed files in several micro-batches, then
stops and returns its table. When rerun with the same store, after a crash or once more files have
arrived, it resumes from its checkpoint with exactly-once semantics.

Rows may be out of order, duplicated or arbitrarily late, so no job sets a watermark.
"""
