"""Batch jobs.

Each module contains the jobs for one subject area, except for a few modules of shared
transformations and ``statements``, which handles ad-hoc changes.

Every job is called as ``job(spark, source, **options)`` and returns a DataFrame. ``source`` is a
``Database``, or a directory of extracts if the location of the output tables doesn't matter.

Where a job's result can be expressed in SQL, ``sql/<job>.sql`` provides a DuckDB reference query
written for clarity rather than performance. The tests compare each job against its reference query.
"""
