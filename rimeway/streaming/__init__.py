"""Structured Streaming jobs that incrementally maintain stored tables.

Each job has a ``start_...`` function, which returns the running query, and a ``read_...`` function
for its table. Restarting with the same output directory resumes without data loss or duplicates.

Readings and reports can arrive weeks late and must still be processed, so no job sets a watermark.
State is kept on disk, either in RocksDB or in the job's own tables.
"""
