"""Batch jobs, grouped by subject area.

Each job is a function that takes DataFrames and threshold arguments. A matching entry point takes
``(spark, data_dir)`` and runs it with default settings on the tables in that directory. If the job
writes output, the entry point also accepts an ``output_dir``, where a rerun resumes or overwrites
the previous run. It defaults to a new directory under ``spark.checkpoint.dir``.
"""
