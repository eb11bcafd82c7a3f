"""Structured Streaming jobs that incrementally update persisted results.

Each job is a ``StreamJob`` that accepts any streaming DataFrame. The accompanying
``(spark, data_dir)`` functions run a job on an input table until all available data is processed or,
given a trigger ``interval`` such as '1 minute', until stopped. When rerun with the same
``output_dir``, they process only the files added since the previous run.
"""
