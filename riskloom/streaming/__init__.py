"""Structured Streaming jobs.

``start_*`` functions start a job and return its ``StreamingQuery``. Functions that take
``(spark, data_dir)`` run a job over the standard tables in ``data_dir`` and return its output.
"""
