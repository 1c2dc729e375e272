"""Structured Streaming jobs over the request log and the catalogue feed.

Every job is a function of ``(spark, data_dir)`` that also accepts ``output_dir`` and
``files_per_batch``. It processes all available log files, stops, and returns the current state of
its table. Rerunning with the same ``output_dir`` resumes from the checkpoint. There are no
watermarks, because late data must never be dropped: it updates previously committed results.

The ``sql`` folder holds DuckDB reference queries for the expected final output of most jobs.
"""
