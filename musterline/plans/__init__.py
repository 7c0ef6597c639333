"""Batch jobs that refresh membership, deliver its changes and maintain its tables.

Jobs treat the tables in ``data_dir`` as read-only. Output is written to ``work_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
