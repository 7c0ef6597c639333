"""Streaming jobs that incrementally maintain stored tables.

Rows may be duplicated and arbitrarily late, so no job uses a watermark and no result depends on
arrival order. Rerunning a job with the same ``work_dir`` resumes it from its checkpoint.
"""
