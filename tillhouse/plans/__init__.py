"""Multi-step jobs that persist their results.

Each takes an `output_dir`, by default a new folder under `spark.checkpoint.dir`. Jobs are idempotent: rerunning one
with the same `output_dir`, even after an interruption, creates no duplicates.
"""
