"""Structured Streaming jobs that incrementally update stored tables as files arrive in a source directory.

Late data is never dropped, so there are no watermarks. By default a job processes all available data, stops and
returns its table. Rerunning it with the same `output_dir` resumes from its checkpoint. See `TriggerConfig` to keep
it running.
"""
