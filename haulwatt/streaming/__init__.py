"""Structured Streaming jobs.

Each ``*_writer`` function takes any streaming DataFrame and an output folder, and returns a
checkpointed ``DataStreamWriter`` for the caller to start with a trigger of their choice. Each
``stream_*`` job runs such a writer over a stored table and returns the final result.
Rerunning a job with the same ``out_dir`` resumes from its checkpoint and processes newly added rows.
"""
