"""Structured Streaming jobs.

Each job processes the files available in its input table and returns its result table.
When rerun with the same ``output_dir``, it resumes from its checkpoint.
"""
