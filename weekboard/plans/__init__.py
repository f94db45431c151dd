"""Batch jobs.

Every job takes a SparkSession and the directory of input tables and returns a DataFrame. Jobs that
write output also take ``output_dir``; if it is omitted, they write to a temporary directory that
exists for the lifetime of the process.
"""
