"""Structured Streaming jobs over a directory of input tables.

Every job takes ``(spark, data_dir, out_dir, pace)`` and returns its result table once the query
terminates. Calling it again with the same ``out_dir`` resumes from its checkpoint.
"""
