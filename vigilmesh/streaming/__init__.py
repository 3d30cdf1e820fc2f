"""Structured Streaming jobs that update results incrementally as input files arrive.

Each job processes the available data and returns the current result. When called again with the
same ``output``, it resumes from its checkpoint. No job uses a watermark, so late rows are never
dropped.
"""
