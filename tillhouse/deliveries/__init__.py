"""Line-level validation of source files before ingestion.

This package operates on a DataFrame of lines: ``source_name``, ``file_name``, ``line_no`` and ``line_text``.
Lines are validated independently, so a malformed line cannot affect the next and large files can be split across tasks.
"""
