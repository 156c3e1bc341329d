"""Incremental processing with Structured Streaming.

Each function processes all available data, updates its tables, and returns. Calling it again with
the same checkpoint resumes from there. No watermarks are used, so late data is never dropped.
"""
