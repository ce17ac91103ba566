"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and a directory for its checkpoint and tables. Restarting the
same job with the same directory resumes it without data loss or duplicates.
"""
