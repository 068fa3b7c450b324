"""Streaming jobs. Each stores its checkpoint and output under one path, processes all available data, and returns.

Rerunning a job with the same path resumes from its checkpoint without losing or duplicating rows.
"""
