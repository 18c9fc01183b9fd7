"""Structured Streaming jobs that update tables as journal lines, changes and workbooks arrive.

None uses a watermark, because late-arriving accounting data must never be dropped.
"""
