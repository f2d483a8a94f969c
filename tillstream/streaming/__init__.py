"""Structured Streaming jobs over raw purchase lines.

Lines routinely arrive days late and out of order, and none may be dropped, so these jobs do not set
a watermark. Every job accepts a streaming DataFrame with a ``line`` column from any source.
"""
