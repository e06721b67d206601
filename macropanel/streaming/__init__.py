"""Structured Streaming jobs that update results incrementally as responses and observations arrive.

The service revises historical years and data can arrive months late, so no job sets a watermark.
Results are independent of batch boundaries, arrival order, duplicate deliveries and restarts.
"""
