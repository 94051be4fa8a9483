"""Structured Streaming jobs whose results are independent of micro-batch boundaries, arrival order and restarts.

No job sets a watermark: reviews arrive weeks late, and a single mistyped far-future date would advance
the watermark and cause every subsequent row to be dropped.
"""
