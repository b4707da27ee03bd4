"""Structured Streaming jobs that validate, deduplicate and merge rows as they arrive.

No job uses a watermark: files can arrive days late and changes can be backdated by months, and late
data must never be dropped. Results are independent of arrival order and micro-batch boundaries.
"""
