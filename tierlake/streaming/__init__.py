"""Structured Streaming jobs for each layer, with exactly-once processing across restarts.

No job sets a watermark. Rows can arrive months late and must still be processed, so state is kept indefinitely.
"""
