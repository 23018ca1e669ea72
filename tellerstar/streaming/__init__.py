"""Structured Streaming jobs that read the feeds and the landing directory.

Messages may be duplicated or arrive arbitrarily late, so no job uses a watermark. No messages are dropped,
and results are independent of delivery order, batch sizes and restarts.
"""
