"""Structured Streaming jobs that update tables incrementally.

Ticks can arrive arbitrarily late and still change the result, so no watermark could safely evict operator state. These
jobs keep their state in the target tables instead, and each micro-batch reads only its own symbols and time range.
Batch writes are idempotent, which together with checkpointing gives exactly-once results.
"""
