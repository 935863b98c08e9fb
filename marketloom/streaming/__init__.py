"""Streaming jobs that incrementally update stored tables as files arrive.

No job uses a watermark, because rows can arrive months late and must not be dropped. Every write
is an upsert of absolute values, so replaying a batch after a restart is idempotent.
"""
