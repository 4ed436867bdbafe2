"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Every job upserts absolute values by key, never increments, so replaying a batch after a restart is
idempotent. No watermarks are used, because late data must always be processed.
"""
