"""Streaming table updates. Writes are idempotent, so replaying a micro-batch after a restart has no effect."""
