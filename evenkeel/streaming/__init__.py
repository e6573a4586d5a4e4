"""Structured Streaming jobs over file sources.

The jobs use no watermarks, so late data is never dropped. Each job stores its checkpoint and
table in the same output folder, and its batch writes are idempotent.
"""
