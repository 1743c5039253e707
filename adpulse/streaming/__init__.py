"""Structured Streaming jobs: notification delivery, table upserts and hourly counts."""
