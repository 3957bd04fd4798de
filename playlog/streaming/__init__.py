"""Structured Streaming versions of ingest, alerts, streaks, the live board and sessions."""
