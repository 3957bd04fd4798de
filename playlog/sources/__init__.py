"""Readers, writers and storage layout of the snapshot log and the session table."""
