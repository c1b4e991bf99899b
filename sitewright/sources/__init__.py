"""Readers of source and destination tables, staging, and file fetching."""
