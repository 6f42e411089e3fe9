"""Readers for extracts and feeds, and table storage."""
