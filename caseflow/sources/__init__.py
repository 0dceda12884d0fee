"""Readers for the captured feeds, fetched documents and stored tables."""

from caseflow.sources.tables import read_input, read_feed_stream

__all__ = ["read_input", "read_feed_stream"]
