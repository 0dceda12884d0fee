"""Relational operators over the feeds and fetched documents."""
