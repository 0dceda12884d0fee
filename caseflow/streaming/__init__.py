"""Keyed, versioned result tables and the streaming jobs that keep them current."""
