"""Structured Streaming versions of the weekly analyses and alerts."""
