"""Structured Streaming versions of the consolidation and the freshness summaries."""
