"""Readers of raw sources (declared schemas) and table sinks."""
