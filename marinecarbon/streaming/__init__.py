"""Streaming maintenance of the pixel rollup from append-only emission files."""
