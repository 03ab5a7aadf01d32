"""Readers: order tables, export files and topic records."""
