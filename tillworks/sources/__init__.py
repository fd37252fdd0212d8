"""Readers for the raw feeds and parsers that convert their lines to typed records."""
