"""Readers and writers for input tables, CSV feeds and the versioned table store."""
