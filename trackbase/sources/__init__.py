"""Readers: record tables, JSON slices, archive members and catalog tables."""
