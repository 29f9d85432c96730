"""Whole jobs: read inputs, transform, check, write and report."""
