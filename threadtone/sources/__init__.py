"""Readers and writers for the archive, raw input files, reports, models and stored tables."""
