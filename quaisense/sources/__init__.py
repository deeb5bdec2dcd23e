"""Readers and writers: landing tables, CSV files, the feed folder."""
