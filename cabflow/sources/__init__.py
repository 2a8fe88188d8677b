"""Readers and writers: trip feeds, lookups, CSV and JSON folders, and stored tables."""
