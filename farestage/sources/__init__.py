"""Readers and writers: input tables, CSV exports, results and stored tables."""
