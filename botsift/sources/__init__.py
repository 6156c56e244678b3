"""Readers and writers: raw delimited lines, CSV, and the load audit of raw files."""
