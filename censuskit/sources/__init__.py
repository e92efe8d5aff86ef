"""Readers and writers: stored tables, ZIP archives, raw lines, record layouts and sinks."""
