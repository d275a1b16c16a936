"""Readers and writers: stored tables, CSV history, watched folders and text sinks."""
