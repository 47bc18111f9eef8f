"""Data sources and sinks: input directories, landed files, table stores and scratch storage."""
