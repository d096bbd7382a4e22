"""Data sources and sinks: the log host, the mirror, stored tables and scratch storage."""
