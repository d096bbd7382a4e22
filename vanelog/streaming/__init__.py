"""Structured Streaming jobs that keep the stored tables up to date.

Readings can arrive months late and stations can lag each other by weeks, so no watermark could evict state from a
state store without losing data. State is kept in partitioned tables instead. Each micro-batch reads only the affected
partitions, and every write is safe to retry, so replaying a batch does not change the results. Each batch holds the
lock of the table it writes to, so the table can be compacted while the stream runs.
"""
