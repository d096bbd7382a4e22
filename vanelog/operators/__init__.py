"""DataFrame transformations shared by batch and streaming jobs.

Operators never modify stored data. Those that iterate or reuse an intermediate result materialize it in the
shared scratch directory.
"""
