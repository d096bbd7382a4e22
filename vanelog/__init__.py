"""Incremental weather-station log ingestion and time-series rollups on Apache Spark.

Each layer builds on the ones listed before it:

- ``functions``: column expressions for timestamps, numbers, text and JSON records.
- ``sources``: the log host, the mirror, stored tables and scratch space.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``models``: models trained on the readings.
- ``plans``: batch jobs that read from and write to storage.
- ``streaming``: Structured Streaming jobs that keep stored data up to date.
- ``queries``: predefined queries that run these layers against an exported snapshot.

The optional ``llm`` package prepares text corpora. It depends on some of these layers, but none of them depend on it.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
