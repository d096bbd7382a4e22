"""SparkSession setup tuned for vanelog jobs. The jobs also work with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small batch can span hundreds of days; smaller shuffle partitions increase write parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64kb",
    # One refresh generates more classes than the default codegen cache holds, forcing recompilation every cycle.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing call sites adds several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. On a cluster, all sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("vanelog").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        # In local mode, hundreds of shuffle tasks or one listing task per directory only add overhead, and files
        # are cheap to open.
        local_defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
            "spark.sql.files.openCostInBytes": "512kb",
        }
        for key, value in local_defaults.items():
            spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before adaptive query execution adjusts it."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def case_sensitive_columns(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable case-sensitive column resolution."""
    return _temporary_conf(spark, "spark.sql.caseSensitive", "true")


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing at a few tasks per core, as a task costs far more than listing a directory."""
    parallelism = 4 * spark.sparkContext.defaultParallelism
    return _temporary_conf(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(parallelism),
    )


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
