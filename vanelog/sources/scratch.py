"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from vanelog.session import is_local
from vanelog.sources.files import hadoop_path


class ScratchFolder:
    """A temporary directory under ``spark.checkpoint.dir``.

    When used as a context manager, it is deleted on exit. Otherwise it remains until the application ends, so
    lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/vanelog-{uuid.uuid4().hex}"
        self._system, self._own_folder = hadoop_path(spark, self._folder)
        self._system.mkdirs(self._own_folder)
        self._system.deleteOnExit(self._own_folder)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage."""
        path = self.path(uuid.uuid4().hex)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._system.delete(self._own_folder, True)
        self._system.cancelDeleteOnExit(self._own_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that stays readable until the application ends.

    Besides avoiding recomputation, this helps when joining rows to their group aggregates. Spark then has
    accurate size statistics for the aggregates and can split skewed keys, which it cannot do next to an aggregation.
    """
    return ScratchFolder(df.sparkSession).keep(df)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
