"""Output datasets that are fully overwritten on each run.

Writes alternate between two directories, ``a`` and ``b``, and a version number identifies the current one.
The version is incremented only after a successful write, so readers always see a complete dataset.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vanelog.sources import files
from vanelog.sources.wide_table import write_wide

log = logging.getLogger(__name__)


def publish(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the Parquet dataset ``name`` inside ``folder``, and return a DataFrame that reads it.

    Any dataset previously published under that name is replaced, and ``df`` may safely read from it. No other
    data is modified.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    path = _write_next_version(
        df.sparkSession, folder, name, writer.partitionBy(*partition_by).parquet
    )
    published_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return published_df.select(*df.columns) if partition_by else published_df


def publish_text(lines: DataFrame, folder: str, name: str) -> None:
    """Write a single text column as the dataset ``name``. Sort order is preserved across the part files."""
    _write_next_version(
        lines.sparkSession, folder, name, lines.write.mode("overwrite").text
    )


def publish_wide_table(
    points: DataFrame, series: Mapping[str, Sequence[str]], folder: str, name: str
) -> None:
    """Write the Parquet dataset ``name`` with a column for each of the ``series``; see :func:`write_wide`."""
    _write_next_version(
        points.sparkSession, folder, name, lambda path: write_wide(points, series, path)
    )


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    return _version_counter(spark, folder, name).value() > 0


def published_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the latest published version of ``name``."""
    version = _version_counter(spark, folder, name).value()
    if not version:
        raise FileNotFoundError(f"nothing is published as {name} in {folder}")
    return _slot(folder, name, version)


def published(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest version of the Parquet dataset ``name``. Passing ``schema`` avoids a schema inference job."""
    return spark.read.load(published_path(spark, folder, name), "parquet", schema)


def _write_next_version(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> str:
    counter = _version_counter(spark, folder, name)
    if files.exists(spark, f"{folder}/{name}") and not files.exists(
        spark, counter.folder
    ):
        raise FileExistsError(
            f"{folder}/{name} was not published by this library and will not be replaced"
        )
    files.make_folder(spark, counter.folder)
    next_version = counter.value() + 1
    path = _slot(folder, name, next_version)
    write_fn(path)
    counter.raise_to(next_version)
    log.info("published %s", path)
    return path


def _version_counter(
    spark: SparkSession, folder: str, name: str
) -> files.PersistentCounter:
    return files.PersistentCounter(spark, f"{folder}/{name}/_version")


def _slot(folder: str, name: str, version: int) -> str:
    return f"{folder}/{name}/{'a' if version % 2 else 'b'}"
