"""File and directory operations on any Hadoop file system available to the Spark session."""

import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vanelog.session import batched_file_listing

# A file stream tracks files up to this age, relative to its newest file, and ignores older ones.
MAX_FILE_AGE = "30d"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jvm_path)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, jvm_path = hadoop_path(spark, source)
    if not fs.rename(jvm_path, hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path, then rename it so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, jvm_path = hadoop_path(spark, temp_path)
    with closing(fs.create(jvm_path)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)


@dataclass(frozen=True)
class PersistentCounter:
    """A monotonic counter starting at 0, stored as the name of a single file in ``folder`` so updates are atomic."""

    spark: SparkSession
    folder: str

    def value(self) -> int:
        return max(
            (
                int(name)
                for name in list_child_names(self.spark, self.folder)
                if name.isdigit()
            ),
            default=0,
        )

    def raise_to(self, new_value: int) -> None:
        current = self.value()
        if 0 < current < new_value:
            rename(self.spark, f"{self.folder}/{current}", f"{self.folder}/{new_value}")
        elif current < new_value:
            write_bytes(self.spark, f"{self.folder}/{new_value}", b"")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset with the given schema, or return an empty DataFrame if the path does not exist."""
    with batched_file_listing(spark):
        return (
            spark.read.schema(schema).parquet(path)
            if exists(spark, path)
            else empty_frame(spark, schema)
        )


def read_folders(
    spark: SparkSession, path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories under ``path`` without listing any others. They must all exist."""
    if not folders:
        return empty_frame(spark, schema)
    with batched_file_listing(spark):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*(f"{path}/{folder}" for folder in folders))
        )
