"""Wide Parquet tables with one row per timestamp and one column per series, of which there can be tens of thousands.

Spark cannot plan a query over that many columns, so it only handles the data in long format. Spark partitions the data
by time range, and each task either pivots one range into a file with all the columns or unpivots a file into rows.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from vanelog.schema import INT, TEXT, struct_of
from vanelog.sources import files
from vanelog.sources.log_tree import arrow_uri

CELLS_PER_FILE = 1 << 24

_COLUMNS_PER_READ = 2048
_COLUMN_CHUNKS_SCHEMA = "position int, column_name string, part long, first string, last string, cells array<double>"
_FOOTER_LIMITS = {
    "thrift_string_size_limit": 2**31 - 1,
    "thrift_container_size_limit": 2**31 - 1,
}


def write_wide(
    long_df: DataFrame,
    stations_by_metric: Mapping[str, Sequence[str]],
    path: str,
    cells_per_file: int = CELLS_PER_FILE,
) -> None:
    """Write (timestamp, station, metrics) rows as a wide table, in time order across its numbered files.

    ``stations_by_metric`` lists each metric's stations in column order. ``long_df`` is read twice and must have string
    timestamps. The distinct timestamps must fit on the driver, as those of a chart range do.
    """
    spark = long_df.sparkSession
    timestamps = sorted(
        ts for (ts,) in long_df.select("timestamp").distinct().collect()
    )
    if not timestamps:
        files.empty_frame(spark, struct_of(timestamp=TEXT)).write.mode(
            "overwrite"
        ).parquet(path)
        return
    # Clear the output directory: a partitioned write of an empty DataFrame produces no data files.
    empty_writer = files.empty_frame(
        spark, struct_of(timestamp=TEXT, part=INT)
    ).write.partitionBy("part")
    empty_writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path
    )

    num_columns = sum(map(len, stations_by_metric.values()))
    parallelism = spark.sparkContext.defaultParallelism
    rows_per_file = max(
        1, min(cells_per_file // num_columns, math.ceil(len(timestamps) / parallelism))
    )
    parts_df = spark.createDataFrame(
        pa.table(
            {
                "timestamp": timestamps,
                "part": np.arange(len(timestamps), dtype="i4") // rows_per_file,
            }
        )
    )
    uri = arrow_uri(files.qualify_path(spark, path))
    stations_broadcast = spark.sparkContext.broadcast(stations_by_metric)

    def write_part(key: tuple, group: pa.Table) -> pa.Table:
        fs, base_path = FileSystem.from_uri(uri)
        temp_path = f"{base_path}/.{uuid.uuid4().hex}"
        target_path = f"{base_path}/part-{key[0].as_py():05}.parquet"
        write_options = {
            "use_dictionary": False,
            "write_statistics": ["timestamp"],
            "store_schema": False,
        }
        pq.write_table(
            _pivot_to_arrow(group, stations_broadcast.value),
            temp_path,
            filesystem=fs,
            **write_options,
        )
        # Rename the file only once it is complete, so task retries are idempotent.
        fs.move(temp_path, target_path)
        return pa.table({"path": [target_path]})

    partitioned_df = long_df.join(broadcast(parts_df), "timestamp").repartitionById(
        math.ceil(len(timestamps) / rows_per_file), "part"
    )
    partitioned_df.groupBy("part").applyInArrow(write_part, "path string").collect()


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per value column and file, with its ``cells`` and the ``first`` and ``last`` time with a value.

    ``position`` is the 1-based index of the value column, and ``part`` is the index of the file in time order.
    """
    uri = arrow_uri(files.qualify_path(spark, path))
    file_names = sorted(
        name for name in files.list_child_names(spark, path) if name.startswith("part-")
    )

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for part in (part for batch in batches for part in batch["id"].to_pylist()):
            with pq.ParquetFile(
                f"{base_path}/{file_names[part]}", filesystem=fs, **_FOOTER_LIMITS
            ) as file:
                if file.metadata.num_rows:
                    yield from _read_column_chunks(file, part)

    return spark.range(0, len(file_names), numPartitions=len(file_names)).mapInArrow(
        read_parts, _COLUMN_CHUNKS_SCHEMA
    )


def _pivot_to_arrow(
    long_table: pa.Table, stations_by_metric: Mapping[str, Sequence[str]]
) -> pa.Table:
    row_idx, timestamps = pd.factorize(long_table["timestamp"].to_pandas(), sort=True)
    station_codes, unique_stations = pd.factorize(long_table["station"].to_pandas())
    column_names = ["timestamp"]
    columns = [pa.array(list(timestamps), pa.string())]
    for metric, stations in stations_by_metric.items():
        col_idx = pd.Index(stations).get_indexer(unique_stations)[station_codes]
        source_idx = np.full((len(stations), len(timestamps)), -1, np.int32)
        source_idx[col_idx[col_idx >= 0], row_idx[col_idx >= 0]] = np.flatnonzero(
            col_idx >= 0
        )
        cells = (
            long_table[metric]
            .combine_chunks()
            .take(pa.array(source_idx.ravel(), mask=source_idx.ravel() < 0))
        )
        column_names += [f"{station}_{metric}" for station in stations]
        columns += [
            cells.slice(start, len(timestamps))
            for start in range(0, len(cells), len(timestamps))
        ]
    return pa.table(columns, names=column_names)


def _read_column_chunks(file: pq.ParquetFile, part: int) -> Iterator[pa.RecordBatch]:
    column_names = file.schema_arrow.names
    timestamps = file.read(["timestamp"])[0].to_numpy()
    for start in range(1, len(column_names), _COLUMNS_PER_READ):
        batch_names = column_names[start : start + _COLUMNS_PER_READ]
        columns = file.read(batch_names, use_threads=False).select(batch_names).columns
        cells = pa.concat_arrays(
            [chunk for column in columns for chunk in column.chunks]
        )
        not_null = (
            cells.is_valid()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch_names), len(timestamps))
        )
        all_null = ~not_null.any(axis=1)
        yield pa.record_batch(
            {
                "position": np.arange(start, start + len(batch_names), dtype="i4"),
                "column_name": batch_names,
                "part": np.full(len(batch_names), part),
                "first": pa.array(
                    timestamps[not_null.argmax(axis=1)], pa.string(), mask=all_null
                ),
                "last": pa.array(
                    timestamps[::-1][not_null[:, ::-1].argmax(axis=1)],
                    pa.string(),
                    mask=all_null,
                ),
                "cells": pa.ListArray.from_arrays(
                    np.arange(0, len(cells) + 1, len(timestamps), dtype="i4"), cells
                ),
            }
        )
