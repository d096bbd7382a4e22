"""Builders for small test inputs. All stations, addresses and readings are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from vanelog.schema import (
    DELIVERIES_SCHEMA,
    LINES_SCHEMA,
    READINGS_SCHEMA,
    STATIONS_SCHEMA,
)
from vanelog.sources.host import RecordedHost

at = datetime.fromisoformat


def make_df(records: Iterable[Mapping | tuple], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(schema.names, record)) if isinstance(record, tuple) else record
        for record in records
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def reading(
    dt: str | datetime | None, station: str | None = "wx_a", **values: object
) -> dict:
    return {"station": station, "dt": at(dt) if isinstance(dt, str) else dt, **values}


def readings(*records: Mapping) -> DataFrame:
    return make_df(records, READINGS_SCHEMA)


def deliveries(*records: Mapping) -> DataFrame:
    return make_df(records, DELIVERIES_SCHEMA)


def log_line(
    dt: object, station: str | None = "wx_a", millis: object = None, **fields: object
) -> str:
    return json.dumps(
        {"dt": dt, **fields, "node": {"hostname": station, "millis": millis}}
    )


def lines(
    *texts: str, feed: str = "wx_a", file_path: str = "20240301.txt"
) -> DataFrame:
    return make_df(
        (
            (feed, file_path, line_no, text)
            for line_no, text in enumerate(texts, start=1)
        ),
        LINES_SCHEMA,
    )


def make_stations_df(*feeds: str) -> DataFrame:
    return make_df(
        ((feed, f"https://logs.example/{feed}/", None) for feed in feeds),
        STATIONS_SCHEMA,
    )


def make_recorded_host(files: Mapping[str, str | None]) -> RecordedHost:
    """Create a host that lists each ``feed/name`` and serves its body, or a 503 error page if the body is None."""
    entries = [(*path.split("/"), body) for path, body in files.items()]
    pages = [(feed, f'<a href="{name}">log</a>') for feed, name, _ in entries]
    responses = [
        (feed, name, *((503, "<h1>busy</h1>") if body is None else (200, body)))
        for feed, name, body in entries
    ]
    return RecordedHost(
        make_df(pages, "feed string, html string"),
        make_df(
            responses, "feed string, file_name string, http_status int, body string"
        ),
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(directory: str) -> set[str]:
    """Return the relative paths of Parquet files under a directory, skipping top-level entries prefixed with ``_``."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return {str(path) for path in paths if not path.parts[0].startswith("_")}
