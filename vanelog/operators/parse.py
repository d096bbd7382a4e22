"""From raw log lines to typed readings. A bad field becomes null; a bad line never fails a job."""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from vanelog.functions.numbers import finite_or_null
from vanelog.functions.records import json_field, parse_record, record_schema
from vanelog.functions.text import FEED_PREFIX, LOG_SUFFIX, is_blank
from vanelog.functions.times import OffsetPolicy, parse_timestamp
from vanelog.schema import COLUMNS, FIELDS, KEY, REAL, TEXT, TIME, Field


def union_stations(*lines: DataFrame) -> DataFrame:
    """All lines of several sources, repeats included."""
    return reduce(DataFrame.unionByName, lines)


def filter_station_logs(lines: DataFrame) -> DataFrame:
    """The lines of ``.txt`` files in ``wx_`` folders. Backups and retired folders are never loaded."""
    return lines.filter(
        col("feed").startswith(FEED_PREFIX) & col("file_path").endswith(LOG_SUFFIX)
    )


def parse_lines(
    lines: DataFrame,
    columns: Sequence[str] = COLUMNS,
    offsets: OffsetPolicy = OffsetPolicy.DROP,
) -> DataFrame:
    """Add the given reading columns to every line, along with two facts about the line itself.

    ``is_record`` says whether the line is exactly one strict JSON object, and ``dt_text`` is its time as
    written. Asking only for the columns that are needed saves converting the others.
    """
    record, typed = _build_parse_columns(
        lines.sparkSession.sparkContext.applicationId,
        tuple(columns),
        OffsetPolicy(offsets),
    )
    # A filter is pushed through a projection by repeating its expressions, but not through a generator.
    return lines.withColumn("record", explode(array(record))).select(
        *lines.columns, *typed
    )


def filter_valid_json(lines: DataFrame) -> DataFrame:
    """The lines that are exactly one strict JSON object."""
    return parse_lines(lines, columns=()).filter("is_record").select(*lines.columns)


def parse_readings(
    lines: DataFrame,
    columns: Sequence[str] = COLUMNS,
    offsets: OffsetPolicy = OffsetPolicy.DROP,
) -> DataFrame:
    """One row per JSON object, with the reading columns in place of ``line``. Null keys and repeats stay."""
    return (
        parse_lines(lines, columns, offsets)
        .filter("is_record")
        .drop("line", "is_record", "dt_text")
    )


def classify_lines(
    lines: DataFrame,
    columns: Sequence[str] = KEY,
    offsets: OffsetPolicy = OffsetPolicy.DROP,
) -> DataFrame:
    """Add reading columns, which must include the key, and the ``reason`` why a line cannot be loaded.

    The reason is the first that applies of blank, malformed, no_station, no_time and bad_time; it is null
    for a line that can be loaded.
    """
    reason = (
        when(
            ~col("is_record"),
            when(is_blank(col("line")), "blank").otherwise("malformed"),
        )
        .when(col("station").isNull(), "no_station")
        .when(col("dt_text").isNull(), "no_time")
        .when(col("dt").isNull(), "bad_time")
    )
    return (
        parse_lines(lines, columns, offsets)
        .withColumn("reason", reason)
        .drop("is_record", "dt_text")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The non-blank lines that cannot become a reading, each with its ``reason``."""
    origin = [name for name in lines.columns if name != "line"]
    return (
        classify_lines(lines)
        .filter(col("reason") != "blank")
        .select(*origin, "reason", "line")
    )


@cache
def _build_parse_columns(
    _application: str, columns: tuple[str, ...], offsets: OffsetPolicy
) -> tuple[Column, list[Column]]:
    """The parse of ``line``, and the columns that are drawn from it under the name ``record``.

    The result has hundreds of nodes and a stream asks for it in every batch, so it is cached per application.
    """
    types = {FIELDS[name].path: FIELDS[name].type for name in ("dt", *columns)}
    schema = record_schema(
        {path: TEXT if kind == TIME else kind for path, kind in types.items()}
    )
    record = col("record")

    def value(field: Field) -> Column:
        found = json_field(record, field.path)
        if field.type == TIME:
            return parse_timestamp(found, offsets)
        return finite_or_null(found) if field.type == REAL else found

    facts = [record.isNotNull().alias("is_record"), record["dt"].alias("dt_text")]
    return parse_record(col("line"), schema), facts + [
        value(FIELDS[name]).alias(name) for name in columns
    ]
