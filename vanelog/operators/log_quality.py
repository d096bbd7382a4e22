"""Data quality checks for raw log issues that a permissive load silently ignores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    from_json,
    json_object_keys,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from vanelog.functions.text import is_dated_log, strip_line
from vanelog.functions.times import offset_minutes, seconds_between
from vanelog.operators.merge import drop_null_keys
from vanelog.operators.ordered import line_block_id, add_preceding_max, add_row_number
from vanelog.operators.parse import classify_lines, parse_lines, parse_readings
from vanelog.schema import FIELDS, KEY, MEASURES
from vanelog.sources.scratch import materialize

_SECTIONS = sorted(
    {field.path.partition(".")[0] for field in FIELDS.values() if "." in field.path}
)
_KNOWN_PATHS = sorted({field.path for field in FIELDS.values()}) + _SECTIONS


def file_summary(lines: DataFrame) -> DataFrame:
    """Count blank, malformed, keyless and loadable lines per file, with the time range of the loadable lines."""
    reason = col("reason")
    loadable_time = when(reason.isNull(), col("dt"))
    return (
        classify_lines(lines)
        .groupBy("feed", "file_path")
        .agg(
            count("*").alias("lines"),
            count_if(reason == "blank").alias("blank"),
            count_if(reason == "malformed").alias("malformed"),
            count_if(~reason.isin("blank", "malformed")).alias("keyless"),
            count_if(reason.isNull()).alias("loadable"),
            *_time_span(loadable_time),
        )
    )


def field_quality(lines: DataFrame) -> DataFrame:
    """Count absent, null, usable and unusable values per feed and measure.

    A feed has few distinct null patterns, so records are aggregated by pattern before exploding by measure.
    """
    field, raw = col("field"), col("raw")
    null_measures = expr(
        "array_compact(array({}))".format(
            ", ".join(f"nvl2({name}, null, '{name}')" for name in MEASURES)
        )
    )
    pattern_counts = (
        parse_lines(lines, MEASURES)
        .filter("is_record")
        .withColumn("lost", null_measures)
        .withColumn(
            "raw", when(size("lost") > 0, from_json("line", "map<string,string>"))
        )
        .groupBy(
            "feed",
            "lost",
            array_except("lost", map_keys(raw)).alias("unnamed"),
            F.filter("lost", lambda name: raw[name].isNotNull()).alias("junk"),
        )
        .count()
    )
    state = (
        when(~array_contains("lost", field), "usable")
        .when(array_contains("unnamed", field), "absent")
        .when(array_contains("junk", field), "unusable")
        .otherwise("json_null")
    )
    states = ("absent", "json_null", "usable", "unusable")
    counts = (
        F.sum(when(col("state") == name, col("count")).otherwise(0)).alias(name)
        for name in states
    )
    field_states = pattern_counts.withColumn(
        "field", explode(lit(MEASURES))
    ).withColumn("state", state)
    return field_states.groupBy("feed", "field").agg(*counts)


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Find JSON fields, at the top level or directly inside a section, that are not in the table schema."""

    def get_section_paths(section: str) -> Column:
        paths = transform(
            map_keys(f"sections.{section}"),
            lambda name: concat(lit(f"{section}."), name),
        )
        return coalesce(paths, array())

    sections = from_json(
        "line", ", ".join(f"{section} map<string,string>" for section in _SECTIONS)
    )
    paths = concat(json_object_keys("line"), *map(get_section_paths, _SECTIONS))
    return (
        parse_lines(lines, ["dt"])
        .filter("is_record")
        .withColumn("sections", sections)
        .select(
            "feed", "dt", explode(array_except(paths, lit(_KNOWN_PATHS))).alias("path")
        )
        .groupBy("path")
        .agg(
            count("*").alias("records"),
            count_distinct("feed").alias("feeds"),
            *_time_span(col("dt")),
        )
    )


def name_mismatches(lines: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Find feeds whose records name a different station. A feed with no watermark is fully copied on every sync."""
    records = parse_readings(lines, KEY).filter(col("station").isNotNull())
    pair_counts = materialize(
        records.groupBy("feed", "station").agg(
            count("*").alias("records"), *_time_span(col("dt"))
        )
    )
    feed_totals = pair_counts.groupBy("feed").agg(F.sum("records").alias("total"))
    return (
        pair_counts.filter(col("feed") != col("station"))
        .join(
            feed_totals.join(
                watermarks.withColumnRenamed("station", "feed"), "feed", "left"
            ),
            "feed",
        )
        .select(
            "feed",
            "station",
            "records",
            (col("records") / col("total")).alias("share"),
            "first_dt",
            "last_dt",
            col("last_ts").isNotNull().alias("feed_has_mark"),
        )
    )


def offset_collisions(lines: DataFrame) -> DataFrame:
    """Find keys that map to multiple instants because UTC offsets are dropped, e.g. when daylight saving ends.

    The set of offsets collected per key is small: there are fewer than 2,880 possible values.
    """
    return (
        drop_null_keys(parse_lines(lines, KEY))
        .withColumn("offset", offset_minutes(col("dt_text")))
        .filter(col("offset").isNotNull())
        .groupBy(*KEY)
        .agg(
            sort_array(collect_set("offset")).alias("offsets"),
            count("*").alias("records"),
        )
        .withColumn("lost_instants", size("offsets") - 1)
        .filter(col("lost_instants") > 0)
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Find each station's out-of-order records in a feed's dated logs, which a watermark-based sync can miss."""
    path = col("file_path")
    records = materialize(
        drop_null_keys(parse_readings(lines.filter(is_dated_log(path)), KEY))
    )
    chunk_keys = [substring(path, 1, 8), struct(path, line_block_id())]
    return (
        add_preceding_max(
            records, ["feed", "station"], chunk_keys, ["line_no"], "dt", "newest_before"
        )
        .filter(col("dt") < col("newest_before"))
        .withColumn("behind_seconds", seconds_between(col("dt"), col("newest_before")))
    )


def compact_lines(lines: DataFrame) -> DataFrame:
    """Strip and deduplicate each file's lines, drop blanks, and renumber in order of first occurrence."""
    deduplicated = materialize(
        lines.withColumn("line", strip_line(col("line")))
        .filter(col("line") != "")
        .groupBy("feed", "file_path", "line")
        .agg(F.min("line_no").alias("line_no"), count("*").alias("copies"))
    )
    numbered = add_row_number(
        deduplicated,
        ["feed", "file_path"],
        [line_block_id()],
        ["line_no", "line"],
        "place",
    )
    return numbered.select(
        "feed",
        "file_path",
        col("place").alias("line_no"),
        col("line_no").alias("old_line_no"),
        "copies",
        "line",
    )


def _time_span(timestamp: Column) -> list[Column]:
    return [F.min(timestamp).alias("first_dt"), F.max(timestamp).alias("last_dt")]
