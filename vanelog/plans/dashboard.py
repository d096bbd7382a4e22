"""Jobs that build the dashboard data, with one page per metric and range.

Each job accepts either a stored table, which is pruned to the day partitions in its range, or any DataFrame of
readings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vanelog.catalog import RANGES, get_metric, get_range
from vanelog.functions.text import series_title
from vanelog.operators.extremes import (
    add_metric_metadata,
    label_stations,
    station_extremes,
)
from vanelog.operators.reshape import (
    build_chart_points,
    build_metric_records,
    build_series_arrays,
    wide_columns,
    wide_layout,
)
from vanelog.operators.rollup import all_range_rollups, range_rollup
from vanelog.sources.outputs import (
    publish,
    publish_wide_table,
    publish_text,
    published_path,
)
from vanelog.sources.scratch import ScratchFolder, materialize
from vanelog.sources.table import TimeTable
from vanelog.sources.wide_table import read_wide

Readings = TimeTable | DataFrame


def compute_range_buckets(readings: Readings, range_name: str) -> DataFrame:
    """Compute the rollup of a range. The end timestamp is also looked up using only that range's day partitions."""
    return range_rollup(_read_range(readings, range_name), range_name)


def build_metric_report(
    readings: Readings, stations: DataFrame, metric_name: str, range_name: str
) -> DataFrame:
    """Build a dashboard page with one row per station, holding its masked series, all-time gauges and labels.

    Only the gauges scan the full history, and they read just two columns. A station with no readings in the range
    keeps its gauges but has no series. An unknown metric or range raises ``ValueError``.
    """
    metric = get_metric(metric_name)
    series = build_series_arrays(compute_range_buckets(readings, range_name), metric)
    history = readings.read() if isinstance(readings, TimeTable) else readings
    gauges = add_metric_metadata(
        label_stations(station_extremes(history, [metric]), stations)
    )
    title = series_title(lit(range_name), col("metric")).alias("title")
    # Avoid broadcasting the series: Spark estimates their size from the input buckets, which are far smaller.
    page = gauges.hint("shuffle_hash").join(series, "station", "left")
    return page.select(
        "station",
        "label",
        title,
        "axis_label",
        "series_name",
        "x",
        "y",
        "min_val",
        "max_val",
        "range_lo",
        "range_hi",
    )


def publish_pages(readings: Readings, folder: str) -> DataFrame:
    """Write the chart points of all pages to ``pages`` in ``folder``, partitioned by range and metric.

    All pages come from a single query over one file listing, so they reflect the same table snapshot.
    """
    points = build_chart_points(
        all_range_rollups(_read_range(readings, RANGES[-1].name))
    )
    return publish(points, folder, "pages", ["range_name", "metric"])


def export_records(
    readings: Readings, metric_name: str, range_name: str, folder: str
) -> DataFrame:
    """Write a metric's series as wide-format JSON Lines, in time order, to ``<range>_<metric>`` in ``folder``.

    Returns the records with their timestamps and counts.
    """
    metric = get_metric(metric_name)
    records = materialize(
        build_metric_records(compute_range_buckets(readings, range_name), metric)
    ).orderBy("timestamp")
    publish_text(records.select("record"), folder, f"{range_name}_{metric_name}")
    return records


def publish_wide(readings: Readings, range_name: str, folder: str) -> None:
    """Write a range in time order to ``wide_<range>`` in ``folder``, with one column per series in the data.

    Station names may differ only by case, so read the table within :func:`vanelog.session.case_sensitive_columns`.
    """
    buckets = compute_range_buckets(readings, range_name)
    with ScratchFolder(buckets.sparkSession) as scratch:
        publish_wide_table(
            *wide_layout(scratch.keep(buckets)), folder, f"wide_{range_name}"
        )


def read_published_series(
    spark: SparkSession, range_name: str, folder: str
) -> DataFrame:
    """Read the table written by :func:`publish_wide`, returning one row per series."""
    return wide_columns(
        read_wide(spark, published_path(spark, folder, f"wide_{range_name}"))
    )


def _read_range(readings: Readings, range_name: str) -> DataFrame:
    return (
        readings.read_recent(get_range(range_name).days)
        if isinstance(readings, TimeTable)
        else readings
    )
