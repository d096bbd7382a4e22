"""Dashboard queries: rollups, gauges and pages."""

from pyspark.sql import DataFrame, SparkSession

from vanelog.operators import extremes, rollup
from vanelog.operators.reshape import (
    to_json_records,
    pivot_wide,
    select_metric,
    collect_wide_cells,
)
from vanelog.operators.rollup import order_rollup, range_rollup
from vanelog.plans.dashboard import (
    export_records,
    build_metric_report,
    publish_pages,
    publish_wide,
    read_published_series,
)
from vanelog.plans.rollups import publish_tiers
from vanelog.queries import sql_parts as sql
from vanelog.queries.workspace import Workspace
from vanelog.sources.snapshot import Snapshot


def _range_readings_sql(range_name: str) -> str:
    return f"(SELECT * FROM readings WHERE dt >= {sql.LATEST_DT} - INTERVAL {sql.RANGE_SIZES[range_name][0]} DAY)"


def _range_rollup_sql(range_name: str) -> str:
    buckets = sql.buckets(
        _range_readings_sql(range_name), sql.RANGE_SIZES[range_name][1]
    )
    return f"SELECT timestamp, station, {sql.METRIC_LIST} FROM {buckets} ORDER BY timestamp, station"


def _range_values_sql(range_name: str) -> str:
    return f"(UNPIVOT ({_range_rollup_sql(range_name)}) ON {sql.METRIC_LIST} INTO NAME metric VALUE value)"


def rollup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's five metrics over the last day into one-minute buckets."""
    return order_rollup(range_rollup(Snapshot(spark, data_dir).readings(), "day"))


ROLLUP_DAY_SQL = _range_rollup_sql("day")


def rollup_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's five metrics over the last week into five-minute buckets."""
    return order_rollup(range_rollup(Snapshot(spark, data_dir).readings(), "week"))


ROLLUP_WEEK_SQL = _range_rollup_sql("week")


def rollup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's five metrics over the last 30 days into 15-minute buckets."""
    return order_rollup(range_rollup(Snapshot(spark, data_dir).readings(), "month"))


ROLLUP_MONTH_SQL = _range_rollup_sql("month")


def rollup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's five metrics over the last 365 days into hourly buckets."""
    return order_rollup(range_rollup(Snapshot(spark, data_dir).readings(), "year"))


ROLLUP_YEAR_SQL = _range_rollup_sql("year")


def rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the full history at all four bucket widths so that charts do not need to scan raw readings."""
    workspace = Workspace(spark, data_dir)
    return publish_tiers(workspace.snapshot.readings(), workspace.path("rollups")).drop(
        "month"
    )


ROLLUP_TIERS_SQL = " UNION ALL ".join(
    f"SELECT {width} AS width_minutes, * FROM {sql.buckets('readings', width)}"
    for width in (1, 5, 15, 60)
)


def year_from_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year rollup from the materialized hourly tier, using raw readings only for the partial first hour."""
    workspace = Workspace(spark, data_dir)
    readings = workspace.snapshot.readings()
    hourly = publish_tiers(readings, workspace.path("rollups"), widths_minutes=[60])
    return order_rollup(rollup.range_from_tiers(hourly, readings, "year"))


YEAR_FROM_TIERS_SQL = ROLLUP_YEAR_SQL


def wide_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month rollup in wide format: one row per timestamp, with a map of all stations' values."""
    return collect_wide_cells(
        range_rollup(Snapshot(spark, data_dir).readings(), "month")
    ).orderBy("timestamp")


WIDE_ROLLUP_SQL = f"""
SELECT {sql.iso_timestamp("timestamp")} AS timestamp, count(DISTINCT station) AS stations,
       map_from_entries(list((station || '_' || metric, value) ORDER BY station || '_' || metric)) AS cells
FROM {_range_values_sql("month")} GROUP BY 1 ORDER BY 1
"""

COMPARED_STATIONS = ("wx_orvim_pier", "wx_tarnel_mast")


def compare_stations(
    spark: SparkSession, data_dir: str, stations: tuple[str, ...] = COMPARED_STATIONS
) -> DataFrame:
    """Pivot the year rollup for the given stations into a fixed schema with one column per station and metric."""
    return pivot_wide(
        range_rollup(Snapshot(spark, data_dir).readings(), "year"), stations
    )


_COMPARED_COLUMNS = ", ".join(
    f"max(value) FILTER (station = '{station}' AND metric = '{metric}') AS {station}_{metric}"
    for metric in sorted(sql.METRIC_COLUMNS)
    for station in COMPARED_STATIONS
)

COMPARE_STATIONS_SQL = f"""
SELECT {sql.iso_timestamp("timestamp")} AS timestamp, {_COMPARED_COLUMNS}
FROM {_range_values_sql("year")} WHERE station IN {COMPARED_STATIONS} GROUP BY 1 ORDER BY 1
"""


def pivot_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the week rollup pivoted to one column per station and metric in the data, and list those columns."""
    workspace = Workspace(spark, data_dir)
    workspace.table().append(workspace.snapshot.readings())
    publish_wide(workspace.table(), "week", workspace.path("charts"))
    return read_published_series(spark, "week", workspace.path("charts"))


PIVOT_ALL_STATIONS_SQL = f"""
WITH points AS MATERIALIZED {_range_values_sql("week")}
SELECT station || '_' || metric AS column_name, row_number() OVER (ORDER BY metric, station)::INT AS position,
       station, metric, {sql.iso_timestamp("min(timestamp) FILTER (value IS NOT NULL)")} AS first_timestamp,
       {sql.iso_timestamp("max(timestamp) FILTER (value IS NOT NULL)")} AS last_timestamp, list(value ORDER BY timestamp) AS cells
FROM (SELECT DISTINCT station, metric FROM points) CROSS JOIN (SELECT DISTINCT timestamp FROM points)
LEFT JOIN points USING (station, metric, timestamp) GROUP BY station, metric
"""


def comparison_records(
    spark: SparkSession, data_dir: str, stations: tuple[str, ...] = COMPARED_STATIONS
) -> DataFrame:
    """Return the given stations' temperatures over the last year as hourly JSON records, with outliers masked."""
    wide = pivot_wide(
        range_rollup(Snapshot(spark, data_dir).readings(), "year"),
        stations,
        masked=True,
    )
    return to_json_records(select_metric(wide, "temperature"))


_COMPARED_JSON_FIELDS = ", ".join(
    "'{0}', CASE WHEN {0} BETWEEN -40 AND 140 THEN {0} END".format(
        f"{station}_temperature"
    )
    for station in COMPARED_STATIONS
)

COMPARISON_RECORDS_SQL = f"""
SELECT timestamp, json_object('timestamp', timestamp, {_COMPARED_JSON_FIELDS})::VARCHAR AS record
FROM ({COMPARE_STATIONS_SQL})
"""


def metric_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last day of wind speed as one JSON record per minute, with explicit nulls."""
    workspace = Workspace(spark, data_dir)
    return export_records(
        workspace.snapshot.readings(), "wind_speed", "day", workspace.path("export")
    )


METRIC_JSON_RECORDS_SQL = f"""
WITH points AS {_range_values_sql("day")},
names AS (SELECT coalesce(list(DISTINCT station ORDER BY station), []) FROM points WHERE metric = 'wind_speed'),
minutes AS (
    SELECT {sql.iso_timestamp("timestamp")} AS timestamp, (SELECT * FROM names) AS names,
           count(*) FILTER (metric = 'wind_speed') AS filled,
           map_from_entries(list((station, value)) FILTER (metric = 'wind_speed')) AS speeds
    FROM points GROUP BY 1)
SELECT timestamp, len(names) AS series, filled,
       to_json(map(['timestamp'] || [name || '_wind_speed' FOR name IN names],
                   [to_json(timestamp)] || [to_json(speeds[name]) FOR name IN names]))::VARCHAR AS record
FROM minutes ORDER BY timestamp
"""


def station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's all-time minimum and maximum per metric, with gauge labels and axis ranges."""
    snapshot = Snapshot(spark, data_dir)
    gauges = extremes.label_stations(
        extremes.station_extremes(snapshot.readings()), snapshot.stations()
    )
    return extremes.add_metric_metadata(gauges).select(
        "station",
        "metric",
        "label",
        "min_val",
        "max_val",
        "axis_label",
        "range_lo",
        "range_hi",
    )


_EXTREMES = f"""(
    SELECT station, metric, min(value) AS min_val, max(value) AS max_val
    FROM {sql.metric_values("readings")} GROUP BY station, metric)"""

STATION_EXTREMES_SQL = f"""
SELECT station, metric, coalesce(label, station) AS label, min_val, max_val, axis_label,
       range_lo::DOUBLE AS range_lo, range_hi::DOUBLE AS range_hi
FROM {_EXTREMES} LEFT JOIN stations USING (station)
JOIN (VALUES ('temperature', 'Temperature (°F)', -20, 120), ('wind_speed', 'Wind Speed (mph)', 0, 50),
             ('wind_direction', 'Wind Direction (°)', 0, 360), ('lux', 'Light Level (lx)', 0, 2000),
             ('rain_inches', 'Rainfall (in)', 0, 5)) captions(metric, axis_label, range_lo, range_hi) USING (metric)
"""


def extremes_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time extremes as one JSON document per metric, in the format the gauges expect."""
    return extremes.extremes_map(
        extremes.station_extremes(Snapshot(spark, data_dir).readings())
    )


EXTREMES_JSON_SQL = f"""
SELECT metric, count(*) AS stations,
       map_from_entries(list((station, {{'min': min_val, 'max': max_val}}) ORDER BY station)) AS stats,
       to_json(stats)::VARCHAR AS stats_json
FROM {_EXTREMES} GROUP BY metric
"""


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest in-range value and its age for each station and metric."""
    return extremes.current_conditions(Snapshot(spark, data_dir).readings())


CURRENT_CONDITIONS_SQL = f"""
SELECT station, metric, arg_max(value, dt) AS value, max(dt) AS observed_at,
       {sql.seconds_between("max(dt)", sql.LATEST_DT)} AS age_seconds
FROM {sql.metric_values(sql.KEYED_READINGS)} WHERE NOT {sql.OUT_OF_LIMITS} GROUP BY station, metric
"""


def metric_page(
    spark: SparkSession,
    data_dir: str,
    metric: str = "temperature",
    range_name: str = "week",
) -> DataFrame:
    """Return all data for one dashboard page, by default the last week of temperature."""
    snapshot = Snapshot(spark, data_dir)
    return build_metric_report(
        snapshot.readings(), snapshot.stations(), metric, range_name
    )


METRIC_PAGE_SQL = f"""
WITH points AS {_range_values_sql("week")},
series AS (
    SELECT station, (SELECT list(DISTINCT timestamp ORDER BY timestamp) FROM points) AS axis,
           map_from_entries(list((timestamp, CASE WHEN NOT {sql.OUT_OF_LIMITS} THEN value END))) AS shown
    FROM points WHERE metric = 'temperature' GROUP BY station)
SELECT station, label, 'Week — Temperature' AS title, axis_label, series.station || '_temperature' AS series_name,
       [{sql.iso_timestamp("t")} FOR t IN axis] AS x, [shown[t] FOR t IN axis] AS y, min_val, max_val, range_lo, range_hi
FROM ({STATION_EXTREMES_SQL}) LEFT JOIN series USING (station) WHERE metric = 'temperature'
"""


def all_dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chart points of all twenty pages, with outliers masked."""
    workspace = Workspace(spark, data_dir)
    return publish_pages(workspace.snapshot.readings(), workspace.path("dashboard"))


_PAGE_TITLES = """MAP {'temperature': 'Temperature', 'wind_speed': 'Wind Speed', 'wind_direction': 'Wind Direction',
                       'lux': 'Lux', 'rain_inches': 'Rain Inches'}"""

ALL_DASHBOARD_PAGES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS range_name, metric, station, {sql.iso_timestamp("timestamp")} AS timestamp,
           CASE WHEN NOT {sql.OUT_OF_LIMITS} THEN value END AS value, station || '_' || metric AS series_name,
           '{name.capitalize()} — ' || {_PAGE_TITLES}[metric] AS title
    FROM {_range_values_sql(name)}""" for name in sql.RANGE_SIZES)


def mask_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit outlier masking: count masked buckets, and unmasked buckets that include out-of-range readings."""
    return rollup.mask_audit(Snapshot(spark, data_dir).readings())


MASK_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS range_name, station, metric, sum(n)::BIGINT AS n_values, sum(bad)::BIGINT AS bad_values,
           count(*) AS buckets, count(*) FILTER ({sql.OUT_OF_LIMITS}) AS masked,
           count(*) FILTER (bad > 0 AND NOT {sql.OUT_OF_LIMITS}) AS leaked
    FROM (SELECT station, metric, count(*) AS n, count(*) FILTER ({sql.OUT_OF_LIMITS}) AS bad,
                 CASE metric WHEN 'rain_inches' THEN sum(value) ELSE avg(value) END AS value
          FROM {sql.metric_values(_range_readings_sql(name))} WHERE metric <> 'wind_direction'
          GROUP BY station, metric, {sql.bucket(width)})
    GROUP BY station, metric""" for name, (_, width) in sql.RANGE_SIZES.items())
