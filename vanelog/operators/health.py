"""Station health: outages, restarts, clock skew, stuck sensors and network connections."""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    floor,
    inline,
    lead,
    lit,
    make_dt_interval,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from vanelog.catalog import RANGES, Range
from vanelog.functions.numbers import finite_or_null
from vanelog.functions.times import day_of, floor_minutes, minutes, seconds_between
from vanelog.operators.components import connected_components
from vanelog.operators.distribution import exact_median
from vanelog.operators.marks import latest_timestamp
from vanelog.operators.merge import drop_null_keys
from vanelog.operators.ordered import (
    session_bucket_width,
    find_runs,
    partition_by_station_hour,
    assign_session_ids,
    add_row_number,
)
from vanelog.sources.scratch import materialize

# Sensors whose values fluctuate constantly during normal operation.
FLUCTUATING_SENSORS = ("temps_avg_f", "tempb_avg_f", "pres_avg_pa")

_CONNECTION_COLUMNS = ["node_ip", "wifi_ssid", "server_rmt_ip"]


def activity_spans(readings: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Return (station, first_dt, last_dt, n_readings) for buckets too narrow to contain a gap of ``gap_minutes``."""
    buckets = drop_null_keys(readings).groupBy(
        "station",
        floor_minutes("dt", session_bucket_width(gap_minutes)).alias("bucket"),
    )
    spans = buckets.agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").alias("n_readings"),
    )
    return spans.drop("bucket")


def sessionize_spans(spans: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Merge activity spans, or existing sessions, that are at most ``gap_minutes`` apart."""
    sessions = (
        assign_session_ids(spans, gap_minutes)
        .groupBy("station", "chain")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("n_readings").alias("n_readings"),
        )
    )
    return sessions.drop("chain")


def reporting_gaps(readings: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Find gaps longer than ``gap_minutes``. A gap still open at the fleet's latest reading is ``ongoing``."""
    start = col("gap_start")
    end = col("gap_end")
    resumed_at = col("resumed")
    return (
        activity_spans(readings, gap_minutes)
        .withColumn(
            "resumed",
            lead("first_dt").over(Window.partitionBy("station").orderBy("first_dt")),
        )
        .withColumnRenamed("last_dt", "gap_start")
        .withColumn(
            "gap_end", coalesce(resumed_at, latest_timestamp(readings).scalar())
        )
        .filter(end > start + minutes(gap_minutes))
        .withColumns(
            {"gap_seconds": seconds_between(start, end), "ongoing": resumed_at.isNull()}
        )
        .select("station", "gap_start", "gap_end", "gap_seconds", "ongoing")
    )


def availability(readings: DataFrame) -> DataFrame:
    """Compute the fraction of hours with a reading per station and range, counting back from the range's end."""

    def compute_coverage(time_range: Range) -> Column:
        hours_online = count_if(col("hours_ago") < time_range.days * 24)
        share = hours_online / (time_range.days * 24)
        return struct(
            lit(time_range.name).alias("range_name"),
            hours_online.alias("hours_online"),
            share.alias("share"),
        )

    hours_ago = floor(
        seconds_between(col("dt"), latest_timestamp(readings).scalar()) / 3600
    )
    active_hours = (
        drop_null_keys(readings)
        .select("station", hours_ago.alias("hours_ago"))
        .distinct()
    )
    return active_hours.groupBy("station").agg(
        inline(array(*map(compute_coverage, RANGES)))
    )


def boot_sessions(readings: DataFrame) -> DataFrame:
    """Split each station's history at restarts, which appear as a drop in uptime and reset the device counter."""
    uptimes = readings.select(
        "station", "dt", col("uptime_seconds").alias("state")
    ).dropna()
    sessions = materialize(
        find_runs(partition_by_station_hour(uptimes), ["station"], operator.gt)
    )
    return add_row_number(
        sessions, ["station"], [day_of("first_dt")], ["first_dt"], "session_no"
    ).select(
        "station",
        "session_no",
        "first_dt",
        "last_dt",
        "n_readings",
        col("last_state").alias("max_uptime_seconds"),
        (col("first_dt") - make_dt_interval(secs="first_state")).alias("booted_at"),
    )


def stuck_sensor_runs(readings: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of at least ``min_length`` identical values. Missing values do not break a run."""
    sensor_states = (
        struct(
            lit(sensor).alias("sensor"),
            finite_or_null(col(sensor).cast("double")).alias("state"),
        )
        for sensor in FLUCTUATING_SENSORS
    )
    partitioned = partition_by_station_hour(
        drop_null_keys(readings).select("station", "dt", *FLUCTUATING_SENSORS)
    )
    points = partitioned.select("*", inline(array(*sensor_states))).dropna(
        subset="state"
    )
    runs = find_runs(points, ["station", "sensor"], operator.ne, min_length)
    return runs.select(
        "station",
        "sensor",
        "first_dt",
        "last_dt",
        "n_readings",
        col("first_state").alias("value"),
    )


def network_history(readings: DataFrame) -> DataFrame:
    """Return the intervals during which each station's local IP, SSID and public IP were unchanged."""
    complete_readings = drop_null_keys(readings).dropna(subset=_CONNECTION_COLUMNS)
    points = partition_by_station_hour(
        complete_readings.select(
            "station", "dt", struct(*_CONNECTION_COLUMNS).alias("state")
        )
    )
    return find_runs(points, ["station"], operator.ne).selectExpr(
        "station",
        "first_dt AS valid_from",
        "next_dt AS valid_to",
        "first_state.*",
        "n_readings",
    )


def ingestion_delays(readings: DataFrame, late_seconds: float = 120) -> DataFrame:
    """Summarize ingestion delay (server time minus station time) per station and day of receipt."""
    group_keys = ["station", "day"]
    delay = col("delay")
    count = col("count")
    delays = readings.select(
        "station",
        day_of("server_svr_dt").alias("day"),
        seconds_between(col("dt"), col("server_svr_dt")).alias("delay"),
    )
    counts = materialize(delays.groupBy(*group_keys, delay).count().dropna())
    totals = counts.groupBy(*group_keys).agg(
        F.sum(count).alias("n_readings"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        F.sum(when(delay < 0, count).otherwise(0)).alias("ahead"),
        F.sum(when(delay > late_seconds, count).otherwise(0)).alias("late"),
    )
    return totals.join(exact_median(counts, group_keys, "delay"), group_keys).select(
        *group_keys,
        "n_readings",
        "min_delay",
        col("median").alias("median_delay"),
        "max_delay",
        "ahead",
        "late"
    )


def uplink_groups(readings: DataFrame) -> DataFrame:
    """Group stations that are connected through shared public IP addresses and so may fail together."""
    address = col("server_rmt_ip").alias("address")
    station_ips = materialize(
        readings.filter(col("station").isNotNull())
        .select("station", address)
        .distinct()
    )
    # Link each station to the minimum station on its address to avoid generating all pairs.
    hubs = materialize(
        station_ips.dropna().groupBy("address").agg(F.min("station").alias("hub"))
    )
    roots = connected_components(
        station_ips.join(hubs, "address").select("station", "hub")
    ).toDF("station", "root")
    members = (
        station_ips.select("station")
        .distinct()
        .join(roots, "station", "left")
        .join(hubs.groupBy(col("hub").alias("station")).count(), "station", "left")
        .withColumn("group_id", coalesce("root", "station"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum(zeroifnull("count")).alias("addresses")
    )
    return members.join(materialize(groups), "group_id").select(
        "station", "group_id", "group_size", "addresses"
    )


def active_station_counts(readings: DataFrame) -> DataFrame:
    """Compute exact reading and distinct station counts for every range ending on a day with readings.

    Each station-day emits a positive delta on its day and a negative one when it leaves the range or, for the
    station count, when the station next reports. A running sum of the deltas avoids a distinct count per window.
    """
    day = col("day")
    ranges = [
        struct(
            lit(time_range.name).alias("range_name"), lit(time_range.days).alias("days")
        )
        for time_range in RANGES
    ]
    station_days = (
        drop_null_keys(readings)
        .groupBy("station", unix_date(day_of("dt")).alias("day"))
        .agg(F.count("*").alias("n"))
        .withColumn(
            "next_day", lead(day).over(Window.partitionBy("station").orderBy(day))
        )
        .select("*", inline(array(*ranges)))
    )
    deltas = station_days.selectExpr(
        "range_name",
        """stack(3, day,                         n,  1,
                    day + days,                 -n,  0,
                    least(day + days, next_day), 0L, -1) AS (day, readings, stations)""",
    )
    # Both windows have at most one row per calendar day in each partition.
    running_window = Window.partitionBy("range_name").orderBy(day)
    return (
        deltas.groupBy("range_name", "day")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("stations").alias("stations"),
            F.max("readings").alias("own"),
        )
        .withColumns(
            {
                "n_readings": F.sum("readings").over(running_window),
                "stations": F.sum("stations").over(running_window),
            }
        )
        .filter(col("own") > 0)
        .select(
            date_from_unix_date(day).alias("day"),
            "range_name",
            "n_readings",
            "stations",
        )
    )
