"""High-water marks: each station's latest stored timestamp, where its next incremental sync starts.

Unlike a streaming watermark, these are tracked per station, so one station's progress never causes a lagging
station's rows to be dropped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from vanelog.catalog import RANGES
from vanelog.functions.times import date_key, seconds_between, truncate_time
from vanelog.operators.merge import drop_null_keys
from vanelog.schema import KEY

# Sorts before every file name, so a station without a watermark is synced from its first file.
NO_WATERMARK = "00000000"

_SECONDS_PER_DAY = 24 * 60 * 60


def high_water_marks(readings: DataFrame) -> DataFrame:
    """Return (station, last_ts) for every station; ``last_ts`` is null if all of its timestamps are null."""
    return (
        readings.filter(col("station").isNotNull())
        .groupBy("station")
        .agg(F.max("dt").alias("last_ts"))
    )


def latest_timestamp(readings: DataFrame) -> DataFrame:
    """Return one row with the maximum timestamp as ``latest``. Time ranges end there, not at the current time."""
    return readings.agg(F.max("dt").alias("latest"))


def start_date(watermark: Column) -> Column:
    """Return the ``YYYYMMDD`` date of the oldest file to scan when syncing from ``watermark``."""
    return coalesce(date_key(watermark), lit(NO_WATERMARK))


def watermark_report(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Report each stored or registered station's watermark, its lag, and the shortest range that includes it."""
    lag = col("lag_seconds")
    shortest_range = coalesce(
        *(
            when(lag <= time_range.days * _SECONDS_PER_DAY, time_range.name)
            for time_range in RANGES
        ),
        lit("none")
    )
    return (
        high_water_marks(readings)
        .join(
            stations.select("station", lit(True).alias("registered")), "station", "full"
        )
        .select(
            "station",
            col("registered").isNotNull().alias("registered"),
            "last_ts",
            start_date(col("last_ts")).alias("start_date"),
            seconds_between(col("last_ts"), latest_timestamp(readings).scalar()).alias(
                "lag_seconds"
            ),
        )
        .withColumn("shown_in", shortest_range)
    )


def find_missed_readings(
    records: DataFrame, stored: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return records that are older than their station's watermark but missing from ``stored``."""
    before_watermark = (
        records.join(watermarks, "station")
        .filter(col("dt") < col("last_ts"))
        .drop("last_ts")
    )
    return before_watermark.join(stored.select(*KEY), KEY, "left_anti")


def apply_watermarks(batches: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add ``is_new`` and ``mark_after``, the station's watermark after the batch, to each row with a non-null key.

    A row is new if it is later than both the initial watermark and the station's timestamps in earlier batches.
    """
    keyed = drop_null_keys(batches)
    previous_watermark = col("mark_before")
    # Include the hour in the join key to avoid skew from busy stations; the window sees one row per join key.
    join_keys = ["station", "batch_no", "hour"]
    with_hour = keyed.withColumn("hour", truncate_time("dt", "hour"))
    running_window = Window.partitionBy("station").orderBy("batch_no")
    preceding_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
    batch_watermarks = (
        with_hour.groupBy(*join_keys)
        .agg(F.max("dt").alias("newest"))
        .join(watermarks, "station", "left")
        .withColumn(
            "mark_before", greatest("last_ts", F.max("newest").over(preceding_window))
        )
        .withColumn(
            "mark_after", greatest("last_ts", F.max("newest").over(running_window))
        )
    )
    is_new = previous_watermark.isNull() | (col("dt") > previous_watermark)
    return with_hour.join(batch_watermarks, join_keys).select(
        *keyed.columns, is_new.alias("is_new"), "mark_after"
    )
