"""Impute missing or invalid primary temperature readings from a station's secondary sensor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from vanelog.catalog import TEMPERATURE
from vanelog.operators.merge import drop_null_keys
from vanelog.schema import KEY
from vanelog.sources.scratch import materialize

# L2 penalty in squared degrees, added to the secondary sensor's sum of squares so that a station with a narrow
# temperature range gets a near-constant offset instead of an unstable slope.
_RIDGE_PENALTY = 25.0


def sensor_pairs(readings: DataFrame) -> DataFrame:
    """Return (station, dt, actual, second) for valid secondary readings. ``actual`` is null if the primary is invalid."""
    secondary = TEMPERATURE.mask(col("tempb_avg_f")).alias("second")
    return (
        drop_null_keys(readings)
        .select(*KEY, TEMPERATURE.believable().alias("actual"), secondary)
        .dropna(subset="second")
    )


def fit_calibration(pairs: DataFrame) -> DataFrame:
    """Fit ``actual - second = offset + slope * (second - centre)`` for each station.

    Differences far outside the station's interquartile range are excluded, since spikes and stuck values would
    bias the fit. Differences are pre-aggregated into 0.1-degree bins (at most 3,601 rows per station), and both
    the quartiles and the fit are computed from those bins.
    """
    secondary = col("second")
    diff = col("actual") - col("second")
    count = col("n")
    sum_terms = {
        "n": lit(1),
        "x": secondary,
        "y": diff,
        "xx": secondary * secondary,
        "xy": secondary * diff,
    }
    station_window = Window.partitionBy("station")
    diff_bin = col("tenths")
    q1 = col("low")
    q3 = col("high")
    outlier_margin = 2 * (q3 - q1) + 5
    mean_x = col("x") / count

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, diff_bin)).over(station_window)

    return (
        pairs.dropna(subset="actual")
        .groupBy("station", F.round(diff * 10).alias("tenths"))
        .agg(*(F.sum(term).alias(name) for name, term in sum_terms.items()))
        .withColumn(
            "share",
            F.sum(count).over(station_window.orderBy(diff_bin))
            / F.sum(count).over(station_window),
        )
        .withColumns({"low": quantile(0.25), "high": quantile(0.75)})
        .filter(diff_bin.between(q1 - outlier_margin, q3 + outlier_margin))
        .groupBy("station")
        .agg(*(F.sum(name).alias(name) for name in sum_terms))
        .select(
            "station",
            mean_x.alias("centre"),
            (col("y") / count).alias("offset"),
            (
                (col("xy") - mean_x * col("y"))
                / (col("xx") - mean_x * col("x") + _RIDGE_PENALTY)
            ).alias("slope"),
        )
    )


def estimate_temperature(pairs: DataFrame, calibration: DataFrame) -> DataFrame:
    """Return (station, dt, actual, estimate). Uncalibrated stations fall back to the fleet's mean offset."""
    station_correction = col("offset") + col("slope") * (col("second") - col("centre"))
    estimate = col("second") + coalesce(
        station_correction, calibration.agg(avg("offset")).scalar(), lit(0.0)
    )
    return pairs.join(calibration, "station", "left").select(
        *KEY, "actual", estimate.alias("estimate")
    )


def impute_temperature(
    readings: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Impute missing temperatures and those in ``held_out`` rows, which are excluded from the calibration."""
    pairs = sensor_pairs(readings)
    should_impute = (
        col("actual").isNull()
        if held_out is None
        else col("actual").isNull() | held_out
    )
    calibration = materialize(fit_calibration(pairs.filter(~should_impute)))
    return estimate_temperature(pairs.filter(should_impute).distinct(), calibration)
