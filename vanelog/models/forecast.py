"""One-hour forecasts of temperature and rain, learned from the hourly history of the whole fleet.

An example is a pair of consecutive hours of a station. Its features come only from the first of them and the
hour before that. Models learn from the older examples and are scored on the newest ones.
"""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    exp,
    greatest,
    hour,
    lead,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    minute,
    sin,
    when,
    zeroifnull,
)

from vanelog.catalog import LUX, RAIN, TEMPERATURE
from vanelog.functions.numbers import within
from vanelog.functions.times import minutes, truncate_time
from vanelog.operators.marks import latest_timestamp
from vanelog.operators.merge import drop_null_keys
from vanelog.sources.scratch import materialize

HOLDOUT_HOURS = 48

# Air rarely changes by more degrees than this in an hour. Larger steps are sensor faults, and are cut to size
# so that they do not steer the fit.
_MAX_HOURLY_CHANGE = 4.0

# Pascals; anything outside is a dead sensor.
_PRESSURE_RANGE = (50_000, 110_000)


def forecast_temperature(
    readings: DataFrame, holdout_hours: int = HOLDOUT_HOURS
) -> DataFrame:
    """(station, target_hour, previous, actual, forecast) for the last ``holdout_hours``.

    A ridge regression predicts the step from an hour's last reading to the next hour's mean, from the recent
    trend and the time of day.
    """
    value = col("value")
    mean = col("mean")
    last = col("last")
    values = (
        drop_null_keys(readings)
        .select("station", "dt", TEMPERATURE.believable().alias("value"))
        .dropna()
    )
    hours = _aggregate_hourly(
        values,
        {"mean": avg(value), "first": min_by(value, "dt"), "last": max_by(value, "dt")},
    )
    angle = hour("hour") * (2 * math.pi / 24)
    trends = [last - mean, last - col("first"), mean - _adjacent_hour_value("mean", -1)]
    waves = [wave(angle * harmonic) for harmonic in (1, 2) for wave in (sin, cos)]
    examples = hours.withColumns(
        {
            "actual": _adjacent_hour_value("mean", 1),
            "features": array(
                *(_clamp(trend, _MAX_HOURLY_CHANGE) for trend in trends), *waves
            ),
        }
    ).withColumn("label", _clamp(col("actual") - last, _MAX_HOURLY_CHANGE))
    past, recent = _train_test_split(
        examples.dropna(subset="actual"), readings, holdout_hours
    )
    if past.isEmpty():
        scored = recent.withColumn("prediction", lit(0.0))
    else:
        scored = (
            LinearRegression(regParam=0.01, solver="normal").fit(past).transform(recent)
        )
    forecast = (last + col("prediction")).alias("forecast")
    return scored.select(
        "station", "target_hour", mean.alias("previous"), "actual", forecast
    )


def predict_rain(readings: DataFrame, holdout_hours: int = HOLDOUT_HOURS) -> DataFrame:
    """(station, target_hour, rained, probability) for the last ``holdout_hours``, by logistic regression."""
    rain = within(col(RAIN.column), 0, RAIN.limit_hi)
    wet = (rain > 0).cast("double")
    hours = _aggregate_hourly(
        drop_null_keys(readings),
        {
            "wet": F.max(wet),
            "wet_share": avg(wet),
            "wet_at_end": max_by(wet, when(rain.isNotNull(), col("dt"))),
            "wet_until": F.max(wet * minute("dt") / 60),
            "humidity": avg(within(col("hum_avg_pct"), 0, 100)),
            "pressure": avg(within(col("pres_avg_pa"), *_PRESSURE_RANGE)),
            "light": avg(within(col(LUX.column), 0, LUX.limit_hi)),
        },
    )
    features = array(
        "wet",
        "wet_share",
        "wet_at_end",
        "wet_until",
        coalesce(_adjacent_hour_value("wet_share", -1), "wet_share"),
        zeroifnull(col("humidity") - 70),
        _clamp(col("humidity") - _adjacent_hour_value("humidity", -1), 20),
        _clamp(col("pressure") - _adjacent_hour_value("pressure", -1), 300),
        log1p(zeroifnull("light")),
    )
    examples = hours.withColumns(
        {"label": _adjacent_hour_value("wet", 1), "features": features}
    )
    past, recent = _train_test_split(
        examples.dropna(subset=["wet", "label"]), readings, holdout_hours
    )
    if past.isEmpty():
        scored = recent.withColumn("chance", lit(0.5))
    else:
        model = LogisticRegression(regParam=0.01, family="binomial", tol=1e-4).fit(past)
        scored = recent.withColumn("chance", _predict_probability(model))
    rained = (col("label") > 0).alias("rained")
    return scored.select(
        "station", "target_hour", rained, col("chance").alias("probability")
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """The model's probability for ``features``, from its coefficients alone.

    ``transform`` would send the training summary to the tasks, and with it the session, which cannot be serialized
    once any job in it has observed a metric.
    """
    features = vector_to_array(col("features"))
    margin = sum(
        features[place] * weight
        for place, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-(margin + model.intercept)))


def _aggregate_hourly(
    readings: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    hours = readings.groupBy("station", truncate_time("dt", "hour").alias("hour"))
    return hours.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))


def _adjacent_hour_value(name: str, step: int) -> Column:
    """The station's value in the next (1) or previous (-1) clock hour; null if that hour has no row.

    The window sees one row per hour, however often the station reports.
    """
    in_order = Window.partitionBy("station").orderBy("hour")
    adjacent = lead("hour", step).over(in_order) == col("hour") + minutes(60 * step)
    return when(adjacent, lead(name, step).over(in_order))


def _clamp(change: Column, limit: float) -> Column:
    """A change cut to ``±limit``; zero if it is unknown."""
    return greatest(least(zeroifnull(change), lit(limit)), lit(-limit))


def _train_test_split(
    examples: DataFrame, readings: DataFrame, holdout_hours: int
) -> tuple[DataFrame, DataFrame]:
    """The examples whose target hour is up to, and after, ``holdout_hours`` before the newest reading."""
    cut = latest_timestamp(readings).scalar() - minutes(60 * holdout_hours)
    targets = examples.withColumn("target_hour", col("hour") + minutes(60))
    stored = materialize(targets.withColumn("held_out", col("target_hour") > cut))
    vectors = stored.withColumn("features", array_to_vector(col("features")))
    return vectors.filter(~col("held_out")), vectors.filter("held_out")
