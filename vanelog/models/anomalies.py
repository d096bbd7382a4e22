"""Detect readings that are within the fixed chart limits but anomalous for their station."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    zeroifnull,
)

from vanelog.catalog import LUX, RAIN, TEMPERATURE, WIND_SPEED
from vanelog.functions.numbers import finite_or_null
from vanelog.operators.merge import drop_null_keys
from vanelog.schema import KEY
from vanelog.sources.scratch import materialize

# Each station's baseline is shrunk towards the fleet baseline, which counts as this many observations.
_FLEET_PRIOR_WEIGHT = 10


class _Signal(NamedTuple):
    """A quantity whose normal range is estimated from its ``tail`` and ``1 - tail`` quantiles.

    ``least_spread`` is a lower bound on the spread. Without it, a station that has only reported one value,
    such as zero rain, would give any other value an infinite score.
    """

    name: str
    value: Column
    least_spread: float
    tail: float = 0.05


def score_anomalies(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each reading by its most anomalous signal, returning (station, dt, score, signal, value, expected).

    A station's baseline is the median and two outer percentiles of each signal, which are robust to sensor faults.
    The score is the distance from the median divided by the spread on that side, and scores above ``threshold``
    are flagged as ``anomalous``. Values outside the chart limits are known to be invalid and are not scored;
    a reading with no valid values scores 0.
    """
    signals = _build_signals()
    scores = col("scores")
    max_index = col("worst")
    names = [signal.name for signal in signals]
    signal_values = drop_null_keys(readings).select(
        *KEY, *(signal.value.alias(signal.name) for signal in signals)
    )
    return (
        signal_values.distinct()
        .join(_fit_baselines(signal_values, signals), "station")
        .withColumn("scores", array(*map(_signal_score, names)))
        .withColumn("worst", array_position(scores, array_max(scores)) - 1)
        .select(
            *KEY,
            zeroifnull(get(scores, max_index)).alias("score"),
            get(lit(names), max_index).alias("signal"),
            get(array(*names), max_index).alias("value"),
            get(array(*(f"{name}_median" for name in names)), max_index).alias(
                "expected"
            ),
        )
        .withColumn("anomalous", col("score") > threshold)
    )


def _build_signals() -> list[_Signal]:
    """Build signals for the sensor values and for differences that stay small in any weather unless a sensor fails.

    The differences use the interquartile range, because a stuck sensor can corrupt them for days.
    """
    temperature = TEMPERATURE.believable()
    speed = WIND_SPEED.believable()
    humidity = finite_or_null(col("hum_avg_pct"))
    low, high, secondary = (
        TEMPERATURE.mask(col(name))
        for name in ("temps_min_f", "temps_max_f", "tempb_avg_f")
    )
    return [
        _Signal("temperature", temperature, 8.0),
        _Signal("humidity", humidity, 12.0),
        _Signal("pressure", col("pres_avg_pa").cast("double"), 800.0),
        _Signal("wind_speed", speed, 5.0),
        _Signal("lux", LUX.believable(), 400.0),
        _Signal("rain_inches", RAIN.believable(), 0.1),
        _Signal("sensor_gap", temperature - secondary, 1.5, tail=0.25),
        _Signal("temperature_swing", high - low, 1.0, tail=0.25),
        _Signal(
            "gust_excess", WIND_SPEED.mask(col("vel_max_mph")) - speed, 4.0, tail=0.25
        ),
        _Signal("oversaturation", humidity - least(humidity, lit(100)), 1.0, tail=0.25),
    ]


def _fit_baselines(signal_values: DataFrame, signals: Sequence[_Signal]) -> DataFrame:
    """Compute ``<signal>_median`` and the spreads ``<signal>_below`` and ``<signal>_above`` for each station."""

    def aggregate_percentiles(signal: _Signal) -> Column:
        percentiles = percentile_approx(
            signal.name, [signal.tail, 0.5, 1 - signal.tail], 200
        )
        return struct(count(signal.name).alias("n"), percentiles.alias("at")).alias(
            signal.name
        )

    def shrink_to_prior(name: str, index: int) -> Column:
        stats = col(f"own.{name}")
        prior = col(f"fleet.{name}.at")[index]
        return prior + zeroifnull(stats["at"][index] - prior) * stats["n"] / (
            stats["n"] + _FLEET_PRIOR_WEIGHT
        )

    profiles = materialize(
        signal_values.rollup("station").agg(
            struct(*map(aggregate_percentiles, signals)).alias("own")
        )
    )
    fleet_profile = profiles.filter(col("station").isNull()).select("own").scalar()
    columns = {}
    for name, _, min_spread, _ in signals:
        low, median, high = (shrink_to_prior(name, index) for index in range(3))
        columns[f"{name}_median"] = median
        columns[f"{name}_below"] = greatest(median - low, lit(min_spread))
        columns[f"{name}_above"] = greatest(high - median, lit(min_spread))
    return (
        profiles.withColumn("fleet", fleet_profile)
        .withColumns(columns)
        .drop("own", "fleet")
    )


def _signal_score(name: str) -> Column:
    deviation = col(name) - col(f"{name}_median")
    return greatest(deviation / col(f"{name}_above"), -deviation / col(f"{name}_below"))
