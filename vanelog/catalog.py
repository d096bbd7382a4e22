"""Metric definitions and trailing time ranges used for charts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from vanelog.functions.numbers import MAX_DOUBLE, finite_or_null, within


@dataclass(frozen=True)
class Metric:
    """A charted metric with its source column, display settings and outlier limits."""

    name: str
    column: str
    axis_label: str
    gauge: tuple[float, float]
    limit_lo: float = -MAX_DOUBLE
    limit_hi: float = MAX_DOUBLE
    summed: bool = False

    def value(self) -> Column:
        """Return the source column as a double, with non-finite values set to null."""
        return finite_or_null(col(self.column).cast("double"))

    def believable(self) -> Column:
        """Return the source column as a double, with values outside the outlier limits set to null."""
        return self.mask(col(self.column).cast("double"))

    def aggregate(self) -> Column:
        """Return the aggregate expression: a sum for additive metrics, otherwise an arithmetic mean."""
        return F.sum(self.value()) if self.summed else avg(self.value())

    def mask(self, value: Column) -> Column:
        """Return ``value`` if it is within the outlier limits (inclusive), otherwise null."""
        return within(value, self.limit_lo, self.limit_hi)

    def breaches(self, value: Column) -> Column:
        """Check whether a finite ``value`` is outside the outlier limits."""
        return (value < self.limit_lo) | (value > self.limit_hi)

    @property
    def limited(self) -> bool:
        return self.limit_lo > -MAX_DOUBLE or self.limit_hi < MAX_DOUBLE


@dataclass(frozen=True)
class Range:
    """A lookback window ending at the latest reading, and the bucket width used to chart it."""

    name: str
    days: int
    bucket_minutes: int


# Name, source column, axis label, gauge range and outlier limits of each metric.
TEMPERATURE = Metric(
    "temperature",
    "temps_avg_f",
    "Temperature (°F)",
    (-20, 120),
    limit_lo=-40,
    limit_hi=140,
)
WIND_SPEED = Metric(
    "wind_speed", "vel_avg_mph", "Wind Speed (mph)", (0, 50), limit_hi=60
)
WIND_DIRECTION = Metric("wind_direction", "dir_avg_deg", "Wind Direction (°)", (0, 360))
LUX = Metric("lux", "lux_avg_lx", "Light Level (lx)", (0, 2000), limit_hi=3000)
RAIN = Metric(
    "rain_inches", "rain_inc_in", "Rainfall (in)", (0, 5), limit_hi=3, summed=True
)

METRICS = (TEMPERATURE, WIND_SPEED, WIND_DIRECTION, LUX, RAIN)
METRIC_NAMES = [metric.name for metric in METRICS]
LIMITED_METRICS = tuple(metric for metric in METRICS if metric.limited)

# Axis label and gauge range for a metric that is not in the catalogue.
FALLBACK_LABEL, FALLBACK_GAUGE = "Value", (0, 100)

# Name, lookback in days and bucket width in minutes of each range, shortest first.
RANGES = (
    Range("day", 1, 1),
    Range("week", 7, 5),
    Range("month", 30, 15),
    Range("year", 365, 60),
)
RANGE_NAMES = [time_range.name for time_range in RANGES]


def get_metric(name: str) -> Metric:
    """Look up a metric by name, raising ``ValueError`` if it is unknown."""
    if name not in METRIC_NAMES:
        raise ValueError(
            f"unknown metric {name!r}; choose one of {', '.join(METRIC_NAMES)}"
        )
    return METRICS[METRIC_NAMES.index(name)]


def get_range(name: str) -> Range:
    """Look up a range by name, raising ``ValueError`` if it is unknown."""
    if name not in RANGE_NAMES:
        raise ValueError(
            f"unknown range {name!r}; choose one of {', '.join(RANGE_NAMES)}"
        )
    return RANGES[RANGE_NAMES.index(name)]


def explode_metrics(
    columns_fn: Callable[[Metric], Mapping[str, Column]],
    metrics: Sequence[Metric] = METRICS,
) -> Column:
    """Unpivot to one row per metric, with its name in ``metric`` and the columns returned by ``columns_fn``.

    The columns may be aggregates, in which case rows are exploded after the aggregation instead of before it.
    """
    rows = ({"metric": lit(metric.name), **columns_fn(metric)} for metric in metrics)
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )
