"""Identify weather regimes by clustering station-hours."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from vanelog.catalog import LUX, TEMPERATURE
from vanelog.functions.numbers import within
from vanelog.functions.times import truncate_time
from vanelog.operators.climate import valid_wind_speed
from vanelog.operators.merge import drop_null_keys
from vanelog.sources.scratch import materialize


def weather_regimes(
    readings: DataFrame, num_regimes: int = 6, seed: int = 0
) -> DataFrame:
    """Return each station-hour's mean temperature, humidity, wind and light, with a zero-based ``regime`` label.

    The four means are standardized and clustered with k-means. Hours missing any of them are dropped.
    """
    measures = {
        "temperature": TEMPERATURE.believable(),
        "humidity": within(col("hum_avg_pct"), 0, 100),
        "wind_speed": valid_wind_speed(),
        "lux": within(col(LUX.column), 0, LUX.limit_hi),
    }
    hourly = materialize(
        drop_null_keys(readings)
        .groupBy("station", truncate_time("dt", "hour").alias("timestamp"))
        .agg(*(avg(value).alias(name) for name, value in measures.items()))
        .dropna()
    )
    stats = hourly.agg(
        *(struct(avg(name), stddev_pop(name)) for name in measures)
    ).first()
    if not any(stddev for _, stddev in stats):
        return hourly.withColumn("regime", lit(0))
    scaled = (
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(measures, stats)
    )
    points = hourly.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=num_regimes, seed=seed, initSteps=3, tol=0.01, predictionCol="regime"
    ).fit(points)
    return model.transform(points).drop("features")
