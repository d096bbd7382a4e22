"""Weather analytics and machine learning queries over station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from vanelog.catalog import TEMPERATURE
from vanelog.models import anomalies, forecast, imputation, regimes
from vanelog.operators import climate, distribution
from vanelog.operators.extremes import label_stations
from vanelog.queries import sql_parts as sql
from vanelog.sources.snapshot import Snapshot

# Holdout days of the month. Known temperatures on these days are also imputed to evaluate accuracy.
HELD_OUT_DAYS = [5, 10, 15, 20, 25, 30]


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, peak gust, humidity, pressure and rainfall per station and day."""
    return climate.daily_summary(Snapshot(spark, data_dir).readings())


DAILY_WEATHER_SUMMARY_SQL = f"""
SELECT station, dt::DATE AS day, count(*) AS n_readings, count(DISTINCT hour(dt))::INT AS hours_covered,
       min(temps_min_f) FILTER (temps_min_f BETWEEN -40 AND 140) AS temp_low,
       max(temps_max_f) FILTER (temps_max_f BETWEEN -40 AND 140) AS temp_high,
       avg(temps_avg_f) FILTER (temps_avg_f BETWEEN -40 AND 140) AS temp_mean,
       max(vel_max_mph) FILTER (isfinite(vel_max_mph) AND vel_max_mph <= 60) AS peak_gust,
       first(dt ORDER BY vel_max_mph DESC, dt) FILTER (isfinite(vel_max_mph) AND vel_max_mph <= 60) AS peak_gust_at,
       avg(hum_avg_pct) FILTER (isfinite(hum_avg_pct)) AS humidity, avg(pres_avg_pa) AS pressure,
       sum(rain_inc_in) FILTER (isfinite(rain_inc_in) AND rain_inc_in <= 3) AS rain_inches
FROM {sql.KEYED_READINGS} GROUP BY 1, 2
"""


def daily_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest, coldest and windiest stations for each day."""
    snapshot = Snapshot(spark, data_dir)
    ranked = label_stations(
        climate.daily_top_stations(snapshot.readings()), snapshot.stations()
    )
    return ranked.select("day", "category", "place", "station", "label", "value")


DAILY_TOP_STATIONS_SQL = f"""
WITH records AS (
    SELECT station, dt::DATE AS day, max(temps_avg_f) FILTER (temps_avg_f BETWEEN -40 AND 140) AS hottest,
           min(temps_avg_f) FILTER (temps_avg_f BETWEEN -40 AND 140) AS coldest,
           max(vel_avg_mph) FILTER (vel_avg_mph BETWEEN 0 AND 60) AS windiest
    FROM {sql.KEYED_READINGS} GROUP BY 1, 2)
SELECT day, category,
       row_number() OVER (PARTITION BY day, category ORDER BY if(category = 'coldest', value, -value), station)::INT
           AS place,
       station, coalesce(label, station) AS label, value
FROM (UNPIVOT records ON hottest, coldest, windiest INTO NAME category VALUE value)
LEFT JOIN stations USING (station) QUALIFY place <= 3
"""


def trailing_day_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling 24-hour rainfall and min/max temperature as of every reading."""
    return climate.rolling_24h_stats(Snapshot(spark, data_dir).readings())


TRAILING_DAY_PER_READING_SQL = f"""
SELECT DISTINCT ON (station, dt) station, dt, count(*) OVER w AS n_readings,
       sum(rain_inc_in) FILTER (isfinite(rain_inc_in)) OVER w AS rain_24h,
       min(temps_avg_f) FILTER (isfinite(temps_avg_f)) OVER w AS temp_min_24h,
       max(temps_avg_f) FILTER (isfinite(temps_avg_f)) OVER w AS temp_max_24h
FROM {sql.KEYED_READINGS}
WINDOW w AS (PARTITION BY station ORDER BY dt RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
"""


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rain events with start and end times, total rainfall and peak hourly rainfall."""
    return climate.rain_events(Snapshot(spark, data_dir).readings())


RAIN_EVENTS_SQL = f"""
WITH wet AS (
    SELECT station, dt, rain_inc_in, dt > lag(dt) OVER (PARTITION BY station ORDER BY dt) + INTERVAL 1 HOUR AS starts
    FROM {sql.KEYED_READINGS} WHERE rain_inc_in > 0 AND rain_inc_in <= 3),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station ORDER BY dt) AS storm FROM wet)
SELECT station, min(dt) AS started_at, max(dt) AS ended_at, count(*) AS wet_readings,
       sum(rain_inc_in) AS rain_inches, max(in_hour) AS peak_hour_inches
FROM (SELECT *, sum(rain_inc_in) OVER (PARTITION BY station, storm, {sql.bucket(60)}) AS in_hour FROM numbered)
GROUP BY station, storm
"""


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per station and compass sector."""
    return climate.wind_rose(Snapshot(spark, data_dir).readings())


WIND_ROSE_SQL = f"""
SELECT station,
       if(vel_avg_mph = 0, 'calm', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(dir_avg_deg + 22) // 45 + 1])
           AS sector,
       count(*) AS n_readings, count(*) / sum(count(*)) OVER (PARTITION BY station) AS share,
       avg(vel_avg_mph) AS mean_speed, max(vel_avg_mph) AS max_speed
FROM {sql.KEYED_READINGS} WHERE dir_avg_deg BETWEEN 0 AND 360 AND vel_avg_mph BETWEEN 0 AND 60 GROUP BY 1, 2
"""


def hourly_vector_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly vector mean wind per station. The charts' arithmetic mean is wrong at the 0/360 wraparound."""
    return climate.vector_wind(Snapshot(spark, data_dir).readings())


HOURLY_VECTOR_WIND_SQL = f"""
SELECT station, timestamp, n_readings,
       CASE WHEN speed > 1e-6 THEN round(degrees(atan2(east, north)) + 360, 1) % 360 END AS direction,
       speed, speed / nullif(plain_speed, 0) AS steadiness
FROM (SELECT station, {sql.bucket(60)} AS timestamp, count(*) AS n_readings, avg(vel_avg_mph) AS plain_speed,
             avg(vel_avg_mph * sin(radians(dir_avg_deg))) AS east,
             avg(vel_avg_mph * cos(radians(dir_avg_deg))) AS north, sqrt(east * east + north * north) AS speed
      FROM {sql.KEYED_READINGS} WHERE dir_avg_deg BETWEEN 0 AND 360 AND vel_avg_mph BETWEEN 0 AND 60 GROUP BY 1, 2)
"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to five-minute intervals, interpolating short gaps but not outages."""
    return climate.fill_short_gaps(Snapshot(spark, data_dir).readings())


FILL_SHORT_GAPS_SQL = f"""
WITH known AS (
    SELECT station, timestamp AS t0, temperature AS v0, lead(timestamp) OVER w AS t1, lead(temperature) OVER w AS v1
    FROM {sql.buckets("readings", 5)} WHERE temperature BETWEEN -40 AND 140
    WINDOW w AS (PARTITION BY station ORDER BY timestamp))
SELECT station, t0 AS timestamp, v0 AS temperature, false AS interpolated FROM known
UNION ALL
SELECT station, t, v0 + (v1 - v0) * epoch(t - t0) / epoch(t1 - t0), true
FROM (SELECT *, unnest(range(t0 + INTERVAL 5 MINUTE, t1, INTERVAL 5 MINUTE)) AS t
      FROM known WHERE t1 <= t0 + INTERVAL 1 HOUR)
"""


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbors by daily temperature curve, for fallbacks and cross-checks."""
    return climate.similar_stations(Snapshot(spark, data_dir).readings())


def sigma_clipped_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's min/max temperature after sigma clipping, so sensor spikes do not distort the gauges."""
    return distribution.sigma_clip(Snapshot(spark, data_dir).readings(), TEMPERATURE)


def metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per station and fleet-wide, for choosing gauge ranges and mask limits."""
    return distribution.metric_quantiles(Snapshot(spark, data_dir).readings())


def impute_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the primary temperature from the secondary sensor for missing values and holdout days."""
    is_holdout = dayofmonth("dt").isin(HELD_OUT_DAYS)
    return imputation.impute_temperature(
        Snapshot(spark, data_dir).readings(), is_holdout
    )


# For this and the following models, the reference SQL gives the expected rows and all columns except the prediction.
ROWS_TO_IMPUTE_SQL = f"""
SELECT DISTINCT station, dt, CASE WHEN temps_avg_f BETWEEN -40 AND 140 THEN temps_avg_f END AS actual
FROM {sql.KEYED_READINGS} WHERE tempb_avg_f BETWEEN -40 AND 140 AND (actual IS NULL OR day(dt) IN (5, 10, 15, 20, 25, 30))
"""


def _recent_hour_pairs_sql(agg_expr: str, condition: str) -> str:
    return f"""(
        WITH hours AS (
            SELECT station, {sql.bucket(60)} AS start, {agg_expr} AS value FROM {sql.KEYED_READINGS} WHERE {condition} GROUP BY 1, 2)
        SELECT a.station, b.start AS target_hour, a.value AS previous, b.value AS actual
        FROM hours a JOIN hours b ON a.station = b.station AND b.start = a.start + INTERVAL 1 HOUR
        WHERE b.start > {sql.LATEST_DT} - INTERVAL 48 HOUR)"""


def forecast_next_hour_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next-hour temperature for the last two days, training on all earlier data."""
    return forecast.forecast_temperature(Snapshot(spark, data_dir).readings())


TEMPERATURE_TARGETS_SQL = f"SELECT * FROM {_recent_hour_pairs_sql('avg(temps_avg_f)', 'temps_avg_f BETWEEN -40 AND 140')}"


def predict_rain_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's next-hour rain probability for the last two days, training on all earlier data."""
    return forecast.predict_rain(Snapshot(spark, data_dir).readings())


RAIN_TARGETS_SQL = f"""
SELECT station, target_hour, actual AS rained
FROM {_recent_hour_pairs_sql("max(rain_inc_in) > 0", "rain_inc_in BETWEEN 0 AND 3")}
"""


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hourly station averages into six weather regimes."""
    return regimes.weather_regimes(Snapshot(spark, data_dir).readings())


COMPLETE_HOURS_SQL = f"""
SELECT station, {sql.bucket(60)} AS timestamp,
       avg(temps_avg_f) FILTER (temps_avg_f BETWEEN -40 AND 140) AS temperature,
       avg(hum_avg_pct) FILTER (hum_avg_pct BETWEEN 0 AND 100) AS humidity,
       avg(vel_avg_mph) FILTER (vel_avg_mph BETWEEN 0 AND 60) AS wind_speed,
       avg(lux_avg_lx) FILTER (lux_avg_lx BETWEEN 0 AND 3000) AS lux
FROM {sql.KEYED_READINGS} GROUP BY 1, 2 HAVING temperature + humidity + wind_speed + lux IS NOT NULL
"""


def score_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against its station's baseline and identify its most anomalous feature."""
    return anomalies.score_anomalies(Snapshot(spark, data_dir).readings())
