"""The weather in the readings: daily records, storms, wind, moving totals and gap-free series."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    degrees,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    hour,
    hypot,
    isnotnull,
    lead,
    least,
    lit,
    radians,
    row_number,
    sequence,
    sin,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from vanelog.catalog import RAIN, TEMPERATURE, WIND_SPEED
from vanelog.functions.numbers import finite_or_null, within
from vanelog.functions.times import (
    day_of,
    days,
    floor_minutes,
    epoch_hour,
    minutes,
    seconds_between,
    truncate_time,
)
from vanelog.operators.merge import drop_null_keys
from vanelog.operators.neighbours import nearest_peers
from vanelog.operators.ordered import session_bucket_width, assign_session_ids
from vanelog.operators.rollup import (
    BUCKET_KEY,
    assign_time_buckets,
    mask_outliers,
    rollup,
)
from vanelog.schema import KEY

COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def valid_wind_speed() -> Column:
    """The mean wind speed of a reading, where it is from zero to the chart limit."""
    return within(col(WIND_SPEED.column), 0, WIND_SPEED.limit_hi)


def daily_summary(readings: DataFrame) -> DataFrame:
    """One climate record per station and day. Values beyond the chart limits are skipped."""
    gust = WIND_SPEED.mask(col("vel_max_mph"))
    strongest_first = when(gust.isNotNull(), struct(-gust, "dt"))
    return (
        drop_null_keys(readings)
        .groupBy("station", day_of("dt").alias("day"))
        .agg(
            count("*").alias("n_readings"),
            # One bit per hour counts distinct hours without the extra shuffle of a distinct aggregate.
            expr("bit_count(bit_or(shiftleft(1, hour(dt))))").alias("hours_covered"),
            F.min(TEMPERATURE.mask(col("temps_min_f"))).alias("temp_low"),
            F.max(TEMPERATURE.mask(col("temps_max_f"))).alias("temp_high"),
            avg(TEMPERATURE.believable()).alias("temp_mean"),
            F.max(gust).alias("peak_gust"),
            F.min(strongest_first)["dt"].alias("peak_gust_at"),
            avg(finite_or_null(col("hum_avg_pct"))).alias("humidity"),
            avg("pres_avg_pa").alias("pressure"),
            F.sum(RAIN.believable()).alias("rain_inches"),
        )
    )


def daily_top_stations(readings: DataFrame, places: int = 3) -> DataFrame:
    """Each day's hottest, coldest and windiest stations. A tie goes to the lesser name."""
    records = (
        drop_null_keys(readings)
        .groupBy("station", day_of("dt").alias("day"))
        .agg(
            F.max(TEMPERATURE.believable()).alias("hottest"),
            F.min(TEMPERATURE.believable()).alias("coldest"),
            F.max(valid_wind_speed()).alias("windiest"),
        )
        .unpivot(["station", "day"], None, "category", "value")
        .dropna()
    )
    best_first = when(col("category") == "coldest", col("value")).otherwise(
        -col("value")
    )
    place = row_number().over(
        Window.partitionBy("day", "category").orderBy(best_first, "station")
    )
    return records.withColumn("place", place).filter(col("place") <= places)


def rolling_24h_stats(readings: DataFrame) -> DataFrame:
    """For every station and time, the count, rain and temperature extremes of the 24 hours up to it.

    A sliding frame would sort a whole station in one task and add up each range anew. Instead a range is cut
    into the start of the reading's own hour, 23 whole hours, and the rest of the same hour a day before. To
    get that rest, every reading is echoed 24 hours later. Each part is then a running aggregate within one
    station-hour, and nothing is subtracted, so a dry day has exactly no rain.
    """
    folds = {
        "n_readings": F.sum,
        "rain_24h": F.sum,
        "temp_min_24h": F.min,
        "temp_max_24h": F.max,
    }

    def part(rows: Column, window: WindowSpec) -> Column:
        return struct(
            *(
                fold(when(rows, col(name))).over(window).alias(name)
                for name, fold in folds.items()
            )
        )

    def parts_of(name: str) -> list[Column]:
        return [col(side)[name] for side in ("tail", "between", "head")]

    def total(name: str) -> Column:
        return when(
            coalesce(*parts_of(name)).isNotNull(), sum(map(zeroifnull, parts_of(name)))
        )

    moments = (
        drop_null_keys(readings)
        .groupBy(*KEY)
        .agg(
            count("*").alias("n_readings"),
            F.sum(RAIN.value()).alias("rain_24h"),
            F.min(TEMPERATURE.value()).alias("temp_min_24h"),
            F.max(TEMPERATURE.value()).alias("temp_max_24h"),
        )
        # A column that cannot be null gets no inferred filters, so the three uses below share one scan.
        .withColumn("hour", zeroifnull(epoch_hour("dt")))
    )
    earlier_hours = Window.partitionBy("station").orderBy("hour").rangeBetween(-23, -1)
    whole_hours = (
        moments.groupBy("station", "hour")
        .agg(*(fold(name).alias(name) for name, fold in folds.items()))
        .select("station", "hour", part(lit(True), earlier_hours).alias("between"))
    )
    echo = col("echo")
    same_hour = Window.partitionBy("station", "hour")
    echoes = moments.withColumns(
        {"dt": col("dt") + days(1), "hour": col("hour") + 24, "echo": lit(True)}
    )
    return (
        moments.withColumn("echo", lit(False))
        .unionByName(echoes)
        .withColumn("tail", part(echo, same_hour.orderBy(desc("dt"))))
        .filter(~echo)
        .withColumn("head", part(lit(True), same_hour.orderBy("dt")))
        .join(whole_hours, ["station", "hour"])
        .select(
            *KEY,
            total("n_readings").alias("n_readings"),
            total("rain_24h").alias("rain_24h"),
            least(*parts_of("temp_min_24h")).alias("temp_min_24h"),
            greatest(*parts_of("temp_max_24h")).alias("temp_max_24h"),
        )
    )


def rain_events(readings: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Storms: chains of wet readings at most ``gap_minutes`` apart, with their total and wettest clock hour."""

    def totals() -> list[Column]:
        return [
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("wet_readings").alias("wet_readings"),
            F.sum("rain_inches").alias("rain_inches"),
        ]

    time = col("dt")
    spans = (
        drop_null_keys(readings)
        .filter((col(RAIN.column) > 0) & (col(RAIN.column) <= RAIN.limit_hi))
        .withColumns(
            {
                "first_dt": time,
                "last_dt": time,
                "wet_readings": lit(1),
                "rain_inches": col(RAIN.column),
            }
        )
        .groupBy(
            "station",
            floor_minutes(time, session_bucket_width(gap_minutes)).alias("bucket"),
        )
        .agg(*totals())
    )
    return (
        assign_session_ids(spans, gap_minutes)
        .groupBy("station", "chain", truncate_time("first_dt", "hour").alias("hour"))
        .agg(*totals())
        .groupBy("station", "chain")
        .agg(*totals(), F.max("rain_inches").alias("peak_hour_inches"))
        .withColumnsRenamed({"first_dt": "started_at", "last_dt": "ended_at"})
        .drop("chain")
    )


def wind_rose(readings: DataFrame) -> DataFrame:
    """Per station and compass sector, or ``calm``, how often and how hard the wind blows."""
    speed = col("vel_avg_mph")
    direction = col("dir_avg_deg")
    nearest_point = floor(direction * len(COMPASS_SECTORS) / 360 + 0.5) % len(
        COMPASS_SECTORS
    )
    sector = when(speed == 0, "calm").otherwise(lit(COMPASS_SECTORS)[nearest_point])
    share = col("n_readings") / F.sum("n_readings").over(Window.partitionBy("station"))
    return (
        drop_null_keys(readings)
        .filter(direction.between(0, 360) & speed.between(0, WIND_SPEED.limit_hi))
        .groupBy("station", sector.alias("sector"))
        .agg(
            count("*").alias("n_readings"),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
        .select(
            "station",
            "sector",
            "n_readings",
            share.alias("share"),
            "mean_speed",
            "max_speed",
        )
    )


def vector_wind(readings: DataFrame, width_minutes: int = 60) -> DataFrame:
    """Per station and bucket, the direction and speed of the mean wind vector, so 350° and 10° give 0°.

    ``steadiness`` is that speed over the plain mean speed: 1 for a wind that never turns. Winds that cancel
    out have no direction.
    """
    speed = col("vel_avg_mph")
    direction = col("dir_avg_deg")
    east, north = (avg(speed * wave(radians(direction))) for wave in (sin, cos))
    resultant = hypot(east, north)
    return (
        assign_time_buckets(readings, width_minutes)
        .filter(direction.between(0, 360) & valid_wind_speed().isNotNull())
        .groupBy(*BUCKET_KEY)
        .agg(
            count("*").alias("n_readings"),
            when(
                resultant > 1e-6, F.round(degrees(atan2(east, north)) + 360, 1) % 360
            ).alias("direction"),
            resultant.alias("speed"),
            try_divide(resultant, avg(speed)).alias("steadiness"),
        )
    )


def fill_short_gaps(
    readings: DataFrame, width_minutes: int = 5, gap_minutes: int = 60
) -> DataFrame:
    """An even temperature series, with straight lines between buckets at most ``gap_minutes`` apart."""
    time = col("timestamp")
    value = col("temperature")
    step = col("step")
    steps = col("steps")
    # The window sees buckets, whose number per station is bounded by the calendar.
    in_order = Window.partitionBy("station").orderBy(time)
    apart = seconds_between(time, lead(time).over(in_order)) / 60
    bridge = {
        "steps": when(apart <= gap_minutes, apart / width_minutes)
        .otherwise(1)
        .cast("int"),
        "rise": zeroifnull(lead(value).over(in_order) - value),
    }
    return (
        mask_outliers(rollup(readings, width_minutes, [TEMPERATURE]), [TEMPERATURE])
        .filter(value.isNotNull())
        .withColumns(bridge)
        .withColumn("step", explode(sequence(lit(0), steps - 1)))
        .select(
            "station",
            (time + minutes(step * width_minutes)).alias("timestamp"),
            (value + col("rise") * step / steps).alias("temperature"),
            (step > 0).alias("interpolated"),
        )
    )


def similar_stations(readings: DataFrame, peers: int = 3) -> DataFrame:
    """Each station's nearest peers by daily curve: its mean temperature in each four hours of the day."""
    block = floor(hour("dt") / 4)
    values = drop_null_keys(readings).select(
        "station", block.alias("block"), TEMPERATURE.believable().alias("value")
    )
    curve = array(
        *(avg(when(col("block") == index, col("value"))) for index in range(6))
    )
    curves = values.groupBy("station").agg(curve.alias("vector"))
    return nearest_peers(curves.filter(forall("vector", isnotnull)), peers)
