"""Reconciliation and data quality checks across the host, mirror, deliveries and table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from vanelog.catalog import TEMPERATURE
from vanelog.functions.numbers import finite_or_null
from vanelog.functions.text import is_dated_log, strip_line
from vanelog.functions.times import day_of
from vanelog.operators.manifest import FILE, split_lines
from vanelog.operators.merge import best_versions, has_key, drop_null_keys
from vanelog.schema import COLUMNS, KEY, MEASURES
from vanelog.sources.scratch import materialize


def compare_files(host_logs: DataFrame, mirrored_lines: DataFrame) -> DataFrame:
    """Count the mirror's missing and extra lines for each dated log file, ignoring line order.

    Lines are compared by SHA-256 digest, which shuffles about a twentieth as much data as the full text.
    """

    def hash_lines(lines: DataFrame, on_host: bool) -> DataFrame:
        # Keep blank lines with a null digest so that their file still appears in the comparison.
        digest = unhex(sha2(nullif("line", lit("")), 256))
        return lines.select(
            *FILE, digest.alias("digest"), lit(on_host).alias("on_host")
        )

    def count_lines(occurrences: Column) -> Column:
        return F.sum(
            when(col("digest").isNotNull() & (occurrences > 0), occurrences).otherwise(
                0
            )
        )

    mirrored = mirrored_lines.filter(is_dated_log(col("file_path"))).select(
        "feed",
        col("file_path").alias("file_name"),
        strip_line(col("line")).alias("line"),
    )
    host_count = col("host")
    mirror_count = col("mirror")
    state = (
        when(F.sum(mirror_count) == 0, "host_only")
        .when(F.sum(host_count) == 0, "mirror_only")
        .when(count_lines(F.abs(host_count - mirror_count)) == 0, "equal")
        .otherwise("differs")
    )
    return (
        hash_lines(split_lines(host_logs, keep_blank=True), True)
        .unionByName(hash_lines(mirrored, False))
        .groupBy(*FILE, "digest")
        .agg(
            count_if("on_host").alias("host"), count_if(~col("on_host")).alias("mirror")
        )
        .groupBy(*FILE)
        .agg(
            count_lines(host_count).alias("host_lines"),
            count_lines(mirror_count).alias("mirrored_lines"),
            count_lines(host_count - mirror_count).alias("missing"),
            count_lines(mirror_count - host_count).alias("extra"),
            state.alias("state"),
        )
    )


def compare_tables(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count matching, mismatched and missing keys between the mirror and the table, per station and day."""
    mirror_row = col("mirror")
    table_row = col("table")
    return (
        best_versions(expected, "mirror")
        .join(best_versions(actual, "table"), KEY, "full")
        .groupBy("station", day_of("dt").alias("day"))
        .agg(
            count_if(mirror_row == table_row).alias("same"),
            count_if(mirror_row != table_row).alias("different"),
            count_if(table_row.isNull()).alias("mirror_only"),
            count_if(mirror_row.isNull()).alias("table_only"),
        )
    )


def summarize_station_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two table snapshots, returning key counts, high-water marks and the changed row count per station."""
    old_row = col("old")
    new_row = col("new")
    timestamp = col("dt")
    return (
        best_versions(before, "old")
        .join(best_versions(after, "new"), KEY, "full")
        .groupBy("station")
        .agg(
            count(old_row).alias("rows_before"),
            count(new_row).alias("rows_after"),
            count_if(old_row != new_row).alias("rows_changed"),
            F.max(when(old_row.isNotNull(), timestamp)).alias("mark_before"),
            F.max(when(new_row.isNotNull(), timestamp)).alias("mark_after"),
        )
    )


def conflicting_resends(deliveries: DataFrame) -> DataFrame:
    """Return keys delivered with conflicting values. ``tied`` is true if versions share the highest device counter."""
    valid_rows = drop_null_keys(deliveries)
    temperature = TEMPERATURE.value()
    delivery_counts = valid_rows.groupBy(*KEY).agg(
        count("*").alias("copies"), count_distinct("batch_no").alias("deliveries")
    )
    conflicts = (
        valid_rows.select(*COLUMNS)
        .distinct()
        .groupBy(*KEY, "millis")
        .agg(
            count("*").alias("versions"),
            F.min(temperature).alias("low"),
            F.max(temperature).alias("high"),
        )
        .groupBy(*KEY)
        .agg(
            F.sum("versions").alias("versions"),
            F.max("millis").alias("top_millis"),
            (F.max(struct("millis", "versions"))["versions"] > 1).alias("tied"),
            (F.max("high") - F.min("low")).alias("temperature_spread"),
        )
        .filter(col("versions") > 1)
    )
    return conflicts.join(delivery_counts.filter(col("copies") > 1), KEY).select(
        *KEY,
        "copies",
        "versions",
        "deliveries",
        "top_millis",
        "tied",
        "temperature_spread",
    )


def find_discarded_resends(deliveries: DataFrame) -> DataFrame:
    """Return keys whose last received version is discarded for a lower counter, e.g. after a restart or overflow."""
    counter = col("millis")
    received_at = col("server_svr_dt")
    winner = col("winner")
    last_received = col("last")
    return (
        drop_null_keys(deliveries)
        .groupBy(*KEY)
        .agg(
            F.max(struct(counter, received_at)).alias("winner"),
            F.max(struct(received_at, counter)).alias("last"),
        )
        .filter(
            (last_received["server_svr_dt"] > winner["server_svr_dt"])
            & (last_received["millis"] < winner["millis"])
        )
        .select(
            *KEY,
            winner["millis"].alias("winning_millis"),
            winner["server_svr_dt"].alias("winner_received"),
            last_received["millis"].alias("last_millis"),
            last_received["server_svr_dt"].alias("last_received"),
        )
    )


def count_rule_violations(readings: DataFrame) -> DataFrame:
    """Return the violation count, checked row count and latest violation time per station and violated rule."""
    station = coalesce("station", lit("")).alias("station")

    def summarize_rule(rule: str, is_violation: Column) -> Column:
        last_violation = F.max(when(is_violation, col("dt")))
        return struct(
            lit(rule).alias("rule"),
            count_if(is_violation).alias("violations"),
            last_violation.alias("last_dt"),
        )

    rule_summaries = array(
        *(
            summarize_rule(rule, is_violation)
            for rule, is_violation in _row_rules().items()
        )
    )
    duplicate_summary = (
        _find_duplicate_rows(readings)
        .groupBy(station)
        .agg(
            lit("repeated_row").alias("rule"),
            F.sum("count").alias("violations"),
            F.max("dt").alias("last_dt"),
        )
    )
    return (
        readings.groupBy(station)
        .agg(count("*").alias("checked"), rule_summaries.alias("tallies"))
        .join(duplicate_summary, "station", "left")
        .select(
            "station",
            "checked",
            inline(array_append("tallies", struct("rule", "violations", "last_dt"))),
        )
        .filter(col("violations") > 0)
        .select("station", "rule", "violations", "checked", "last_dt")
    )


def _row_rules() -> dict[str, Column]:
    """Return the violation predicate for each row-level rule. Comparisons with null do not count as violations."""
    rules = {
        "null_key": ~has_key(),
        "direction_range": ~col("dir_avg_deg").between(0, 360),
        "humidity_range": ~finite_or_null(col("hum_avg_pct")).between(0, 100),
    }
    for sensor, _, unit in (name.split("_") for name in MEASURES if "_min_" in name):
        low, mean, high = (
            finite_or_null(col(f"{sensor}_{stat}_{unit}").cast("double"))
            for stat in ("min", "avg", "max")
        )
        rules[f"{sensor}_order"] = (low > mean) | (mean > high) | (low > high)
    return rules


def _find_duplicate_rows(readings: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its ``count``.

    The first pass shuffles only key hashes. Full rows are shuffled only for hashes that occur more than once.
    """
    is_duplicate = col("count") > 1
    hashed = readings.withColumn("key_hash", xxhash64(*KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter(is_duplicate).select("key_hash")
    )
    return (
        hashed.join(duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*COLUMNS)
        .count()
        .filter(is_duplicate)
    )
