"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import reading, readings
from vanelog.operators.merge import dedup_latest, drop_null_keys, join_with_stored
from vanelog.operators.parse import parse_readings
from vanelog.operators.rollup import (
    all_range_rollups,
    range_from_tiers,
    rollup_tiers,
    filter_trailing_window,
)
from vanelog.plans.rollups import publish_tiers
from vanelog.queries import all_queries
from vanelog.sources.snapshot import Snapshot

LAZY_QUERIES = """
    index_links high_water_marks parse_log_records dedup_latest merge_change_log rollup_year wide_rollup
    compare_stations station_extremes extremes_json current_conditions metric_page mask_audit reporting_gaps
    reconcile_host_and_mirror reconcile_mirror_and_table conflicting_resends receipt_delay_daily stuck_sensor_runs
    network_history active_station_counts daily_top_stations trailing_day_per_reading rain_events fill_short_gaps
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, small_export, plan_of):
    return lambda name: plan_of(all_queries()[name](spark, small_export))


@pytest.mark.parametrize("operator", [all_range_rollups, rollup_tiers, dedup_latest])
def test_single_shuffle_after_partial_aggregation(
    spark, small_export, plan_of, operator
):
    plan = plan_of(operator(Snapshot(spark, small_export).readings()))
    assert plan.count("Arguments: hashpartitioning") == 1 and "partial_" in plan


def test_filter_does_not_duplicate_json_parsing(spark, small_export, plan_of):
    plan = plan_of(
        drop_null_keys(parse_readings(Snapshot(spark, small_export).mirror_lines()))
    )
    assert plan.count("from_json(") == 1


def test_small_source_filters_target_with_broadcast_semi_join_before_aggregation(
    spark, small_export, plan_of
):
    snapshot = Snapshot(spark, small_export)
    plan = plan_of(join_with_stored(snapshot.readings(), snapshot.incoming_readings()))
    assert re.search(r"SortAggregate .*\n.*Sort .*\n.*BroadcastHashJoin LeftSemi", plan)


def test_range_query_prunes_reading_and_tier_partitions(table, tmp_path, plan_of):
    table.append(readings(reading("2023-01-01"), reading("2024-03-02 10:00")))
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2024-03-01",
        plan_of(filter_trailing_window(table.scan(), "day")),
    )
    year_df = range_from_tiers(
        publish_tiers(table.read(), str(tmp_path)), table.read(), "year"
    )
    assert re.search(
        r"PartitionFilters: .*width_minutes#\d+ = 60.*month#\d+ >= 2023-03-01",
        plan_of(year_df),
    )
