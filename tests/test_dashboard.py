"""Tests for dashboard time ranges, rollups, outlier masking and chart data formats."""

import json
from datetime import timedelta

import pytest

from tests.builders import at, make_df, reading, readings, rows
from vanelog.catalog import METRIC_NAMES, RANGE_NAMES, WIND_SPEED
from vanelog.operators import reshape
from vanelog.operators.extremes import add_metric_metadata
from vanelog.operators.rollup import (
    mask_outliers,
    order_rollup,
    range_rollup,
    filter_trailing_window,
    window_bounds,
)
from vanelog.plans.dashboard import export_records, build_metric_report, publish_pages
from vanelog.schema import STATIONS_SCHEMA
from vanelog.sources.snapshot import Snapshot

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def day():
    return readings(
        reading("2024-03-01 10:00:29", temps_avg_f=-60.0),
        reading("2024-03-01 10:00:30", temps_avg_f=-40.0),
        reading(
            "2024-03-02 09:56:10", temps_avg_f=50.0, dir_avg_deg=350, rain_inc_in=2.0
        ),
        reading(
            "2024-03-02 09:56:40", temps_avg_f=150.0, dir_avg_deg=10, rain_inc_in=1.5
        ),
        reading("2024-03-02 09:58:00", "wx_b.`x`"),
        reading("2024-03-02 10:00:30", "wx_b.`x`", vel_avg_mph=61.0, lux_avg_lx=13),
    )


@pytest.mark.parametrize(
    ("range_name", "start"),
    [
        ("day", "2024-12-30"),
        ("week", "2024-12-24"),
        ("month", "2024-12-01"),
        ("year", "2024-01-01"),
    ],
)
def test_trailing_window_has_fixed_length_and_inclusive_bounds(range_name, start):
    end = at("2024-12-31")
    readings_df = readings(
        reading(end, None),
        reading(start),
        reading(at(start) - timedelta(microseconds=1)),
    )
    assert rows(window_bounds(readings_df, range_name)) == [(at(start), end)]
    assert rows(filter_trailing_window(readings_df, range_name), "dt") == [
        (at(start),),
        (end,),
    ]


def test_outlier_masking_applies_after_averaging_and_keeps_boundary_values(day):
    assert [
        tuple(row)
        for row in order_rollup(mask_outliers(range_rollup(day, "day"))).collect()
    ] == [
        (at("2024-03-01 10:00"), "wx_a", -40, None, None, None, None),
        (at("2024-03-02 09:56"), "wx_a", 100, None, 180, None, None),
        (at("2024-03-02 09:58"), "wx_b.`x`", None, None, None, None, None),
        (at("2024-03-02 10:00"), "wx_b.`x`", None, None, None, 13, None),
    ]


def test_pivot_infers_series_and_drops_only_all_null_rows_and_columns(day):
    wide_df = reshape.pivot_wide(range_rollup(day, "day"))
    series = [
        "wx_b.`x`_lux",
        "wx_a_rain_inches",
        "wx_a_temperature",
        "wx_a_wind_direction",
        "wx_b.`x`_wind_speed",
    ]
    assert wide_df.columns == ["timestamp", *series]
    assert [
        json.loads(row.record)
        for row in reshape.to_json_records(
            reshape.select_metric(wide_df, "speed")
        ).collect()
    ] == [
        {"timestamp": "2024-03-01T10:00:00", series[-1]: None},
        {"timestamp": "2024-03-02T09:56:00", series[-1]: None},
        {"timestamp": "2024-03-02T10:00:00", series[-1]: 61},
    ]


def test_pivot_includes_all_columns_for_large_fleet():
    fleet_df = readings(
        *(
            reading("2024-03-01 10:00", f"wx_{index}", lux_avg_lx=1)
            for index in range(1100)
        )
    )
    assert len(reshape.pivot_wide(range_rollup(fleet_df, "day")).columns) == 1101


def test_all_null_timestamps_produce_empty_charts():
    rollup_df = range_rollup(readings(reading(None, temps_avg_f=1.0)), "week")
    assert rollup_df.isEmpty()
    assert reshape.pivot_wide(rollup_df).columns == ["timestamp"]


def test_records_keep_timestamps_when_no_station_reports_metric():
    rollup_df = range_rollup(
        readings(reading("2024-03-01 10:00", temps_avg_f=1.0)), "day"
    )
    records_df = reshape.build_metric_records(rollup_df, WIND_SPEED)
    assert rows(records_df, "series", "record") == [
        (0, '{"timestamp":"2024-03-01T10:00:00"}')
    ]


def test_exported_records_are_json_lines_in_time_order(spark, small_export, tmp_path):
    records_df = export_records(
        Snapshot(spark, small_export).readings(), "lux", "week", str(tmp_path)
    )
    written_lines = [
        line
        for part in sorted(tmp_path.glob("week_lux/*/part-*"))
        for line in part.read_text().splitlines()
    ]
    assert (
        written_lines
        == [record for _, record in rows(records_df, "timestamp", "record")]
        and len(written_lines) > 1
    )


def test_unknown_metric_uses_default_metadata():
    metadata_df = add_metric_metadata(make_df([("lux",), ("snow",)], "metric string"))
    assert rows(metadata_df) == [
        ("lux", "lux_avg_lx", "Light Level (lx)", 0, 2000),
        ("snow", None, "Value", 0, 100),
    ]


@pytest.mark.parametrize(
    ("metric", "range_name"), [("speed", "day"), ("lux", "decade")]
)
def test_metric_report_rejects_unknown_metric_or_range(day, metric, range_name):
    with pytest.raises(ValueError, match="unknown"):
        build_metric_report(day, make_df([], STATIONS_SCHEMA), metric, range_name)


@pytest.fixture(scope="module")
def all_points(spark, awkward_export, tmp_path_factory):
    return publish_pages(
        Snapshot(spark, awkward_export).readings(),
        str(tmp_path_factory.mktemp("pages")),
    ).collect()


@pytest.mark.parametrize("range_name", RANGE_NAMES)
@pytest.mark.parametrize("metric", METRIC_NAMES)
def test_metric_report_matches_published_points_on_shared_time_axis(
    spark, awkward_export, all_points, metric, range_name
):
    snapshot = Snapshot(spark, awkward_export)
    range_points = [point for point in all_points if point.range_name == range_name]
    time_axis = sorted({point.timestamp for point in range_points})
    values = {
        (point.series_name, point.timestamp): point.value
        for point in range_points
        if point.metric == metric
    }

    report_rows = (
        build_metric_report(
            snapshot.readings(), snapshot.stations(), metric, range_name
        )
        .dropna(subset="x")
        .collect()
    )
    assert {row.series_name for row in report_rows} == {name for name, _ in values}
    for row in report_rows:
        assert row.x == time_axis
        assert row.y == [values.get((row.series_name, time)) for time in time_axis]
