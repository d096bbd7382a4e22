"""Tests for the published wide table (one column per series). All stations and readings are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData

from tests.builders import reading, readings, rows
from vanelog.operators.reshape import pivot_wide, wide_layout
from vanelog.operators.rollup import range_rollup
from vanelog.plans.dashboard import publish_wide, read_published_series
from vanelog.session import case_sensitive_columns
from vanelog.sources.outputs import published, published_path
from vanelog.sources.wide_table import write_wide

pytestmark = pytest.mark.usefixtures("spark")


def make_fleet_readings(*stations):
    return readings(
        *(
            reading(f"2024-03-01 10:0{i % 3}", station, lux_avg_lx=i)
            for i, station in enumerate(stations)
        )
    )


def test_large_fleet_is_published_and_read_without_spark_pivot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(GroupedData, "pivot")
    stations = [f"wx_{i:05}" for i in range(20_000)]
    publish_wide(make_fleet_readings(*stations), "day", str(tmp_path))
    schema = pq.read_schema(
        f"{published_path(spark, str(tmp_path), 'wide_day')}/part-00000.parquet"
    )
    assert schema.names == ["timestamp", *(f"{station}_lux" for station in stations)]
    assert rows(
        read_published_series(spark, "day", str(tmp_path)),
        "position",
        "station",
        "last_timestamp",
        "cells",
    ) == [
        (
            i + 1,
            station,
            f"2024-03-01T10:0{i % 3}:00",
            [i if minute == i % 3 else None for minute in range(3)],
        )
        for i, station in enumerate(stations)
    ]


def test_each_published_version_matches_pivot_for_any_station_names(spark, tmp_path):
    for stations in (["wx_a", "WX_A", "wx_a_lux.b", "wx-`é`", ""], [], ["wx_b"]):
        publish_wide(make_fleet_readings(*stations), "day", str(tmp_path))
        with case_sensitive_columns(spark):
            published_df = published(spark, str(tmp_path), "wide_day")
            pivoted_df = pivot_wide(range_rollup(make_fleet_readings(*stations), "day"))
            assert published_df.dtypes == pivoted_df.dtypes and rows(
                published_df
            ) == rows(pivoted_df)
        assert rows(read_published_series(spark, "day", str(tmp_path)), "station") == [
            (station,) for station in sorted(stations)
        ]


def test_output_files_are_size_bounded_and_sorted_by_time(tmp_path):
    df = readings(
        *(
            reading(f"2024-03-01 10:{minute:02}", lux_avg_lx=minute)
            for minute in range(20)
        )
    )
    write_wide(*wide_layout(range_rollup(df, "day")), str(tmp_path), cells_per_file=1)
    values_per_file = [
        pq.read_table(path)["wx_a_lux"].to_pylist()
        for path in sorted(tmp_path.glob("part-*"))
    ]
    assert values_per_file == [[minute] for minute in range(20)]
