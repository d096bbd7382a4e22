"""Tests for skew-handling operators, checked against brute-force implementations on data with a hot key."""

import math
import random
import statistics
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, floor

from tests.builders import at, make_df, reading, readings, rows
from tests.compare import close
from vanelog.catalog import METRICS, TEMPERATURE
from vanelog.operators.climate import rain_events, similar_stations
from vanelog.operators.components import connected_components
from vanelog.operators.distribution import (
    PERCENTILES,
    exact_median,
    metric_quantiles,
    sigma_clip,
)
from vanelog.operators.neighbours import nearest_peers
from vanelog.operators.ordered import (
    find_runs,
    partition_by_station_hour,
    add_preceding_max,
    add_row_number,
)
from vanelog.queries import weather
from vanelog.sources.snapshot import Snapshot

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(1)


def test_row_number_and_running_max_carry_across_chunks(chance):
    values = [chance.randrange(position + 50) for position in range(500)]
    source_df = make_df(
        [("hot", *row) for row in enumerate(values)] + [("cold", 77, 1)],
        "key string, place int, value int",
    )
    chunks = [floor(col("place") / 100), floor(col("place") / 7)]
    assert rows(
        add_row_number(source_df, ["key"], chunks, ["place"], "n"), "key", "place", "n"
    ) == [
        ("cold", 77, 1),
        *(("hot", position, position + 1) for position in range(500)),
    ]
    actual = rows(
        add_preceding_max(source_df, ["key"], chunks, ["place"], "value", "top"),
        "key",
        "place",
        "top",
    )
    assert [preceding_max for _, _, preceding_max in actual] == [
        None,
        None,
        *accumulate(values[:-1], max),
    ]


@pytest.mark.parametrize("min_length", [1, 6])
def test_runs_are_merged_across_hour_boundaries(chance, min_length):
    points, time = [], at("2024-03-09 20:00")
    for _ in range(150):
        state = chance.randrange(3)
        for _ in range(chance.choice([1, 1, 2, 5, 40])):
            time += timedelta(minutes=chance.choice([1, 1, 5, 15, 200]))
            points += [("wx_a", time, state)] * chance.choice([1, 1, 1, 2])
    runs = [
        [time for _, time, _ in run]
        for _, run in groupby(points, key=lambda point: point[2])
    ]
    next_starts = [run[0] for run in runs[1:]] + [None]
    expected = [
        (run[0], run[-1], len(run), next_start)
        for run, next_start in zip(runs, next_starts)
        if len(run) >= min_length
    ]

    source_df = make_df(points, "station string, dt timestamp_ntz, state int")
    runs_df = find_runs(
        partition_by_station_hour(source_df),
        ["station"],
        lambda previous, current: previous != current,
        min_length,
    )
    assert rows(runs_df, "first_dt", "last_dt", "n_readings", "next_dt") == expected


@pytest.mark.parametrize(
    ("gap_minutes", "sizes"), [(7, [2, 1, 1]), (8, [3, 1]), (135, [4])]
)
def test_rain_events_are_sessionized_by_configured_gap(gap_minutes, sizes):
    rain_df = readings(
        *(
            reading(f"2024-03-01 {time}", rain_inc_in=0.25)
            for time in ("10:00", "10:07", "10:15", "12:30")
        )
    )
    assert [
        size
        for _, size in rows(
            rain_events(rain_df, gap_minutes), "started_at", "wet_readings"
        )
    ] == sizes


def test_connected_components_handles_long_chains_and_large_stars(chance):
    nodes = chance.sample(range(1000), 400)
    chain, star = nodes[:100], nodes[100:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
        (2000, 2000),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )
    assert rows(connected_components(make_df(edges, "a int, b int"))) == expected


def test_medians_are_exact(chance):
    groups = {
        "dense": [chance.gauss(1e9, 10) for _ in range(1000)],
        "copies": [2.0] * 500 + [chance.uniform(-5, 5) for _ in range(501)],
        "apart": [-1e12, 0.000001],
        "single": [-0.5],
    }
    source_df = make_df(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value double",
    )
    medians_df = exact_median(
        source_df.groupBy("key", "value").count(), ["key"], "value"
    )
    assert dict(rows(medians_df)) == {
        key: statistics.median(groups[key]) for key in groups
    }


def reference_sigma_clip(values: list[float]) -> tuple:
    remaining, passes = [Fraction(value) for value in values], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(values) - len(remaining),
                passes,
                float(min(remaining)),
                float(max(remaining)),
                float(mean),
            )
        remaining, passes = inliers, passes + 1


def test_sigma_clip_is_exact_when_threshold_falls_inside_bin(chance):
    stations = {
        "tenths": [round(chance.gauss(50, 8), 1) for _ in range(800)]
        + [-196.6, 490.1, 120.0],
        "within one bin": [100 + chance.gauss(0, 0.001) for _ in range(600)] + [100.01],
        "ever wider": [0.0] * 30 + [10.0**power for power in range(8)],
        "exactly three sigmas": [50.1] * 9 + [70.3],
        "constant": [0.1] * 7,
    }
    invalid_rows = [
        reading(None, "constant", temps_avg_f=math.nan),
        reading(None, None, temps_avg_f=1.0),
        reading(None, "none"),
    ]
    readings_df = readings(
        *(
            reading(None, name, temps_avg_f=value)
            for name in stations
            for value in stations[name]
        ),
        *invalid_rows,
    )
    expected = [
        (name, *reference_sigma_clip(stations[name])) for name in sorted(stations)
    ]
    assert close(rows(sigma_clip(readings_df, TEMPERATURE)), expected)


def test_sigma_clip_matches_reference_on_export(spark, medium_export):
    values = rows(
        Snapshot(spark, medium_export)
        .readings()
        .select("station", "temps_avg_f")
        .dropna()
    )
    stations = groupby(values, key=lambda row: row[0])
    expected = [
        (name, *reference_sigma_clip([value for _, value in group]))
        for name, group in stations
    ]
    assert close(rows(weather.sigma_clipped_extremes(spark, medium_export)), expected)


def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, awkward_export, chance
):
    hot_key_df = readings(
        *(reading(None, "hot", temps_avg_f=chance.gauss(50, 10)) for _ in range(20_000))
    )
    readings_df = (
        Snapshot(spark, awkward_export)
        .readings()
        .union(hot_key_df)
        .dropna(subset="station")
    )
    records = readings_df.collect()
    quantile_rows = metric_quantiles(readings_df).collect()
    assert sum(row.scope == "fleet" for row in quantile_rows) == len(METRICS)
    columns = {metric.name: metric.column for metric in METRICS}
    for row in quantile_rows:
        group = (
            record[columns[row.metric]]
            for record in records
            if row.station in ("", record.station)
        )
        values = sorted(
            value for value in group if value is not None and math.isfinite(value)
        )
        assert row.n_values == len(values)
        for name, probability in PERCENTILES.items():
            ranks = (
                rank for rank, value in enumerate(values, start=1) if value == row[name]
            )
            assert (
                min(abs(rank - probability * len(values)) for rank in ranks)
                <= 0.001 * len(values) + 1
            )


def test_nearest_peers_are_exact_across_cells_and_with_duplicate_vectors(chance):
    vectors = [
        [chance.gauss(centre, 1) for _ in range(6)]
        for centre in (0, 3, 40)
        for _ in range(100)
    ]
    points = {
        f"wx_{index}": vector
        for index, vector in enumerate([*vectors, *[vectors[0]] * 150, [1e6] * 6])
    }
    expected = []
    for name, vector in sorted(points.items()):
        neighbours = sorted(
            (math.dist(vector, peer_vector), peer)
            for peer, peer_vector in points.items()
            if peer != name
        )
        expected += [
            (name, rank, peer, distance)
            for rank, (distance, peer) in enumerate(neighbours[:3], start=1)
        ]
    peers_df = nearest_peers(
        make_df(points.items(), "station string, vector array<double>"),
        peers=3,
        cell_size=12,
    )
    assert close(rows(peers_df), expected)


def test_similar_stations_excludes_incomplete_daily_profiles():
    def make_profile(station, temperature, hours=(0, 4, 8, 12, 16, 20)):
        return [
            reading(f"2024-03-01 {hour:02}:00", station, temps_avg_f=temperature)
            for hour in hours
        ]

    readings_df = readings(
        *make_profile("a", 10.0),
        *make_profile("a", 500.0, [1]),
        *make_profile("b", 12.0),
        *make_profile("c", 10.0, [0]),
    )
    assert close(
        rows(similar_stations(readings_df)),
        [("a", 1, "b", math.sqrt(24)), ("b", 1, "a", math.sqrt(24))],
    )
