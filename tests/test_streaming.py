"""Tests for streaming jobs, including checkpoint recovery and micro-batch replay."""

from pathlib import Path

import pytest

from tests.builders import (
    at,
    list_data_files,
    deliveries,
    make_df,
    lines,
    log_line,
    reading,
    readings,
    rows,
)
from vanelog.sources.log_tree import export_logs, stream_logs
from vanelog.sources.outputs import published
from vanelog.sources.rejects import RejectStore
from vanelog.streaming.deliveries import stream_deliveries
from vanelog.streaming.ingest import ingest_stream, live_dashboard
from vanelog.streaming.monitors import LimitAlerts, WatermarkFilter, OnlineSessions
from vanelog.streaming.summaries import LiveExtremes, LiveRollup

TEN, ELEVEN, NOON = (f"2024-03-01T{hour}:00:00" for hour in (10, 11, 12))


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that sends rows to a job rooted at ``tmp_path``, runs the batch and then replays it."""

    def deliver_and_replay(start_query, *records):
        deliveries(*records).write.parquet(
            str(tmp_path / "inbox"), mode="append", partitionBy="batch_no"
        )
        stream_df = stream_deliveries(spark, str(tmp_path / "inbox"))
        start_query(stream_df, every=None).awaitTermination()
        delete_last_commit(tmp_path / "checkpoint")
        start_query(stream_df, every=None).awaitTermination()

    return deliver_and_replay


def test_ingest_resumes_from_checkpoint_and_is_idempotent_on_replay(
    mirror, table, tmp_path
):
    def ingest_and_count_lines() -> int:
        query = ingest_stream(
            mirror.stream(files_per_batch=1),
            table,
            str(tmp_path / "checkpoint"),
            every=None,
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    mirror.adopt(lines(log_line(TEN, millis=5), "junk"))
    assert ingest_and_count_lines() == 2
    mirror.adopt(
        lines(
            log_line(TEN, millis=4),
            log_line("1970-01-01T00:00:06", millis=6),
            log_line(None),
        )
    )
    assert ingest_and_count_lines() == 3
    files_before = list_data_files(table.path)
    delete_last_commit(tmp_path / "checkpoint")
    assert ingest_and_count_lines() == 3
    assert ingest_and_count_lines() == 0

    assert (
        rows(table.read(), "millis") == [(5,), (6,)]
        and list_data_files(table.path) == files_before
    )
    assert rows(RejectStore.of_lines(table).read(), "reason") == [
        ("malformed",),
        ("no_time",),
    ]


def test_live_dashboard_drops_superseded_and_expired_readings(spark, table, tmp_path):
    root, out_dir = tmp_path / "logs", str(tmp_path)
    export_logs(
        lines(log_line(TEN, temps_avg_f=1), log_line(NOON, millis=1, temps_avg_f=500)),
        str(root),
    )
    query = live_dashboard(
        stream_logs(spark, str(root)),
        table,
        out_dir,
        str(tmp_path / "checkpoint"),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert rows(published(spark, out_dir, "chart"), "timestamp", "temperature") == [
            (at(TEN), 1),
            (at(NOON), None),
        ]
        new_logs_df = lines(
            log_line(NOON, millis=2, temps_avg_f=2),
            log_line("2024-03-02T12:00:00"),
            file_path="later.txt",
        )
        export_logs(new_logs_df, str(root))
        query.processAllAvailable()
    finally:
        query.stop()
    chart_df = published(spark, out_dir, "chart")
    assert rows(chart_df, "timestamp", "temperature") == [
        (at(NOON), 2),
        (at("2024-03-02 12:00"), None),
    ]


def test_live_rollup_aggregates_only_latest_reading_versions(spark, tmp_path, deliver):
    job = LiveRollup(spark, str(tmp_path))
    fields = {"millis": 1, "rain_inc_in": 1.0, "batch_no": 1}
    deliver(
        job.start,
        reading(TEN, **fields),
        reading("2024-03-01 10:04", **fields),
        reading(NOON, **fields),
    )
    deliver(job.start, reading(TEN, millis=2, rain_inc_in=0.25, batch_no=2))
    assert rows(job.rollup(), "timestamp", "n_readings", "rain_inches") == [
        (at(TEN), 2, 1.25),
        (at(NOON), 1, 1),
    ]


def test_correction_retracts_previous_extreme(table, tmp_path, deliver):
    table.append(
        readings(
            reading(TEN, millis=1, temps_avg_f=500.0),
            reading("2024-02-01", temps_avg_f=50.0),
        )
    )
    job = LiveExtremes(table, str(tmp_path))
    deliver(job.start, reading(TEN, millis=2, batch_no=1))
    assert rows(job.extremes()) == [("wx_a", "temperature", 50, 50, 1)]


def test_watermarks_advance_between_deliveries_even_within_one_micro_batch(
    spark, tmp_path, deliver
):
    job = WatermarkFilter(spark, str(tmp_path))

    def start_query(stream_df, every):
        return job.start(
            stream_df,
            make_df([("wx_a", at(TEN))], "station string, last_ts timestamp_ntz"),
            every,
        )

    deliver(
        start_query,
        *(reading(ts, batch_no=1) for ts in (NOON, TEN, ELEVEN)),
        reading(ELEVEN, batch_no=2),
    )
    deliver(
        start_query, reading(NOON, batch_no=3), reading(TEN, "wx_lagging", batch_no=3)
    )
    assert rows(job.tallies()) == [
        ("wx_a", 1, 2, 1, at(NOON)),
        ("wx_a", 2, 0, 1, at(NOON)),
        ("wx_a", 3, 0, 1, at(NOON)),
        ("wx_lagging", 3, 1, 0, at(TEN)),
    ]
    assert (job.accepted().count(), job.dropped().count()) == (3, 3)


def test_alerts_are_emitted_once_and_never_updated(spark, tmp_path, deliver):
    job = LimitAlerts(spark, str(tmp_path))
    samples = [(1, 150.0), (1, -50.0), (2, 400.0)]
    deliver(
        job.start,
        *(
            reading(TEN, temps_avg_f=temp, vel_avg_mph=60.0, batch_no=batch)
            for batch, temp in samples
        ),
    )
    deliver(job.start, reading(TEN, temps_avg_f=500.0, vel_avg_mph=61.0, batch_no=3))
    assert rows(job.alerts(), "metric", "value", "batch_no") == [
        ("temperature", 150, 1),
        ("wind_speed", 61, 3),
    ]


def test_late_reading_merges_two_sessions(spark, tmp_path, deliver):
    job = OnlineSessions(spark, str(tmp_path))
    assert job.spells().isEmpty()
    deliver(job.start, reading(TEN, batch_no=1), reading(NOON, batch_no=1))
    assert job.spells().count() == 2
    deliver(job.start, reading(ELEVEN, batch_no=2), reading(NOON, batch_no=2))
    assert rows(job.spells()) == [("wx_a", at(TEN), at(NOON), 3)]


def corrupt_other_partitions(root: Path, *partitions_to_keep: str) -> dict[Path, bytes]:
    """Corrupt the Parquet files outside ``partitions_to_keep`` and return their original contents by path."""
    other_files = (
        path
        for path in root.rglob("*.parquet")
        if not any(part in str(path) for part in partitions_to_keep)
    )
    original_contents = {path: path.read_bytes() for path in other_files}
    for path in original_contents:
        path.write_text("spoiled")
    return original_contents


@pytest.fixture
def spread_readings():
    """Return readings for two stations in different buckets, spanning several months and one midnight boundary."""
    timestamps = ("2024-01-31 23:30", "2024-02-01 00:30", TEN)
    return [
        reading(ts, station, temps_avg_f=50.0, batch_no=1)
        for ts in timestamps
        for station in ("wx_a", "wx_b")
    ]


def test_delivery_reads_sessions_only_for_affected_bucket_and_day(
    spark, table, tmp_path, deliver, spread_readings
):
    job, [(day, bucket)] = OnlineSessions(spark, str(tmp_path)), table.partitions_of(
        readings(reading(TEN))
    )
    deliver(job.start, *spread_readings)
    partition = f"day={day}/bucket={bucket}"
    backups = corrupt_other_partitions(
        tmp_path / "spells", partition
    ) | corrupt_other_partitions(tmp_path / "seen", partition)
    deliver(job.start, reading(ELEVEN, batch_no=2))

    assert len({path.parent for path in backups}) == 10
    for path, content in backups.items():
        path.write_bytes(content)
    overnight_session = at("2024-01-31 23:30"), at("2024-02-01 00:30"), 2
    assert rows(job.spells()) == [
        ("wx_a", *overnight_session),
        ("wx_a", at(TEN), at(ELEVEN), 2),
        ("wx_b", *overnight_session),
        ("wx_b", at(TEN), at(TEN), 1),
    ]


def test_delivery_reads_extremes_only_for_affected_bucket_and_month(
    table, tmp_path, deliver, spread_readings
):
    table.append(readings(*spread_readings))
    job, [(day, bucket)] = LiveExtremes(table, str(tmp_path)), table.partitions_of(
        readings(reading(TEN))
    )
    deliver(job.start, reading(None, batch_no=1))
    corrupted_files = corrupt_other_partitions(
        tmp_path / "days", f"day={day}/bucket={bucket}"
    )
    corrupted_files |= corrupt_other_partitions(tmp_path / "months", f"bucket={bucket}")
    deliver(job.start, reading(ELEVEN, temps_avg_f=60.0, batch_no=2))

    assert len(corrupted_files) == 8
    assert rows(job.extremes()) == [
        ("wx_a", "temperature", 50, 60, 4),
        ("wx_b", "temperature", 50, 50, 3),
    ]
