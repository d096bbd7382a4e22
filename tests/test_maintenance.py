"""Tests for the repair, compaction, load and backfill jobs."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    at,
    list_data_files,
    make_df,
    lines,
    log_line,
    reading,
    readings,
    rows,
)
from vanelog.operators.merge import ConflictPolicy
from vanelog.operators.rollup import rollup
from vanelog.plans import maintenance
from vanelog.plans.load import backfill, load_logs, quarantine
from vanelog.plans.rollups import build_rollup, rollup_table, update_rollup
from vanelog.plans.upsert import merge_into
from vanelog.sources.mirror import Mirror
from vanelog.sources.outputs import published_path
from vanelog.sources.rejects import RejectStore
from vanelog.sources.table import Period, TimeTable

pytestmark = pytest.mark.usefixtures("spark")


def served(*log_lines: str):
    return make_df(
        [("host_a", "20240301.txt", "\n".join(log_lines))],
        "feed string, file_name string, body string",
    )


def test_compaction_merges_files_preserves_rows_and_is_idempotent(spark, tmp_path):
    table = TimeTable(spark, str(tmp_path), buckets=1)
    table.append(readings(reading("2024-03-02 10:00")))
    for station in ("wx_a", "wx_a", None):
        table.append(readings(reading("2024-03-01 10:00", station, wifi_ssid="☁")))
    rows_before = rows(table.read())
    files_before = list_data_files(table.path)

    assert maintenance.compact_table(table) == {(date(2024, 3, 1), 0): 3}
    assert rows(table.read()) == rows_before
    assert rows(
        maintenance.describe_partitions(table), "stored_rows", "stations", "files"
    ) == [(1, 1, 1), (3, 1, 1)]
    assert len(files_before & list_data_files(table.path)) == 1
    assert maintenance.compact_table(table) == {}


def test_compaction_splits_large_partition_into_multiple_files(table):
    for batch in range(8):
        timestamps = (
            at("2024-03-01") + timedelta(seconds=batch * 1000 + second)
            for second in range(1000)
        )
        table.append(readings(*map(reading, timestamps)))
    maintenance.compact_table(table, rows_per_file=2000)
    [(file_count, row_count)] = rows(
        maintenance.describe_partitions(table), "files", "stored_rows"
    )
    assert 1 < file_count <= 4 and row_count == 8000


def test_compaction_aborts_on_row_loss_and_leaves_table_unchanged(table, monkeypatch):
    for hour in (10, 11):
        table.append(readings(reading(f"2024-03-01 {hour}:00")))
    files_before = list_data_files(table.path)
    original_into_files = maintenance._into_files
    monkeypatch.setattr(
        maintenance, "_into_files", lambda *args: original_into_files(*args).limit(1)
    )
    with pytest.raises(maintenance.IntegrityError):
        maintenance.compact_table(table)
    assert list_data_files(table.path) == files_before and table.read().count() == 2


@pytest.mark.parametrize("period", Period)
def test_rebuild_day_restores_from_any_log_file_and_preserves_other_days(
    spark, tmp_path, period
):
    table = TimeTable(spark, str(tmp_path), period)
    escaped_line = log_line("2024-03-02T09:00:00").replace("2024", "\\u0032024")
    logs_df = lines(
        log_line("2024-03-01T10:00:00"), escaped_line, log_line("2024-03-02T15:00:00")
    )
    load_logs(logs_df, table)
    original_rows = rows(table.read())
    table.replace(
        table.read().filter("hour(dt) != 9").union(table.read().filter("hour(dt) = 15"))
    )
    table.append(
        readings(*(reading("2024-03-02 10:00", f"stray_{i}") for i in range(9)))
    )

    assert maintenance.rebuild_day(table, logs_df, date(2024, 3, 2)).count() == 2
    assert rows(table.read()) == original_rows
    with pytest.raises(ValueError, match="no reading"):
        maintenance.rebuild_day(table, logs_df, date(2024, 3, 3))


def test_load_handles_calendar_boundary_timestamps(table):
    timestamps = ["0001-01-01T00:00:00", "1582-10-10T00:00:00", "9999-12-31T23:59:59"]
    for millis in (1, 2):
        load_logs(lines(*(log_line(ts, millis=millis) for ts in timestamps)), table)
    assert rows(table.read().selectExpr("replace(string(dt), ' ', 'T')", "millis")) == [
        (ts, 2) for ts in timestamps
    ]


def test_compacted_mirror_is_readable_as_mirror(spark, tmp_path):
    maintenance.compact_mirror(lines("b", "", " a\r", "b", "a"), str(tmp_path))
    assert rows(
        Mirror(spark, published_path(spark, str(tmp_path), "mirror")).lines()
    ) == rows(lines("b", "a"))


def test_backfill_inserts_only_before_high_water_mark_and_is_idempotent(table, mirror):
    table.append(readings(reading("2024-03-01 10:00", millis=1)))
    files_before = list_data_files(table.path)
    log_lines = [
        log_line(f"2024-03-01T{hour}:00:00", millis=2) for hour in ("09", "10", "11")
    ]
    logs_df = served(*log_lines, log_line("2024-03-01T08:00:00", "wx_new"))

    assert rows(backfill(logs_df, table, mirror), "dt") == [(at("2024-03-01 09:00"),)]
    assert backfill(logs_df, table, mirror).isEmpty()
    assert rows(table.read(), "millis") == [
        (1,),
        (2,),
    ] and files_before < list_data_files(table.path)


def test_rebuild_day_preserves_backfilled_readings(table, mirror):
    mirror.adopt(lines(log_line("2024-03-01T10:00:00")))
    load_logs(mirror.lines(), table)
    backfill(served(log_line("2024-03-01T09:00:00")), table, mirror)
    assert maintenance.rebuild_day(table, mirror.lines(), date(2024, 3, 1)).count() == 2


def test_load_replaces_rejects_only_for_loaded_files(table):
    for logs_df in (lines("a"), lines("b", "b", feed="wx_b"), lines("a")):
        load_logs(logs_df, table)
    assert rows(RejectStore.of_lines(table).read(), "line") == [("a",), ("b",), ("b",)]
    load_logs(lines(log_line("2024-03-01T10:00:00"), feed="wx_b"), table)
    assert rows(RejectStore.of_lines(table).read(), "line") == [("a",)]


def test_quarantine_preserves_duplicate_lines_and_is_idempotent(mirror, tmp_path):
    for copies in (1, 2):
        mirror.adopt(lines("junk", "junk", "", log_line("2024-03-01T10:00:00")))
        for _ in range(2):
            quarantined_df = quarantine(mirror.lines(), str(tmp_path / "quarantine"))
            assert rows(quarantined_df, "line_no") == [(1,)] * copies + [(2,)] * copies


def test_incremental_rollup_matches_full_rebuild_and_skips_unaffected_days(
    spark, table, tmp_path
):
    hourly_table = rollup_table(table, str(tmp_path / "hourly"))
    timestamps = [
        "2024-03-01 10:00",
        "2024-03-02 10:00",
        "2024-03-02 10:30",
        "2024-03-02 11:00",
    ]
    table.append(
        readings(*(reading(ts, millis=1, temps_avg_f=50.0) for ts in timestamps))
    )
    build_rollup(table, hourly_table, 60)
    files_before = list_data_files(hourly_table.path)

    changes_df = readings(
        reading(timestamps[1], millis=2, temps_avg_f=70.0), reading("2024-02-01 10:00")
    )
    merge_into(table, changes_df, ConflictPolicy.NEWEST_WINS)
    update_rollup(table, hourly_table, changes_df, 60)
    assert rows(hourly_table.read()) == rows(rollup(table.read(), 60))
    assert {
        name[:14] for name in files_before & list_data_files(hourly_table.path)
    } == {"day=2024-03-01"}
