"""Tests for sync and refresh jobs against a fake host."""

import pytest

from tests.builders import (
    at,
    list_data_files,
    make_df,
    make_recorded_host,
    lines,
    log_line,
    make_stations_df,
    rows,
)
from vanelog.functions.times import OffsetPolicy
from vanelog.plans import refresh as refreshing
from vanelog.plans.refresh import poll, refresh
from vanelog.plans.upsert import MergeSummary
from vanelog.sources.lock import UpdateInProgress
from vanelog.sources.rejects import RejectStore

EARLY, MARK, LATE = (
    log_line(f"2024-03-02T09:56:{second}-0500") for second in (39, 40, 41)
)
NEXT_DAY_LINE = log_line("2024-03-03T08:00:00")


def marks(**last_ts_by_feed: str):
    return make_df(
        [(feed, at(ts)) for feed, ts in last_ts_by_feed.items()],
        "station string, last_ts timestamp_ntz",
    )


def test_refresh_loads_new_lines_incrementally_and_is_idempotent(mirror, table):
    def run_refresh(files):
        return refresh(
            make_stations_df("wx_a"), make_recorded_host(files), mirror, table
        ).merged

    updated_logs = {
        "wx_a/20240302.txt": f"{MARK}\njunk\n{LATE}",
        "wx_a/20240303.txt": NEXT_DAY_LINE,
    }
    assert run_refresh({"wx_a/20240302.txt": f"{MARK}\njunk"}) == MergeSummary(
        inserted=1
    )
    assert run_refresh(updated_logs) == MergeSummary(inserted=2)
    files_before = list_data_files(table.path)
    assert run_refresh(updated_logs) == MergeSummary()
    assert list_data_files(table.path) == files_before
    assert rows(RejectStore.of_lines(table).read(), "line_no", "line", "reason") == [
        (2, "junk", "malformed")
    ]


def test_refresh_rejects_concurrent_runs_and_recovers_after_failure(mirror, table):
    stations_df = make_stations_df("wx_a")
    host = make_recorded_host({"wx_a/20240302.txt": MARK})
    with pytest.raises(UpdateInProgress):
        refresh(
            stations_df,
            host,
            mirror,
            table,
            after_sync=lambda _: refresh(stations_df, host, mirror, table),
        )
    assert mirror.lines().count() == 1 and table.read().isEmpty()

    refresh(stations_df, make_recorded_host({}), mirror, table)
    assert rows(table.read(), "dt") == [(at("2024-03-02 09:56:40"),)]


def test_poll_sleeps_between_cycles_and_continues_after_failure(monkeypatch, caplog):
    sleep_calls, divisors = [], iter([1, 0, 2])
    monkeypatch.setattr(refreshing.time, "sleep", sleep_calls.append)
    cycles = list(poll(lambda: 2 / next(divisors), cycles=3))
    assert [cycle.result for cycle in cycles] == [2, None, 1]
    assert (
        isinstance(cycles[1].error, ZeroDivisionError)
        and "cycle 2 failed" in caplog.text
    )
    assert sleep_calls == [120, 120]
