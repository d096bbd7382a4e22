"""Tests for which data incremental loads ingest and skip when polling a fake host."""

from pathlib import Path

import pytest

from tests.builders import (
    at,
    list_data_files,
    make_recorded_host,
    lines,
    log_line,
    make_stations_df,
    rows,
)
from vanelog.plans import incremental
from vanelog.plans.incremental import run_incremental_load
from vanelog.plans.upsert import MergeSummary
from vanelog.sources import files
from vanelog.sources.mirror import Mirror
from vanelog.sources.outputs import published
from vanelog.sources.rejects import RejectStore

TEN, ELEVEN, NOON = (f"2024-03-01T{hour}:00:00" for hour in (10, 11, 12))


def test_loads_appended_lines_without_full_listing_of_mirror_or_table(
    spark, mirror, table, monkeypatch
):
    def run_load(*timestamps):
        host = make_recorded_host(
            {
                "wx_a/20240101.txt": "junk",
                "wx_a/20240301.txt": "\n".join(map(log_line, timestamps)),
            }
        )
        return rows(
            mirror.landed_by(
                run_incremental_load(
                    make_stations_df("wx_a"), host, mirror, table
                ).sync_id
            ),
            "action",
            "line_no",
        )

    assert run_load(TEN) == [("full", 1)] * 2
    with monkeypatch.context() as patch:
        patch.setattr(
            files,
            "read_if_present",
            lambda _spark, path, _schema: pytest.fail(f"listed all of {path}"),
        )
        assert [run_load(TEN, NOON), run_load(TEN, NOON, ELEVEN)] == [
            [("append", 2)],
            [],
        ]
    assert rows(table.read(), "dt") == [(at(TEN),), (at(NOON),)]
    [progress_dir] = Path(table.path, "_progress").iterdir()
    assert rows(published(spark, str(progress_dir), "files"), "file_path") == [
        ("20240301.txt",)
    ]


def test_load_without_new_data_is_noop_even_for_feed_without_watermark(mirror, table):
    def run_load(*timestamps):
        body = "\n".join(
            ["junk", *(log_line(timestamp, "misnamed") for timestamp in timestamps)]
        )
        return run_incremental_load(
            make_stations_df("wx_a"),
            make_recorded_host({"wx_a/20240301.txt": body}),
            mirror,
            table,
        )

    run_load(TEN)
    files_before = list_data_files(mirror.path), list_data_files(table.path)
    noop_result = run_load(TEN)
    assert (
        mirror.landed_by(noop_result.sync_id).isEmpty()
        and (list_data_files(mirror.path), list_data_files(table.path)) == files_before
    )
    assert RejectStore.of_lines(table).read().count() == 1

    assert run_load(TEN, NOON).merged == MergeSummary(inserted=1)
    assert mirror.lines().count() == 3


def test_loads_lines_from_failed_run_other_jobs_and_new_mirror(
    spark, mirror, table, monkeypatch
):
    def run_load(target_mirror, *timestamps):
        host = make_recorded_host(
            {"wx_a/20240301.txt": "\n".join(map(log_line, timestamps))}
            if timestamps
            else {}
        )
        return run_incremental_load(
            make_stations_df("wx_a"), host, target_mirror, table
        ).merged.inserted

    assert run_load(mirror, TEN) == 1
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental, "merge_lines", lambda *_, **__: 1 / 0)
        run_load(mirror, TEN, ELEVEN)
    mirror.adopt(lines(log_line(TEN, "wx_b"), feed="wx_b"))
    assert run_load(mirror) == 2
    assert run_load(Mirror(spark, f"{mirror.path}-new"), NOON) == 1
