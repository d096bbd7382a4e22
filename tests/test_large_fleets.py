"""Tests that directory, task and shuffled row counts stay bounded as the fleet grows. All stations and logs are synthetic."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    at,
    list_data_files,
    make_df,
    make_recorded_host,
    lines,
    log_line,
    reading,
    readings,
    make_stations_df,
    rows,
)
from vanelog.operators import merge
from vanelog.operators.ordered import partition_by_station_hour
from vanelog.plans import maintenance
from vanelog.plans.incremental import run_incremental_load
from vanelog.plans.refresh import refresh
from vanelog.plans.upsert import MergeSummary, import_readings
from vanelog.queries.workspace import Workspace
from vanelog.schema import LINES_SCHEMA, WATERMARKS_SCHEMA
from vanelog.sources.log_tree import export_logs, scan_logs
from vanelog.sources.mirror import FEED_FOLDERS
from vanelog.sources.scratch import ScratchFolder
from vanelog.sources.table import TimeTable
from vanelog.streaming.ingest import ingest_stream

pytestmark = pytest.mark.usefixtures("spark")

FEEDS = [f"wx_{index:02}" for index in range(60)]
MORNING = "2024-03-01T08:00:00"
NOON = "2024-03-01T12:00:00"


def make_fleet_lines(timestamp, feeds=FEEDS):
    return make_df(
        [(feed, "20240301.txt", 1, log_line(timestamp, feed)) for feed in feeds],
        LINES_SCHEMA,
    )


def make_fleet_host(*timestamps):
    return make_recorded_host(
        {
            f"{feed}/20240301.txt": "\n".join(
                log_line(timestamp, feed) for timestamp in timestamps
            )
            for feed in FEEDS
        }
    )


def make_minute_readings(count, **values):
    return readings(
        *(
            reading(at(MORNING) + timedelta(minutes=minute), **values)
            for minute in range(count)
        )
    )


def test_feeds_share_partitions_and_replacing_one_log_preserves_others(mirror):
    mirror.adopt(make_fleet_lines(MORNING))
    assert len(list_data_files(mirror.path)) <= FEED_FOLDERS
    mirror.adopt(lines("in a folder of its own", feed=FEEDS[0]))
    replacement_df = make_fleet_lines(NOON, FEEDS[:1])
    with mirror.landing() as sync_id:
        mirror.land_full(
            replacement_df.selectExpr("*", "'full' action"),
            replacement_df.select("feed", "file_path"),
            sync_id,
        )
    assert rows(mirror.lines()) == rows(
        replacement_df.union(make_fleet_lines(MORNING, FEEDS[1:]))
    )


def test_stream_reads_bounded_file_count_for_many_feeds(mirror, table, tmp_path):
    mirror.adopt(make_fleet_lines(MORNING))
    query = ingest_stream(
        mirror.stream(FEED_FOLDERS), table, str(tmp_path / "checkpoint"), every=None
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 0 and table.read().count() == len(FEEDS)


def test_stream_stages_readings_once_per_micro_batch(
    mirror, table, tmp_path, monkeypatch
):
    original_keep = ScratchFolder.keep
    staged_counts = []

    def stage_and_count(scratch, df):
        staged_df = original_keep(scratch, df)
        staged_counts.append(staged_df.count())
        return staged_df

    table.append(
        readings(*(reading(MORNING, feed, hostname=feed) for feed in FEEDS[1:]))
    )
    mirror.adopt(
        make_fleet_lines(MORNING).union(lines(log_line(MORNING, FEEDS[1], millis=7)))
    )
    monkeypatch.setattr(ScratchFolder, "keep", stage_and_count)
    ingest_stream(
        mirror.stream(), table, str(tmp_path / "checkpoint"), every=None
    ).awaitTermination()
    assert [count for count in staged_counts if count > 2] == [len(FEEDS) + 1]
    assert rows(table.read(), "station", "millis") == [
        (feed, 7 if feed == FEEDS[1] else None) for feed in FEEDS
    ]


def test_restore_table_ranks_only_duplicate_keys(spark, tmp_path, monkeypatch):
    original_best_versions = merge.best_versions
    ranked_counts = []

    def count_and_rank(versions_df, *args):
        ranked_counts.append(versions_df.count())
        return original_best_versions(versions_df, *args)

    monkeypatch.setattr(merge, "best_versions", count_and_rank)
    null_key_df = readings(
        *[reading(None, millis=3), reading(MORNING, None, millis=3)] * 2
    )
    export_df = (
        make_minute_readings(100, millis=1)
        .union(make_minute_readings(2, millis=2))
        .union(null_key_df)
    )
    export_df.write.parquet(str(tmp_path / "readings.parquet"))
    table = Workspace(spark, str(tmp_path)).restore_table()
    assert ranked_counts == [4] and rows(table.read().groupBy("millis").count()) == [
        (1, 98),
        (2, 2),
        (3, 4),
    ]


def test_refresh_writes_bounded_file_count_for_many_feeds(mirror, table):
    assert refresh(
        make_stations_df(*FEEDS), make_fleet_host(MORNING), mirror, table
    ).merged.inserted == len(FEEDS)
    assert len(list_data_files(mirror.path)) <= FEED_FOLDERS


def test_incremental_load_reads_bounded_file_count_for_many_feeds(mirror, table):
    result = run_incremental_load(
        make_stations_df(*FEEDS), make_fleet_host(MORNING), mirror, table
    )
    assert result.merged.inserted == len(FEEDS)
    assert len(mirror.lines_between(0, result.sync_id).inputFiles()) <= FEED_FOLDERS


def test_directory_listing_uses_bounded_task_count(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    feeds = [f"wx_{index}" for index in range(40 * sc.defaultParallelism)]
    export_logs(make_fleet_lines(MORNING, feeds), str(tmp_path))
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 32)
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        logs_df = scan_logs(session, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= 4 * sc.defaultParallelism
    )
    assert logs_df.count() == len(feeds)


def test_run_detection_partition_count_scales_with_row_count(spark):
    row_count = 1200 * spark.sparkContext.defaultParallelism
    partitioned_df = partition_by_station_hour(
        make_minute_readings(row_count).select("station", "dt"), readings_per_task=300
    )
    assert (
        partitioned_df.rdd.getNumPartitions() == row_count // 300
        and partitioned_df.count() == row_count
    )


def test_compaction_writes_at_most_one_full_file_per_task(table, monkeypatch):
    for hour in (10, 11):
        table.append(
            readings(*(reading(f"2024-03-{day:02} {hour}:00") for day in range(1, 21)))
        )
    original_writer = TimeTable.writer
    partition_sizes = []

    def count_and_write(target, partitioned_df):
        partition_sizes.extend(
            rows(partitioned_df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_writer(target, partitioned_df)

    monkeypatch.setattr(TimeTable, "writer", count_and_write)
    maintenance.compact_table(table, rows_per_file=2)
    assert partition_sizes == [(2,)] * 20


@pytest.mark.parametrize(("words", "most_candidates"), [(1, 400), (1 << 20, 10)])
def test_key_bitmap_has_no_false_negatives_and_preserves_all_rows(
    words, most_candidates
):
    readings_df = make_minute_readings(1000).union(
        readings(reading(None), reading(MORNING, None))
    )
    candidates_df, unmatched_df = merge.split_by_keys(
        readings_df, make_minute_readings(10), words
    )
    assert (
        set(rows(make_minute_readings(10))) <= set(rows(candidates_df))
        and candidates_df.count() <= most_candidates
    )
    assert rows(candidates_df.union(unmatched_df)) == rows(readings_df)


def test_import_ranks_only_duplicate_keys(table, monkeypatch):
    original_best_versions = merge.best_versions
    ranked_counts = []

    def count_and_rank(versions_df, *args):
        ranked_counts.append(versions_df.count())
        return original_best_versions(versions_df, *args)

    monkeypatch.setattr(merge, "best_versions", count_and_rank)
    assert import_readings(
        table,
        make_minute_readings(100, millis=1).union(make_minute_readings(2, millis=2)),
    ) == MergeSummary(100)
    assert ranked_counts == [4] and rows(table.read().groupBy("millis").count()) == [
        (1, 98),
        (2, 2),
    ]


def test_prefiltered_left_join_matches_plain_left_join():
    left_df = (
        make_minute_readings(50)
        .union(make_minute_readings(1))
        .union(readings(reading(None)))
    )
    right_df = (
        make_minute_readings(3)
        .union(readings(reading(None)))
        .selectExpr("station", "dt", "7 AS last_batch")
    )
    assert rows(merge.left_join_prefiltered(left_df, right_df)) == rows(
        left_df.join(right_df, ["station", "dt"], "left")
    )


def test_rebuild_day_uses_bounded_task_count_for_many_small_files(
    spark, table, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    logs = [
        ("wx_a", f"{index}.txt", 1, log_line(MORNING, f"wx_{index}"))
        for index in range(2000)
    ]
    export_logs(make_df(logs, LINES_SCHEMA), str(tmp_path / "logs"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "64m")
    assert (
        scan_logs(session, str(tmp_path / "logs")).rdd.getNumPartitions()
        <= 2 * cores + 4
    )
    assert (
        maintenance.rebuild_day(
            table, scan_logs(spark, str(tmp_path / "logs")), date(2024, 3, 1)
        ).count()
        == 2000
    )


def test_compacted_mirror_has_bounded_file_count_for_many_feeds(tmp_path):
    compacted_df = maintenance.compact_mirror(make_fleet_lines(MORNING), str(tmp_path))
    assert rows(compacted_df, *LINES_SCHEMA.names) == rows(make_fleet_lines(MORNING))
    assert len(compacted_df.inputFiles()) <= FEED_FOLDERS
