"""Tests for deduplication, upserts and table storage."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.builders import (
    at,
    list_data_files,
    deliveries,
    lines,
    log_line,
    reading,
    readings,
    rows,
)
from vanelog.functions.times import OffsetPolicy
from vanelog.operators.merge import ConflictPolicy, dedup_latest, upsert
from vanelog.operators.reconcile import summarize_station_changes
from vanelog.plans.load import load_logs
from vanelog.plans.upsert import (
    MergeSummary,
    apply_deliveries,
    import_readings,
    merge_into,
)
from vanelog.schema import COLUMNS, READINGS_SCHEMA
from vanelog.sources.rejects import RejectStore
from vanelog.sources.table import (
    DefinitionConflict,
    Period,
    TimeTable,
    ensure_table,
    open_table,
)

pytestmark = pytest.mark.usefixtures("spark")

FRIDAY = "2024-03-01 10:00"
SATURDAY = "2024-03-02 10:00"
SUNDAY = "2024-03-03 10:00"


def test_dedup_keeps_highest_millis_and_breaks_ties_by_column_values():
    cases = {
        "counter": ({"millis": 1, "vel_avg_mph": 9.0}, {"millis": 2}),
        "null counter": ({"vel_avg_mph": 9.0}, {"millis": -1}),
        "table order": (
            {"vel_avg_mph": 1.0, "temps_avg_f": 9.0},
            {"vel_avg_mph": 2.0, "temps_avg_f": 1.0},
        ),
        "not a number": ({"temps_avg_f": math.inf}, {"temps_avg_f": math.nan}),
        "code points": ({"wifi_ssid": "～"}, {"wifi_ssid": "😀"}),
    }
    records = [
        reading(FRIDAY, case, server_rmt_ip=label, **values)
        for case, pair in cases.items()
        for label, values in zip(("loses", "is kept"), pair)
    ]
    for ordered_records in (records, records[::-1]):
        assert (
            rows(dedup_latest(readings(*ordered_records)), "server_rmt_ip")
            == [("is kept",)] * 5
        )


@pytest.mark.parametrize(
    ("policy", "after_stale_resend"),
    [(ConflictPolicy.SOURCE_WINS, 40), (ConflictPolicy.NEWEST_WINS, 50)],
)
def test_upsert_replaces_whole_rows_and_deletes_nothing(policy, after_stale_resend):
    stations = ("newer", "older", "stored", None)
    target_df = readings(
        *(reading(FRIDAY, station, millis=5, temps_avg_f=50.0) for station in stations)
    )
    source_df = readings(
        reading(FRIDAY, "newer", millis=6),
        reading(FRIDAY, "older", millis=4, temps_avg_f=40.0),
        reading(FRIDAY, "sent", temps_avg_f=1.0),
        reading(FRIDAY, None, temps_avg_f=2.0),
    )
    assert rows(upsert(target_df, source_df, policy), "station", "temps_avg_f") == [
        (None, 50),
        ("newer", None),
        ("older", after_stale_resend),
        ("sent", 1),
        ("stored", 50),
    ]


def test_merge_rewrites_only_partitions_with_updates(table):
    null_key_rows = [reading(SUNDAY, None), reading(None)]
    table.append(
        readings(
            *(reading(day, millis=1) for day in (FRIDAY, SATURDAY, SUNDAY)),
            *null_key_rows,
        )
    )
    files_before = list_data_files(table.path)
    source_df = readings(
        reading(FRIDAY, millis=1), reading(SATURDAY, "wx_b"), reading(SUNDAY, millis=2)
    )

    assert merge_into(table, source_df, ConflictPolicy.SOURCE_WINS) == MergeSummary(
        inserted=1, updated=1
    )
    files_after = list_data_files(table.path)
    assert {name[:14] for name in files_before - files_after} == {"day=2024-03-03"}
    assert {name[:14] for name in files_after - files_before} == {
        "day=2024-03-02",
        "day=2024-03-03",
    }
    assert table.read().count() == 6

    assert merge_into(table, source_df, ConflictPolicy.SOURCE_WINS) == MergeSummary()
    assert list_data_files(table.path) == files_after


def test_deliveries_apply_in_order_and_null_key_rows_are_rejected_once(table):
    deliveries_df = deliveries(
        reading(FRIDAY, millis=9, batch_no=1),
        reading(FRIDAY, millis=2, batch_no=2),
        reading(FRIDAY, millis=3, batch_no=2),
        reading(None, batch_no=2),
    )
    assert rows(
        apply_deliveries(table, deliveries_df, ConflictPolicy.SOURCE_WINS),
        "millis",
        "outcome",
    ) == [(3, "inserted")]
    assert apply_deliveries(table, deliveries_df, ConflictPolicy.SOURCE_WINS).isEmpty()
    assert rows(table.read(), "millis") == [(3,)]
    assert rows(RejectStore.of_rows(table).read(), "station", "dt") == [("wx_a", None)]


READING_VERSIONS = st.builds(
    reading,
    st.sampled_from([FRIDAY, SATURDAY, None]),
    st.sampled_from(["wx_a", "wx_b"]),
    millis=st.sampled_from([None, 1, 2]),
    temps_avg_f=st.sampled_from([None, 1.0, 2.0]),
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(
        st.lists(READING_VERSIONS, min_size=4, max_size=8), min_size=3, max_size=3
    )
)
def test_newest_wins_is_independent_of_batching(spark, tmp_path_factory, batches):
    table = TimeTable(spark, str(tmp_path_factory.mktemp("table")))
    for batch in batches:
        merge_into(table, readings(*batch), ConflictPolicy.NEWEST_WINS)
    assert rows(table.read()) == rows(
        dedup_latest(readings(*(row for batch in batches for row in batch)))
    )


def test_ensure_table_creates_empty_table_and_preserves_existing_period(
    spark, tmp_path
):
    monthly_table = ensure_table(spark, str(tmp_path), Period.MONTH)
    assert monthly_table.read().columns == COLUMNS and monthly_table.read().isEmpty()
    monthly_table.append(readings(reading(SATURDAY)))
    assert ensure_table(spark, str(tmp_path)).periods() == {date(2024, 3, 1)}
    with pytest.raises(ValueError, match="partitioned by month"):
        TimeTable(spark, str(tmp_path), Period.DAY).periods()


def test_empty_table_exposes_schema_to_parquet_readers(spark, tmp_path):
    created_table = ensure_table(spark, str(tmp_path), buckets=7)
    assert spark.read.parquet(str(tmp_path)).schema == READINGS_SCHEMA
    assert open_table(spark, str(tmp_path)) == created_table


def test_table_persists_offset_policy_and_rejects_conflicting_policy(spark, tmp_path):
    table = ensure_table(spark, str(tmp_path), offsets=OffsetPolicy.UTC)
    logs_df = lines(log_line(f"{FRIDAY}:00-0500"), "junk")
    with pytest.raises(DefinitionConflict, match="offsets utc, not drop"):
        load_logs(logs_df, table, OffsetPolicy.DROP)
    assert not list(tmp_path.rglob("*.parquet"))
    load_logs(logs_df, ensure_table(spark, str(tmp_path)))
    assert rows(table.read(), "dt") == [(at("2024-03-01 15:00"),)]


def test_external_dataset_cannot_be_opened_as_table_but_can_be_imported(
    spark, table, tmp_path
):
    external_df = readings(
        reading(FRIDAY), reading(FRIDAY), reading(FRIDAY, None)
    ).selectExpr("*", "date(dt) AS day")
    external_df.write.parquet(str(tmp_path / "other"), partitionBy="day")
    with pytest.raises(DefinitionConflict, match="import its rows"):
        ensure_table(spark, str(tmp_path / "other"))
    assert import_readings(table, external_df) == MergeSummary(inserted=1)
    assert rows(RejectStore.of_rows(table).read(), "reason") == [("no_station",)]


def test_read_recent_scans_only_recent_partitions(table):
    table.append(readings(reading(FRIDAY), reading(SATURDAY), reading(SUNDAY)))
    assert len(table.read_recent(days=1).inputFiles()) == 2


def test_summarize_station_changes_compares_before_and_after():
    before_df = readings(reading(FRIDAY, millis=1), reading(SATURDAY))
    after_df = readings(
        reading(FRIDAY), reading(SATURDAY), reading(SUNDAY), reading(FRIDAY, "wx_b")
    )
    assert rows(summarize_station_changes(before_df, after_df)) == [
        ("wx_a", 2, 3, 1, at(SATURDAY), at(SUNDAY)),
        ("wx_b", 0, 1, 0, None, at(FRIDAY)),
    ]
