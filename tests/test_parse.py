"""Tests for log line parsing. The malformed lines are synthetic and deliberately corrupted."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct, to_json

from tests.builders import at, lines, log_line, rows
from vanelog.operators.merge import drop_null_keys
from vanelog.operators.parse import (
    classify_lines,
    parse_readings,
    filter_station_logs,
    union_stations,
    filter_valid_json,
)
from vanelog.schema import COLUMNS, MEASURES
from vanelog.sources.snapshot import Snapshot

pytestmark = pytest.mark.usefixtures("spark")

NOON = "2024-03-01T12:00:00"
VALID_LINE = log_line(
    NOON, millis=7, temps_avg_f=1.5, note={"text": 'a "b" \\ ü', "list": [1, None]}
)


def test_classify_lines_assigns_first_matching_reject_reason():
    malformed = [
        VALID_LINE[:-9],
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        f"{VALID_LINE} x",
        f"[{VALID_LINE}]",
        "null",
        "7",
    ]
    malformed += [VALID_LINE.replace('"', "'")]
    malformed += [
        VALID_LINE.replace("1.5", number) for number in ("NaN", "01", "+1", "1.")
    ]
    expected = {
        VALID_LINE: None,
        f"\t {VALID_LINE} \r": None,
        " \t\r": "blank",
        "{}": "no_station",
        json.dumps({"dt": NOON, "node": '{"hostname": "wx_a"}'}): "no_station",
        json.dumps({"dt": NOON, "Node": {"hostname": "wx_a"}}): "no_station",
        log_line(None): "no_time",
        log_line("junk"): "bad_time",
        log_line(1709294400): "bad_time",
    } | dict.fromkeys(malformed, "malformed")
    assert dict(rows(classify_lines(lines(*expected)), "line", "reason")) == expected


def test_rejects_json_envelope_injection():
    payloads = [
        VALID_LINE + "]}",
        VALID_LINE + ',{"line_seal":0}]}',
        VALID_LINE + '],"items":[{},' + VALID_LINE,
        VALID_LINE + '],"x":[1',
    ]
    assert filter_valid_json(lines(*payloads)).isEmpty()


def test_invalid_field_becomes_null_without_affecting_other_fields():
    line = json.dumps(
        {
            "dt": NOON,
            "vel_avg_mph": "61",
            "vel_min_mph": True,
            "vel_max_mph": [1],
            "temps_avg_f": "NaN",
            "temps_min_f": 1e300,
            "lux_avg_lx": 12.5,
            "pres_avg_pa": 3_000_000_000,
            "node": {
                "hostname": "wx_a",
                "millis": 2**53 + 1,
                "wifi_ssid": 'Café "shed" ☁',
            },
            "server": "down",
        }
    )
    parsed = parse_readings(lines(line).select("line")).first().asDict()
    assert {name: value for name, value in parsed.items() if value is not None} == {
        "station": "wx_a",
        "hostname": "wx_a",
        "dt": at(NOON),
        "vel_avg_mph": 61.0,
        "temps_min_f": 1e300,
        "lux_avg_lx": 13,
        "millis": 2**53 + 1,
        "wifi_ssid": 'Café "shed" ☁',
    }


def test_double_overflow_becomes_null():
    assert rows(
        parse_readings(lines(VALID_LINE.replace("1.5", "1e999"))),
        "millis",
        "temps_avg_f",
    ) == [(7, None)]


def test_loads_only_txt_files_in_station_directories():
    sources = [("wx_a", "deep/1.txt")] * 2 + [
        ("old_wx_a", "1.txt"),
        ("wx_a", "1.txt.bak"),
        ("WX_a", "1.txt"),
    ]
    combined_df = union_stations(
        *(lines(VALID_LINE, feed=feed, file_path=path) for feed, path in sources)
    )
    assert rows(filter_station_logs(combined_df), "feed", "file_path") == sources[:2]


def test_readings_round_trip_through_json(spark, small_export):
    source_df = drop_null_keys(Snapshot(spark, small_export).readings())
    node_expr = "struct(station AS hostname, uptime_seconds, millis, node_ip AS ip, wifi_ssid) AS node"
    server_expr = (
        "struct(server_rmt_ip AS rmt_ip, string(server_svr_dt) AS svr_dt) AS server"
    )
    nested_df = source_df.selectExpr(
        "string(dt) AS dt", *MEASURES, node_expr, server_expr
    )
    assert rows(
        parse_readings(nested_df.select(to_json(struct("*")).alias("line")))
    ) == rows(source_df, *COLUMNS)


def is_strict_object(line: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(json.loads(line, parse_constant=reject_constant), dict)
    except ValueError:
        return False


EDITS = st.tuples(
    st.integers(0, len(VALID_LINE)),
    st.integers(0, 3),
    st.text("{}[],:\"'\\ \t0.-eEn", max_size=2),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(EDITS, min_size=100, max_size=150))
def test_json_validation_matches_strict_parser(edits):
    mutated = [
        VALID_LINE[:start] + replacement + VALID_LINE[start + length :]
        for start, length, replacement in edits
    ]
    assert rows(filter_valid_json(lines(*mutated)), "line") == sorted(
        (line,) for line in mutated if is_strict_object(line)
    )
