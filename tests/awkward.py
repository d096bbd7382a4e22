"""A small, deliberately corrupted synthetic snapshot with far more edge cases than real exports.

Timestamps fall on range, bucket and gap boundaries, around DST transitions and before 1970. Values are at the
masking thresholds or non-finite, keys are duplicated, and names need escaping in paths, columns and JSON.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vanelog.sources.snapshot import SCHEMAS

STATIONS = [
    "wx_orvim_pier",
    "wx_tarnel_mast",
    "wx_A",
    "wx_a",
    "wx_a.b `c`",
    'wx_50%+"ü"=😀',
    "wx_～",
    "node-1",
]
LATEST = datetime(2024, 3, 10, 23, 0, 30)

_ANCHORS = [LATEST - timedelta(days=days) for days in (0, 0, 1, 1, 2, 7, 30, 365)]
_ANCHORS += [
    datetime(2024, 3, 10, 3, 0),
    datetime(2023, 11, 5, 2, 0),
    datetime(1970, 1, 1, 0, 30),
]
_SECONDS_BACK = [0, 1e-6, 30, 31, 300, 900, 1800, 3600, 3600.5, 5400, 7200, 7230]
_NOT_FINITE = [None, math.nan, math.inf, -math.inf]
_COLUMN_VALUES = {
    "vel_avg_mph": [0.0, 0.0, 4.5, 60.0, 60.25, -1.0, *_NOT_FINITE],
    "vel_max_mph": [3.0, 60.0, 61.0, *_NOT_FINITE],
    "dir_avg_deg": [None, -1, 0, 22, 23, 180, 337, 338, 360, 361],
    "temps_avg_f": [
        -40.25,
        -40.0,
        10.5,
        50.0,
        50.0,
        50.0,
        72.25,
        140.0,
        140.5,
        *_NOT_FINITE,
    ],
    "temps_min_f": [-41.0, 20.0, 60.0, *_NOT_FINITE],
    "tempb_avg_f": [49.0] * 30 + [51.0, *_NOT_FINITE],
    "hum_avg_pct": [-1.0, 0.0, 55.5, 100.0, 101.0, *_NOT_FINITE],
    "pres_avg_pa": [None, *[101_300] * 20, 0],
    "lux_avg_lx": [None, 0, 3000, 3001, 2**31 - 1],
    "rain_inc_in": [0.0, 0.0, 0.25, 1.5, 3.0, 3.25, -0.5, *_NOT_FINITE],
    "uptime_seconds": [None, 0, 100, 100, 2**31 - 1],
    "millis": [None, 1, 2, 2, 2**62],
    "node_ip": [None, *["192.0.2.1"] * 6, "192.0.2.2"],
    "wifi_ssid": [*["net"] * 6, "Net", "net ", "😀", "～"],
}
_FIELD_VALUES = [
    12,
    12.5,
    -2.5,
    "7.25",
    "1e2",
    "",
    "n/a",
    "NaN",
    True,
    None,
    [1],
    {"code": 4},
    3_000_000_000,
]
_BAD_LINES = [
    "",
    " \t",
    "\r",
    "null",
    "[]",
    "{}",
    "{} {}",
    "{'dt': 1}",
    '{"dt": "2024',
    "<h1>a\rb</h1>",
    '{"node": 5}',
]


def write_edge_case_snapshot(output_dir: Path) -> str:
    rng = random.Random(7)
    stored = list(
        {
            (row["station"], row["dt"]): row
            for row in (_random_reading(rng) for _ in range(500))
        }.values()
    )
    redelivered = [
        {**row, "millis": rng.choice(_COLUMN_VALUES["millis"])}
        for row in rng.choices(stored, k=80)
    ]
    new_readings = [_random_reading(rng) for _ in range(300)]
    incoming = [
        {**row, "batch_no": rng.choice([2, 9, 10])}
        for row in redelivered * 2 + new_readings
    ]
    # Truncate stations at different times so that their watermarks differ.
    stored = [
        row
        for row in stored
        if row["station"] != "wx_A" and not _is_after_watermark(row)
    ]
    file_names = [
        "20240309.txt",
        "20240310.txt",
        "20240310_b c+%41.txt",
        "20240311.txt",
        "99999999.txt",
    ]
    logs = {
        (feed, name): [_random_log_line(rng, feed) for _ in range(12)]
        for feed in STATIONS
        for name in file_names
    }
    mirrored = {
        file_key: lines[:7] + lines[:2]
        for file_key, lines in logs.items()
        if rng.random() < 0.6
    }
    hidden_paths = "_old/x.txt", ".sync/x.txt", "_late.txt", "20240101_10:30.txt"
    for path in (
        "deep/er/20240101.txt",
        "20240101.txt.bak",
        "20240101.TXT",
        *hidden_paths,
    ):
        mirrored["wx_a", path] = [_random_log_line(rng, "wx_a") for _ in range(40)]
    line_records = [
        (*file_key, line_no, text)
        for file_key, lines in mirrored.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    index_html = "".join(
        f'<li><A class=log HREF = "{name}">{name}</A>'
        for name in [*file_names, "20240312.txt.gz"]
    )
    return write_snapshot(
        output_dir,
        stations=[
            (feed, f"https://logs.example/{feed}/", rng.choice([None, "Süd"]))
            for feed in STATIONS[1:]
        ],
        index_pages=[
            (n, feed, index_html if n != 9 else None)
            for n, feed in enumerate(STATIONS * 2)
        ],
        host_files=[
            (
                *file_key,
                rng.choice([*[200] * 12, 500, None]),
                rng.choice(["\n", "\r\n"]).join(lines),
            )
            for file_key, lines in logs.items()
        ],
        mirror_lines=[
            (line_id, *record) for line_id, record in enumerate(line_records)
        ],
        readings=stored + rng.choices(stored, k=40),
        incoming_readings=incoming,
    )


def write_snapshot(output_dir: Path, **tables: list[dict | tuple]) -> str:
    """Write a snapshot as Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row)) if isinstance(row, tuple) else row
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _is_after_watermark(row: dict) -> bool:
    return (
        row["station"] in STATIONS[3:6]
        and row["dt"] is not None
        and row["dt"] > LATEST - timedelta(hours=1)
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_ANCHORS) - timedelta(seconds=rng.choice(_SECONDS_BACK))


def _random_reading(rng: random.Random) -> dict:
    station_index = rng.randrange(len(STATIONS))
    return {
        "station": STATIONS[station_index] if rng.random() < 0.97 else None,
        "dt": _random_timestamp(rng) if rng.random() < 0.97 else None,
        "server_svr_dt": _random_timestamp(rng) if rng.random() < 0.9 else None,
        "server_rmt_ip": (
            f"198.51.100.{station_index + rng.choice([0, 0, 0, 1])}"
            if station_index != 4
            else None
        ),
        **{name: rng.choice(values) for name, values in _COLUMN_VALUES.items()},
    }


def _random_log_line(rng: random.Random, feed: str) -> str:
    if rng.random() < 0.15:
        return rng.choice(_BAD_LINES)
    timestamp = _random_timestamp(rng).isoformat(rng.choice("T ")) + rng.choice(
        ["", "Z", "-0500", "-05:00", "+05:30", "-0030"]
    )
    record = {
        "dt": (
            timestamp
            if rng.random() < 0.9
            else rng.choice([None, 1710000000, "2024-02-30T10:00:00", "2024"])
        ),
        **{
            name: rng.choice(_FIELD_VALUES)
            for name in rng.sample([*_COLUMN_VALUES, "Temps_avg_f"], k=3)
        },
        "node": {
            "hostname": feed if rng.random() < 0.85 else rng.choice([None, *STATIONS]),
            "millis": rng.choice([None, 1, 2, "3", 2.5]),
            **rng.choice([{}, {"rssi": None}]),
        },
        "server": rng.choice(
            [None, "down", [1], {"svr_dt": timestamp, "port": {"n": 1}}]
        ),
    }
    return rng.choice(["", "", "\t "]) + json.dumps(
        record, ensure_ascii=rng.random() < 0.5
    )
