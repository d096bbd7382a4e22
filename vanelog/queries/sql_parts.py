"""Pieces of DuckDB SQL that the statements beside several queries share.

Each piece is a parenthesised subquery or an expression. Limits, widths and rules are spelled out here instead
of being taken from the catalogue, so that a mistake there shows up as a difference.
"""

from vanelog.schema import COLUMNS, FIELDS, REAL, TEXT, TIME, VALUE_COLUMNS

ALL_COLUMNS = ", ".join(COLUMNS)
HAS_KEY = "station IS NOT NULL AND dt IS NOT NULL"
KEYED_READINGS = f"(SELECT * FROM readings WHERE {HAS_KEY})"
STORED_READINGS = f"(SELECT DISTINCT * FROM readings WHERE {HAS_KEY})"
DELIVERED_READINGS = f"(SELECT * FROM incoming_readings WHERE {HAS_KEY})"
LATEST_DT = "(SELECT max(dt) FROM readings)"
WATERMARKS = "(SELECT station, max(dt) AS last_ts FROM readings WHERE station IS NOT NULL GROUP BY station)"
IS_STATION_LOG = "starts_with(feed, 'wx_') AND ends_with(file_path, '.txt')"
STATION_LOGS = f"(SELECT * FROM mirror_lines WHERE {IS_STATION_LOG})"

METRIC_COLUMNS = {
    "temperature": "temps_avg_f",
    "wind_speed": "vel_avg_mph",
    "wind_direction": "dir_avg_deg",
    "lux": "lux_avg_lx",
    "rain_inches": "rain_inc_in",
}
METRIC_LIST = ", ".join(METRIC_COLUMNS)
METRIC_AGGREGATES = ", ".join(
    f"{'sum' if name == 'rain_inches' else 'avg'}({column}) FILTER (isfinite({column}::DOUBLE)) AS {name}"
    for name, column in METRIC_COLUMNS.items()
)
OUT_OF_LIMITS = """(CASE metric WHEN 'temperature' THEN value < -40 OR value > 140 WHEN 'wind_speed' THEN value > 60
                    WHEN 'lux' THEN value > 3000 WHEN 'rain_inches' THEN value > 3 ELSE false END)"""
RANGE_SIZES = {"day": (1, 1), "week": (7, 5), "month": (30, 15), "year": (365, 60)}

_TIME_FORMAT = r"'^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?(Z|[+-]\d\d:?\d\d)?$'"


def stripped(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(13))"


def is_dated_log(name: str) -> str:
    return f"(regexp_matches({name}, '^[0-9]{{8}}') AND ends_with({name}, '.txt'))"


def seconds_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def iso_timestamp(time: str) -> str:
    return f"strftime({time}, '%Y-%m-%dT%H:%M:%S')"


def bucket(minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, dt)"


def offset_minutes(text: str) -> str:
    offset = f"regexp_extract({text}, {_TIME_FORMAT}, 3)"
    size = f"(try_cast({offset}[2:3] AS INT) * 60 + try_cast({offset}[-2:] AS INT))"
    return f"(CASE {offset}[1] WHEN 'Z' THEN 0 WHEN '+' THEN {size} WHEN '-' THEN -{size} END)"


def parsed_lines(lines: str, utc: bool = False) -> str:
    """Every line with the JSON object ``doc`` that it holds, or null, and the typed reading columns."""

    def typed(name: str) -> str:
        data_type = FIELDS[name].type
        text = f"json_extract_string(doc, '$.{FIELDS[name].path}')"
        if data_type == TEXT:
            return text
        if data_type == REAL:
            return f"CASE WHEN isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"
        if data_type == TIME:
            clock = f"regexp_extract({text}, {_TIME_FORMAT}, 1) || regexp_extract({text}, {_TIME_FORMAT}, 2)[:7]"
            shift = f" - to_minutes(coalesce({offset_minutes(text)}, 0))" if utc else ""
            return f"try_cast({clock} AS TIMESTAMP){shift}"
        return f"try_cast(round(try_cast({text} AS DECIMAL(38, 12))) AS {data_type.simpleString()})"

    return f"""(
        SELECT *, {", ".join(f"{typed(name)} AS {name}" for name in COLUMNS)}
        FROM (SELECT *, CASE WHEN json_valid(line) AND {stripped("line")}[1] = '{{' THEN line END AS doc
              FROM {lines}))"""


def deduplicated(rows: str, first: str = "millis", extra: str = "") -> str:
    """The best row of each key, with any ``extra`` select items."""
    order = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in dict.fromkeys([first, "millis", *VALUE_COLUMNS])
    )
    return f"""(
        SELECT {ALL_COLUMNS}{extra and ", " + extra} FROM {rows} WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY station, dt ORDER BY {order}) = 1)"""


def upserted(target: str, source: str) -> str:
    """The rows of ``source``, and those of ``target`` that have another key."""
    both = f"(SELECT *, 0 AS side FROM {target} UNION ALL SELECT *, 1 FROM {source})"
    return deduplicated(both, first="side")


def buckets(rows: str, minutes: int) -> str:
    """A rollup with (station, timestamp, n_readings) and the five metrics."""
    return f"""(
        SELECT station, {bucket(minutes)} AS timestamp, count(*) AS n_readings, {METRIC_AGGREGATES}
        FROM {rows} WHERE {HAS_KEY} GROUP BY 1, 2)"""


def metric_values(rows: str) -> str:
    """Every finite value of a station, as the row's other columns with ``metric`` and ``value``."""
    parts = (
        f"SELECT *, '{name}' AS metric, {column}::DOUBLE AS value FROM source"
        for name, column in METRIC_COLUMNS.items()
    )
    return f"""(
        WITH source AS (SELECT * FROM {rows})
        SELECT * FROM ({" UNION ALL ".join(parts)}) WHERE station IS NOT NULL AND isfinite(value))"""


def body_lines(files: str) -> str:
    """The stripped non-blank lines of each ``body``, with the file's other columns."""
    return f"""(
        SELECT * EXCLUDE (piece), {stripped("piece")} AS line
        FROM (SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1)::INT AS line_no, unnest(pieces) AS piece
              FROM (SELECT * EXCLUDE (body), string_split(body, chr(10)) AS pieces FROM {files}))
        WHERE line <> '')"""


MIRROR_READINGS = deduplicated(parsed_lines(STATION_LOGS))
NEWEST_READINGS = deduplicated(
    f"(SELECT * FROM readings UNION ALL SELECT {ALL_COLUMNS} FROM incoming_readings)"
)
