"""Tests for column expressions. The session time zone has a one-hour DST gap on 10 March 2024."""

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import at, make_df
from vanelog.functions import text, times
from vanelog.functions.numbers import try_parse_number
from vanelog.schema import INT, LONG, REAL

pytestmark = pytest.mark.usefixtures("spark")

DST_GAP_TIME = at("2024-03-10 02:37:11.5")


def assert_column_function(
    function, expected: dict, input_type: str = "string"
) -> None:
    input_df = make_df([(value,) for value in expected], f"value {input_type}")
    assert dict(input_df.select("value", function(col("value"))).collect()) == expected


def test_integers_round_half_away_from_zero_and_overflow_to_null():
    assert_column_function(
        lambda value: try_parse_number(value, INT),
        {
            "12.7": 13,
            "2.5": 3,
            "-2.5": -3,
            "-0.4": 0,
            "1e3": 1000,
            " 7 ": 7,
            "2147483647.4": 2**31 - 1,
        }
        | dict.fromkeys(
            ["2147483647.5", "3000000000", "1e9999", "true", "", "1,5", None]
        ),
    )


def test_longs_parse_without_precision_loss():
    assert_column_function(
        lambda value: try_parse_number(value, LONG),
        {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )


def test_doubles_accept_only_finite_decimal_notation():
    assert_column_function(
        lambda value: try_parse_number(value, REAL),
        {"-1.25": -1.25, ".5": 0.5, "1E-3": 0.001}
        | dict.fromkeys(["NaN", "Infinity", "1e999", "72F", "0x1p3", "٣"]),
    )


def test_parse_timestamp_keeps_local_time_and_requires_complete_valid_datetime():
    invalid_values = [
        "2024",
        "10:00:00",
        "2024-03-01",
        "2024-03-01T10:00",
        "2023-02-29T10:00:00",
        "2024-03-01T24:00:00",
    ]
    invalid_values += [
        "2024-03-01T10:00:60",
        "2024-03-01T10:00:001",
        "2024-03-01T10:00:00 EST",
        "2024-03-01T10:00:00\n",
    ]
    assert_column_function(
        times.parse_timestamp,
        {
            "2024-03-10T02:37:11.5-0500": DST_GAP_TIME,
            "2024-03-01 10:00:00+05:30": at("2024-03-01 10:00"),
            "2024-03-01T10:00:00.9999999999Z": at("2024-03-01 10:00:00.999999"),
        }
        | dict.fromkeys(invalid_values),
    )


def test_parse_timestamp_converts_to_utc_with_utc_policy():
    assert_column_function(
        lambda value: times.parse_timestamp(value, times.OffsetPolicy.UTC),
        {
            "2024-03-01T22:00:00-0500": at("2024-03-02 03:00"),
            "2024-03-10T08:00:00+05:30": at("2024-03-10 02:30"),
            "2024-03-01T10:00:00-0030": at("2024-03-01 10:30"),
            "2024-03-01T10:00:00Z": at("2024-03-01 10:00"),
            "2024-03-01T10:00:00": at("2024-03-01 10:00"),
            "0001-01-01T00:00:00+0100": None,
        },
    )


def test_normalize_offset_adds_colon_only_to_compact_offsets():
    assert_column_function(
        times.normalize_offset,
        {"10:00-0500": "10:00-05:00", "10:00+05:30": "10:00+05:30", "10:00Z": "10:00Z"},
    )


@pytest.mark.parametrize(
    ("width", "in_gap", "before_epoch"),
    [(1, "02:37", "23:59"), (15, "02:30", "23:45"), (60, "02:00", "23:00")],
)
def test_time_buckets_ignore_session_time_zone(width, in_gap, before_epoch):
    expected = {
        DST_GAP_TIME: at(f"2024-03-10 {in_gap}"),
        at("1969-12-31 23:59:59"): at(f"1969-12-31 {before_epoch}"),
    }
    assert_column_function(
        lambda value: times.floor_minutes(value, width), expected, "timestamp_ntz"
    )


def test_rejects_uneven_bucket_width_and_unsupported_unit():
    with pytest.raises(ValueError):
        times.floor_minutes("dt", 7)
    with pytest.raises(ValueError):
        times.truncate_time("dt", "week")


def test_timestamp_formatting_and_differences_ignore_session_time_zone():
    midnight = lit("2024-03-10").cast("timestamp_ntz")
    assert_column_function(
        times.iso_seconds, {DST_GAP_TIME: "2024-03-10T02:37:11"}, "timestamp_ntz"
    )
    assert_column_function(
        times.date_key, {at("2024-03-09 23:59:59"): "20240309"}, "timestamp_ntz"
    )
    seconds_since_midnight = {at("2024-03-10 04:00:00.25"): 14400.25}
    assert_column_function(
        lambda value: times.seconds_between(midnight, value),
        seconds_since_midnight,
        "timestamp_ntz",
    )


def test_anchor_targets_handles_html_variants_and_ignores_non_anchors():
    assert_column_function(
        text.anchor_targets,
        {
            """<A HREF='a.txt'>x</A><a class="f"\n href = "B c.txt"><a href=c.txt>""": [
                "a.txt",
                "B c.txt",
                "c.txt",
            ],
            """<a data-href="no" title="a > b href='no'" hidden href="yes">""": ["yes"],
            """<a href="?a=1&amp;b=%20"><a href="it's"><a href=""><a name="top">""": [
                "?a=1&b=%20",
                "it's",
            ],
            """<!-- <a href="no">\n --><link href="no"><abbr href="no"><area href="no">""": [],
            """<img alt="<a href='no'>"><script>"<a href='no'>"</script><a hreflang=en href=yes>""": [
                "yes"
            ],
            f'<a title="{"x" * 100_000}" {"b " * 20_000}href="long">': ["long"],
            None: None,
        },
    )


def test_is_dated_log_requires_eight_ascii_digits_and_lowercase_suffix():
    invalid_names = [
        "2024030.txt",
        "20240304.TXT",
        "/logs/20240305.txt",
        "20240301.txt.gz",
        "２０２４０３０１.txt",
    ]
    assert_column_function(
        text.is_dated_log,
        {"20240301.txt": True, "99999999_b.txt": True}
        | dict.fromkeys(invalid_names, False),
    )


def test_series_title_capitalises_every_word():
    assert_column_function(
        lambda metric: text.series_title(lit("week"), metric),
        {"wind_speed": "Week — Wind Speed"},
    )
