"""Column expressions for log lines, file names, HTML listings and chart captions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    initcap,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    translate,
)

# Station directory prefix and log file suffix. Both are case-sensitive.
FEED_PREFIX, LOG_SUFFIX = "wx_", ".txt"

# Matches one HTML token. Comments, scripts and other tags are consumed whole so that anchor-like text inside
# them is skipped. Group 1 captures the opening tag of an actual anchor.
_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>"""
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
    rf"|(<a[\s/]{_TAG_REST})|<[a-z]{_TAG_REST}"
)

# Skips an anchor's other attributes. Group 1 captures the href value, including any quotes.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_HREF = rf"(?i)^<a(?:[\s/]*+(?!href[\s=/>])[^\s=/>]++(?:\s*+=\s*+{_VALUE})?+)*+[\s/]*+href\s*+=\s*+({_VALUE})"


def strip_line(line: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return btrim(line, lit(" \t\r"))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces, tabs and carriage returns."""
    return ~line.rlike(r"[^ \t\r]")


def is_dated_log(file_name: Column) -> Column:
    """Check whether a file name matches ``YYYYMMDD*.txt``. The digits are not validated as a date."""
    return file_name.rlike(r"^[0-9]{8}") & file_name.endswith(LOG_SUFFIX)


def file_date(file_name: Column) -> Column:
    """Extract the ``YYYYMMDD`` prefix from a dated file name."""
    return substring(file_name, 1, 8)


def anchor_targets(html: Column) -> Column:
    """Extract every anchor's non-empty ``href`` in document order, without resolving the URLs."""

    def extract_href(tag: Column) -> Column:
        unquoted = regexp_replace(
            regexp_extract(tag, _HREF, 1), r"""(?s)^(["'])(.*)\1\z""", "$2"
        )
        return replace(unquoted, lit("&amp;"), lit("&"))

    return array_remove(
        transform(regexp_extract_all(html, lit(_MARKUP), 1), extract_href), ""
    )


def series_name(station: Column, metric: Column) -> Column:
    """Build the series name for a station and metric, such as ``wx_pier_wind_speed``."""
    return concat(station, lit("_"), metric)


def series_title(range_name: Column, metric: Column) -> Column:
    """Build a page title, such as ``Week — Wind Speed``."""
    return initcap(translate(concat(range_name, lit(" — "), metric), "_", " "))
