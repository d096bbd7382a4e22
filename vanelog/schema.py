"""Table schemas and the mapping from readings columns to JSON paths in log records."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
REAL = DoubleType()
INT = IntegerType()
LONG = LongType()


class Field(NamedTuple):
    """A column's data type and the dotted path to its value in a JSON record."""

    type: DataType
    path: str


# Stored columns in table order. This is also the tie-break order when deduplicating re-sent readings.
FIELDS = {
    "station": Field(TEXT, "node.hostname"),
    "dt": Field(TIME, "dt"),
    "vel_avg_mph": Field(REAL, "vel_avg_mph"),
    "vel_min_mph": Field(REAL, "vel_min_mph"),
    "vel_max_mph": Field(REAL, "vel_max_mph"),
    "dir_avg_deg": Field(INT, "dir_avg_deg"),
    "temps_avg_f": Field(REAL, "temps_avg_f"),
    "temps_min_f": Field(REAL, "temps_min_f"),
    "temps_max_f": Field(REAL, "temps_max_f"),
    "tempb_avg_f": Field(REAL, "tempb_avg_f"),
    "tempb_min_f": Field(REAL, "tempb_min_f"),
    "tempb_max_f": Field(REAL, "tempb_max_f"),
    "hum_avg_pct": Field(REAL, "hum_avg_pct"),
    "hum_min_pct": Field(REAL, "hum_min_pct"),
    "hum_max_pct": Field(REAL, "hum_max_pct"),
    "pres_avg_pa": Field(INT, "pres_avg_pa"),
    "pres_min_pa": Field(INT, "pres_min_pa"),
    "pres_max_pa": Field(INT, "pres_max_pa"),
    "lux_avg_lx": Field(INT, "lux_avg_lx"),
    "lux_min_lx": Field(INT, "lux_min_lx"),
    "lux_max_lx": Field(INT, "lux_max_lx"),
    "rain_inc_count": Field(INT, "rain_inc_count"),
    "rain_inc_in": Field(REAL, "rain_inc_in"),
    "uptime_seconds": Field(INT, "node.uptime_seconds"),
    "millis": Field(LONG, "node.millis"),
    "node_ip": Field(TEXT, "node.ip"),
    "wifi_ssid": Field(TEXT, "node.wifi_ssid"),
    "hostname": Field(TEXT, "node.hostname"),
    "server_rmt_ip": Field(TEXT, "server.rmt_ip"),
    "server_svr_dt": Field(TIME, "server.svr_dt"),
}

COLUMNS = list(FIELDS)
KEY = ["station", "dt"]
VALUE_COLUMNS = [name for name in COLUMNS if name not in KEY]
MEASURES = [name for name in VALUE_COLUMNS if FIELDS[name].path == name]


def struct_of(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable fields of the given names and types."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


READINGS_SCHEMA = struct_of(**{name: field.type for name, field in FIELDS.items()})

# Typed readings staged for merging; batch_no numbers the batches in arrival order.
DELIVERIES_SCHEMA = struct_of(READINGS_SCHEMA, batch_no=INT)

# Raw log lines with their source location. A feed is the configured name of a station's directory.
LINES_SCHEMA = struct_of(feed=TEXT, file_path=TEXT, line_no=INT, line=TEXT)

# The registry of feeds to sync. base_url ends in a slash, and label is an optional display name.
STATIONS_SCHEMA = struct_of(station=TEXT, base_url=TEXT, label=TEXT)

# Per-station watermark: the latest timestamp, from which the next sync starts.
WATERMARKS_SCHEMA = struct_of(station=TEXT, last_ts=TIME)
