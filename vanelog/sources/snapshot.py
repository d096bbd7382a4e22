"""A point-in-time export of the host, mirror and table: a directory with one ``NAME.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vanelog.schema import (
    DELIVERIES_SCHEMA,
    INT,
    LINES_SCHEMA,
    LONG,
    READINGS_SCHEMA,
    STATIONS_SCHEMA,
    TEXT,
    struct_of,
)
from vanelog.sources.host import RecordedHost

SCHEMAS = {
    "stations": STATIONS_SCHEMA,
    "index_pages": struct_of(page_id=LONG, feed=TEXT, html=TEXT),
    "host_files": struct_of(feed=TEXT, file_name=TEXT, http_status=INT, body=TEXT),
    "mirror_lines": struct_of(struct_of(line_id=LONG), LINES_SCHEMA),
    "readings": READINGS_SCHEMA,
    "incoming_readings": DELIVERIES_SCHEMA,
}


@dataclass(frozen=True)
class Snapshot:
    """Reads the exported tables, each with its fixed schema."""

    spark: SparkSession
    folder: str

    def stations(self) -> DataFrame:
        return self._read("stations")

    def index_pages(self) -> DataFrame:
        return self._read("index_pages")

    def host_files(self) -> DataFrame:
        return self._read("host_files")

    def host(self) -> RecordedHost:
        return RecordedHost(self.index_pages(), self.host_files())

    def mirror_lines(self) -> DataFrame:
        return self._read("mirror_lines")

    def readings(self) -> DataFrame:
        return self._read("readings")

    def incoming_readings(self) -> DataFrame:
        return self._read("incoming_readings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
