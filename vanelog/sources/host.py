"""Clients for the log host, which serves a directory listing per station and the log files it links to."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from vanelog.schema import TEXT, struct_of

# Reserved URL characters, plus "%" to avoid double-encoding existing escapes.
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class LogHost(Protocol):
    def listings(self, stations: DataFrame) -> DataFrame:
        """Return ``(feed, html)`` for each listing page of the stations; ``html`` is null if the request failed."""

    def download(self, manifest: DataFrame) -> DataFrame:
        """Add ``body`` and ``error`` to ``manifest`` (feed, file_name, url, ...). Exactly one of the two is null."""


@dataclass(frozen=True)
class HttpHost:
    """A client for a live host that sends requests from the executors.

    ``connections`` is the number of tasks that make requests, which caps concurrent requests to the host.
    ``index_name`` is appended to a station's base URL for hosts that serve no listing at the directory URL.
    """

    timeout_seconds: float = 30.0
    connections: int = 64
    index_name: str = ""
    opener: Callable = urlopen

    def listings(self, stations: DataFrame) -> DataFrame:
        index_urls = stations.select(
            col("station").alias("feed"),
            concat("base_url", lit(self.index_name)).alias("url"),
        )
        return self.download(index_urls).select("feed", col("body").alias("html"))

    def download(self, manifest: DataFrame) -> DataFrame:
        return fetch_files(
            manifest.repartition(self.connections, "url"),
            self.timeout_seconds,
            self.opener,
        )


@dataclass(frozen=True)
class RecordedHost:
    """A host that replays recorded responses, such as the output of a crawler.

    ``pages`` has (feed, html), and ``responses`` has one (feed, file_name, http_status, body) row per file.
    """

    pages: DataFrame
    responses: DataFrame

    def listings(self, stations: DataFrame) -> DataFrame:
        feeds = stations.select(col("station").alias("feed"))
        return self.pages.select("feed", "html").join(feeds, "feed", "left_semi")

    def download(self, manifest: DataFrame) -> DataFrame:
        status = col("http_status")
        error = (
            when(status.isNull(), "no answer")
            .when(
                status != HTTPStatus.OK.value,
                concat(lit("HTTP "), status.cast("string")),
            )
            .when(col("body").isNull(), "no body")
        )
        # Force a sort-merge join: bodies are far larger than their compressed size and must not be broadcast.
        return manifest.join(
            self.responses.hint("merge"), ["feed", "file_name"], "left"
        ).select(
            *manifest.columns,
            when(error.isNull(), col("body")).alias("body"),
            error.alias("error"),
        )


def fetch_files(
    requests: DataFrame, timeout_seconds: float, opener: Callable = urlopen
) -> DataFrame:
    """Fetch each row's ``url``, adding the response ``body`` on success or an ``error`` on failure.

    Every action on the result repeats the requests, so materialize it once and read from the copy.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Emit one file per batch to limit task memory to the size of a single file.
            for index, url in enumerate(batch["url"].to_pylist()):
                body, error = _get(url, timeout_seconds, opener)
                row = batch.slice(index, 1).append_column(
                    "body", pa.array([body], pa.string())
                )
                yield row.append_column("error", pa.array([error], pa.string()))

    return requests.mapInArrow(
        fetch_partition, struct_of(requests.schema, body=TEXT, error=TEXT)
    )


def _get(
    url: str, timeout_seconds: float, opener: Callable
) -> tuple[str | None, str | None]:
    try:
        with opener(
            quote(url, safe=_URL_SAFE_CHARS), timeout=timeout_seconds
        ) as response:
            # A file: URL has no status.
            if response.status not in (None, HTTPStatus.OK):
                return None, f"HTTP {response.status}"
            return (
                response.read().decode(
                    response.headers.get_content_charset("utf-8"), "replace"
                ),
                None,
            )
    except HTTPError as error:
        return None, f"HTTP {error.code}"
    except (OSError, HTTPException, LookupError, ValueError) as error:
        return None, f"{type(error).__name__}: {error}"
