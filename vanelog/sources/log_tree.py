"""Read and write plain-text logs in a directory tree of the form ``root/feed/any/depth/name.txt``.

Spark's native reader is used where possible. It skips names that start with a dot or an underscore, fails on colons,
and does not provide line numbers. Tasks use PyArrow in those cases, and to write files with specific names.
"""

import codecs
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    split,
    url_decode,
)

from vanelog.functions.text import FEED_PREFIX, LOG_SUFFIX
from vanelog.schema import TEXT, struct_of
from vanelog.session import batched_file_listing, shuffle_partitions
from vanelog.sources import files
from vanelog.sources.scratch import materialize

CHUNK_BYTES = 4 << 20

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_KEY = ["feed", "file_path", "start"]
_READ_AHEAD_BYTES = 64 << 10
_BYTES_PER_TASK = 128 << 20
# Opening a log file takes about as long as parsing this many bytes.
_OPEN_COST_BYTES = 32 << 10
_EXCLUDED_PATH_PATTERN = r"(^|/)[._]|\._COPYING_/|:"


def scan_logs(
    spark: SparkSession,
    root: str,
    numbered: bool = False,
    feed_prefix: str = FEED_PREFIX,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Recursively read the lines of every ``.txt`` file in the ``wx_`` directories of ``root``, regardless of name.

    Lines are delimited by LF only. Large files are read in chunks by several tasks, so ``line_no`` is null unless
    ``numbered`` is set, which adds a second pass to count each chunk's lines. ``chunk_bytes`` applies to files
    read with PyArrow; Spark splits the others according to the session configuration.
    """
    qualified_root = files.qualify_path(spark, root)
    uri = arrow_uri(qualified_root)
    feeds = _list_feeds(uri, feed_prefix)
    log_files = materialize(_list_logs(spark, uri, feeds))
    feed_dirs = [
        f"{qualified_root}/{feed}"
        for feed in feeds
        if not re.search(_EXCLUDED_PATH_PATTERN, f"{feed}/")
    ]
    if numbered or not feed_dirs or ":" in urlsplit(uri).path:
        return _read_lines(log_files, uri, numbered, chunk_bytes)

    # Spark treats each path as a glob, so escape the metacharacters.
    escaped_dirs = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", feed_dir) for feed_dir in feed_dirs
    ]
    with batched_file_listing(spark):
        text = spark.read.text(
            escaped_dirs,
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=f"*{LOG_SUFFIX}",
        )
    # This predicate depends only on the path, so Spark applies it before opening a file.
    needs_arrow = concat_ws("/", "feed", "file_path").rlike(_EXCLUDED_PATH_PATTERN)
    native_lines = (
        _with_source_file(text, uri)
        .filter(~needs_arrow)
        .withColumn("line", make_valid_utf8("line"))
    )
    # Spark assumes an open cost of megabytes per file, so it would launch a task for every few dozen small logs.
    scan_cost_bytes = (
        log_files.agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, scan_cost_bytes // _BYTES_PER_TASK
    )
    return native_lines.coalesce(num_partitions).unionByName(
        _read_lines(log_files.filter(needs_arrow), uri, False, chunk_bytes)
    )


def stream_logs(
    spark: SparkSession, root: str, max_file_age: str = files.MAX_FILE_AGE
) -> DataFrame:
    """Stream lines from log files as they arrive under ``root``. Each file is read once, so it must arrive complete.

    Uses Spark's file stream source, which ignores names that start with a dot or an underscore (useful for
    in-progress files) and files last modified more than ``max_file_age`` before the newest one.
    """
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"*{LOG_SUFFIX}",
        "maxFileAge": max_file_age,
    }
    text = spark.readStream.options(**options).text(root, lineSep="\n")
    return _with_source_file(text, arrow_uri(files.qualify_path(spark, root))).filter(
        col("feed").startswith(FEED_PREFIX)
    )


def export_logs(
    lines: DataFrame, root: str, order: Sequence[str] = ("line_no",)
) -> int:
    """Write lines to ``root/feed/file_path``, sorted by ``order``, and return the number of files written.

    Spark's writers choose their own file names, so each task streams its sorted lines directly to the files in
    its partition. Each file is written to a temporary path and renamed when complete, so task retries are safe.
    """
    files.make_folder(lines.sparkSession, root)
    uri = arrow_uri(files.qualify_path(lines.sparkSession, root))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for path, chunks in groupby(_join_lines_by_path(batches), itemgetter(0)):
            if ".." in path.split("/"):
                raise ValueError(f"{path!r} leads out of the log tree")
            target_path = f"{base_path}/{path}"
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.writelines(text for _, text in chunks)
            fs.move(temp_path, target_path)
            yield pa.record_batch({"path": [path]})

    return (
        lines.withColumn("path", concat_ws("/", "feed", "file_path"))
        .repartition("path")
        .sortWithinPartitions("path", *order)
        .select("path", concat("line", lit("\n")).cast("binary").alias("text"))
        .mapInArrow(write_partition, "path string")
        .count()
    )


def arrow_uri(qualified_path: str) -> str:
    """Convert a fully qualified Hadoop path to a PyArrow URI."""
    scheme, _, rest = qualified_path.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def _with_source_file(text: DataFrame, uri: str) -> DataFrame:
    """Convert text source rows read under ``uri`` to (feed, file_path, line_no, line), with a null ``line_no``."""
    depth = urlsplit(uri).path.rstrip("/").count("/")
    path_pattern = rf"(?s)^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/([^/]++)/(.*)"
    # The path is percent-encoded, but plus signs are literal and must not be decoded as spaces.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return text.select(
        regexp_extract(path, path_pattern, 1).alias("feed"),
        regexp_extract(path, path_pattern, 2).alias("file_path"),
        lit(None).cast("int").alias("line_no"),
        col("value").alias("line"),
    )


def _list_feeds(uri: str, feed_prefix: str) -> list[str]:
    fs, base_path = FileSystem.from_uri(uri)
    subdirs = (
        entry
        for entry in fs.get_file_info(FileSelector(base_path))
        if entry.type == FileType.Directory
    )
    return [
        entry.base_name for entry in subdirs if entry.base_name.startswith(feed_prefix)
    ]


def _list_logs(spark: SparkSession, uri: str, feeds: list[str]) -> DataFrame:
    """Return (feed, file_path, size) for every log file. Executors list only the given feeds' directories."""

    def list_feed_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for feed in (feed for batch in batches for feed in batch["feed"].to_pylist()):
            entries = fs.get_file_info(
                FileSelector(f"{base_path}/{feed}", recursive=True)
            )
            if log_files := [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(LOG_SUFFIX)
            ]:
                paths = [
                    entry.path.removeprefix(f"{base_path}/{feed}/")
                    for entry in log_files
                ]
                sizes = [entry.size for entry in log_files]
                yield pa.record_batch(
                    {"feed": [feed] * len(log_files), "file_path": paths, "size": sizes}
                )

    feeds_df = spark.createDataFrame(pa.table({"feed": pa.array(feeds, pa.string())}))
    return feeds_df.mapInArrow(
        list_feed_files, "feed string, file_path string, size long"
    )


def _read_lines(
    log_files: DataFrame, uri: str, numbered: bool, chunk_bytes: int
) -> DataFrame:
    """Read the lines of ``log_files`` with PyArrow."""
    chunk_offsets = sequence(
        lit(0), greatest(col("size") - 1, lit(0)), lit(chunk_bytes)
    )
    chunks = log_files.withColumn("start", explode(chunk_offsets))
    line_offset = lit(None).cast("long")
    if numbered:
        line_counts = (
            _read_chunks(chunks, uri, chunk_bytes)
            .withColumn("lines", F.size(split("text", "\n")))
            .drop("text")
        )
        chunks = materialize(line_counts)
        line_offset = F.sum("lines").over(
            Window.partitionBy("feed", "file_path").orderBy("start")
        ) - col("lines")
    chunk_texts = _read_chunks(
        chunks.withColumn("earlier", line_offset), uri, chunk_bytes
    )
    lines = chunk_texts.select(
        "feed",
        "file_path",
        "earlier",
        posexplode(split("text", "\n")).alias("place", "line"),
    )
    return lines.select(
        "feed",
        "file_path",
        (lines.earlier + lines.place + 1).cast("int").alias("line_no"),
        "line",
    )


def _read_chunks(chunks: DataFrame, uri: str, chunk_bytes: int) -> DataFrame:
    """Add the ``text`` of the lines starting in each chunk, minus the final LF. Drop chunks where no line starts."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for index, chunk in enumerate(batch.to_pylist()):
                with fs.open_input_file(
                    f"{base_path}/{chunk['feed']}/{chunk['file_path']}"
                ) as log_file:
                    offset = _find_line_start(log_file, chunk["start"], chunk["size"])
                    text = log_file.read_at(
                        _find_line_start(
                            log_file, chunk["start"] + chunk_bytes, chunk["size"]
                        )
                        - offset,
                        offset,
                    )
                if text:
                    lines = (
                        text if offset else text.removeprefix(codecs.BOM_UTF8)
                    ).removesuffix(b"\n")
                    yield batch.slice(index, 1).append_column(
                        "text", pa.array([lines.decode(errors="replace")])
                    )

    # Chunk metadata rows are tiny, so set the partition count explicitly instead of deriving it from the shuffle size.
    return chunks.repartition(shuffle_partitions(chunks), *_CHUNK_KEY).mapInArrow(
        read_partition, struct_of(chunks.schema, text=TEXT)
    )


def _find_line_start(log_file: pa.NativeFile, position: int, size: int) -> int:
    """Return the byte offset of the first line starting at or after ``position``, or ``size`` if there is none."""
    while 0 < position < size:
        newline_index = log_file.read_at(_READ_AHEAD_BYTES, position - 1).find(b"\n")
        if newline_index >= 0:
            return min(position + newline_index, size)
        position += _READ_AHEAD_BYTES
    return min(position, size)


def _join_lines_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Concatenate consecutive lines with the same path within each batch, yielding (path, text)."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        for path, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield path, b"".join(
                batch["text"][start:end].to_numpy(zero_copy_only=False)
            )
