"""Tests for the log host, log tree, locks, scratch space and dataset publishing."""

import os
import time
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from tests.builders import make_df, lines, readings, rows
from vanelog.schema import LINES_SCHEMA
from vanelog.sources import log_tree
from vanelog.sources.files import exists
from vanelog.sources.host import fetch_files
from vanelog.sources.lock import UpdateInProgress, update_lock
from vanelog.sources.log_tree import arrow_uri, export_logs, scan_logs
from vanelog.sources.outputs import publish, published
from vanelog.sources.scratch import ScratchFolder, materialize, shared_folder

pytestmark = pytest.mark.usefixtures("spark")


def test_fetch_returns_error_instead_of_body_on_http_error_or_timeout():
    def opener(url, timeout):
        if url.endswith("slow"):
            raise TimeoutError(f"after {timeout}")
        raise HTTPError(url, 503, "busy", None, None)

    requests_df = make_df(
        [("https://logs.example/busy",), ("https://logs.example/slow",)], "url string"
    )
    responses_df = fetch_files(requests_df, 5, opener)
    assert rows(responses_df, "body", "error") == [
        (None, "HTTP 503"),
        (None, "TimeoutError: after 5"),
    ]


def test_log_tree_round_trip_preserves_lines_and_source_paths(spark, tmp_path):
    root = tmp_path / "wx_root ü+%20" / "logs"
    expected = [
        ("wx_a", "1.txt", 1, ""),
        ("wx_a", "1.txt", 2, "a\rb\r"),
        ("wx_b+c", "wx_x/d e/%41.txt", 1, "ü"),
    ]
    ignored = [
        ("old_wx_a", "wx_a/1.txt", 1, "x"),
        ("wx_a", "1.txt.bak", 1, "x"),
        ("wx_a", "2.TXT", 1, "x"),
    ]
    assert export_logs(make_df(expected[::-1] + ignored, LINES_SCHEMA), str(root)) == 5
    assert (root / "wx_a" / "1.txt").read_bytes() == b"\na\rb\r\n"
    assert rows(scan_logs(spark, str(root))) == [
        (feed, path, None, line) for feed, path, _, line in expected
    ]


def test_scan_reads_each_log_once_and_consistently_using_spark_reader_for_regular_paths(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "logs [1]"
    regular_paths = [
        "wx_a/1.txt",
        "wx_a/day=1/[2]*.txt",
        "wx_a/in.txt/3.txt",
        "wx_{b,c}*/1.txt",
        "wx_d\\e/1.txt",
    ]
    special_paths = [
        "wx_a/_1.txt",
        "wx_a/.in/1.txt",
        "wx_a/_day=1/1.txt",
        "wx_a/_metadata.txt",
        "wx_a/in._COPYING_/1.txt",
    ]
    special_paths += ["wx_a/10:30.txt", "wx_a/10:30/1.txt", "wx_f:g/1.txt"]
    for path in [*regular_paths, *special_paths, "wx_loose.txt"]:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        # The invalid UTF-8 byte is synthetic test data.
        (root / path).write_bytes(b"\xef\xbb\xbfa\rb\r\n\nbad \xff\nlast")

    def build_expected_rows(paths):
        return sorted(
            (*path.split("/", 1), line)
            for path in paths
            for line in ("a\rb\r", "", "bad \ufffd", "last")
        )

    def scan_rows():
        return sorted(
            rows(
                scan_logs(spark, str(root)).filter("is_valid_utf8(line)"),
                "feed",
                "file_path",
                "line",
            )
        )

    assert scan_rows() == build_expected_rows(regular_paths + special_paths)
    original_read_chunks = log_tree._read_chunks
    monkeypatch.setattr(
        log_tree, "_read_chunks", lambda *args: original_read_chunks(*args).limit(0)
    )
    assert scan_rows() == build_expected_rows(regular_paths)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 20])
def test_line_numbers_are_independent_of_chunk_size(spark, tmp_path, chunk_bytes):
    log_lines = ["first", "", "ü" * 40, "", "", "no final line feed"]
    (tmp_path / "wx_a" / "_in").mkdir(parents=True)
    (tmp_path / "wx_a" / "_in" / ".10:30.txt").write_text(
        "\n".join(log_lines), encoding="utf-8-sig"
    )
    (tmp_path / "wx_a" / "empty.txt").touch()
    result_df = scan_logs(spark, str(tmp_path), numbered=True, chunk_bytes=chunk_bytes)
    assert rows(result_df) == rows(lines(*log_lines, file_path="_in/.10:30.txt"))


def test_converts_hadoop_paths_to_pyarrow_uris():
    assert arrow_uri("s3a://logs/a b/50%") == "s3://logs/a%20b/50%25"
    assert arrow_uri("hdfs://name:8020/logs") == "hdfs://name:8020/logs"


def test_export_logs_rejects_path_traversal(tmp_path):
    with pytest.raises(Exception, match="leads out of the log tree"):
        export_logs(lines("x", file_path="../../escaped.txt"), str(tmp_path / "logs"))
    assert not (tmp_path / "escaped.txt").exists()


def test_lock_is_exclusive_and_released_on_error(spark, tmp_path):
    with pytest.raises(UpdateInProgress), update_lock(
        spark, str(tmp_path)
    ), update_lock(spark, str(tmp_path), 0):
        pass
    with update_lock(spark, str(tmp_path), wait_seconds=0):
        pass


def test_held_lock_renews_its_lease(spark, tmp_path):
    with update_lock(spark, str(tmp_path), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(UpdateInProgress), update_lock(
            spark, str(tmp_path), 0, lease_seconds=2
        ):
            pass


def test_stale_lock_from_crashed_job_expires(spark, tmp_path):
    stale_lock = tmp_path / "_locks" / "crashed"
    stale_lock.parent.mkdir()
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    with update_lock(spark, str(tmp_path), wait_seconds=0):
        assert stale_lock.exists()


def test_scratch_folder_is_under_shared_folder_and_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(2))
    with ScratchFolder(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch.path("").startswith(shared_folder(spark)) and exists(
            spark, scratch.path("")
        )
    assert not exists(spark, scratch.path("")) and materialized_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(master, conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    assert shared_folder(make_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session("yarn", {}))


def test_publish_overwrites_only_its_own_dataset(tmp_path):
    (tmp_path / "notes").write_text("mine")
    publish(
        make_df([("a", 1), ("b", 2)], "part string, n int"),
        str(tmp_path),
        "data",
        ["part"],
    )
    assert rows(
        publish(
            make_df([("a", 3)], "part string, n int"), str(tmp_path), "data", ["part"]
        )
    ) == [("a", 3)]
    with pytest.raises(FileExistsError):
        publish(make_df([(1,)], "n int"), str(tmp_path), "notes")
    assert (tmp_path / "notes").read_text() == "mine"


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    for count in (1, 2):
        publish(spark.range(count), str(tmp_path), "data")
        with pytest.raises(Exception, match="made to fail"):
            publish(
                spark.range(1).selectExpr("bigint(raise_error('made to fail')) AS id"),
                str(tmp_path),
                "data",
            )
        assert published(spark, str(tmp_path), "data").count() == count
