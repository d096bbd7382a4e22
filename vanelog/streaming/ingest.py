"""Streaming ingestion that keeps the readings table and its chart up to date as log lines arrive."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vanelog.catalog import get_range
from vanelog.functions.times import OffsetPolicy
from vanelog.operators.merge import ConflictPolicy
from vanelog.operators.rollup import mask_outliers
from vanelog.plans.dashboard import compute_range_buckets
from vanelog.plans.load import merge_lines
from vanelog.sources.outputs import is_published, publish
from vanelog.sources.table import TimeTable
from vanelog.streaming.batches import (
    TRIGGER_INTERVAL,
    LOCK_WAIT_SECONDS,
    start_foreach_batch,
)

log = logging.getLogger(__name__)


def ingest_stream(
    lines_df: DataFrame,
    table: TimeTable,
    checkpoint_path: str,
    every: str | None = TRIGGER_INTERVAL,
    offsets: OffsetPolicy | None = None,
    after_merge: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of a stream of log lines, such as ``Mirror.stream()``, into the table.

    A batch contains only new lines, so a record replaces the stored row only if it has higher precedence. This makes
    the result independent of how the lines are batched, ordered or duplicated. Rejected lines are stored per batch,
    so a malformed line is recorded each time it arrives.
    """
    offset_policy = table.create(offsets)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with table.lock(LOCK_WAIT_SECONDS):
            merge_result = merge_lines(
                batch_df,
                table,
                ConflictPolicy.NEWEST_WINS,
                offset_policy,
                load=f"batch-{batch_id}",
            )
            log.info("batch %d: %s", batch_id, merge_result)
            if after_merge:
                after_merge()

    return start_foreach_batch(lines_df, upsert_batch, checkpoint_path, every)


def ingest_checkpoint_path(table: TimeTable) -> str:
    """Return a checkpoint path inside the table directory, so the table and its checkpoint are deleted together."""
    return f"{table.path}/_ingest"


def live_dashboard(
    lines_df: DataFrame,
    table: TimeTable,
    output_dir: str,
    checkpoint_path: str,
    range_name: str = "day",
    every: str | None = TRIGGER_INTERVAL,
    offsets: OffsetPolicy | None = None,
) -> StreamingQuery:
    """Ingest log lines and, after each batch, publish the range's outlier-masked rollup as ``chart`` in ``output_dir``.

    The chart is recomputed from the table's latest partitions, so its cost does not grow with the history.
    """
    chart_range = get_range(range_name)

    def publish_chart() -> None:
        publish(
            mask_outliers(compute_range_buckets(table, chart_range.name)),
            output_dir,
            "chart",
        )

    if not is_published(table.spark, output_dir, "chart"):
        publish_chart()
    return ingest_stream(
        lines_df, table, checkpoint_path, every, offsets, after_merge=publish_chart
    )
