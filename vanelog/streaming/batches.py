"""Helpers for starting ``foreachBatch`` queries and persisting a small state table between micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vanelog.sources import files

TRIGGER_INTERVAL = "2 minutes"

# How long a micro-batch waits for another job, such as compaction, to release the table lock.
LOCK_WAIT_SECONDS = 3600


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, or an ``availableNow`` trigger if it is None.

    Progress is saved in ``checkpoint_path``. A restart skips committed batches and replays an uncommitted one.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class BatchStateStore:
    """A state table that each micro-batch derives from the state saved by the previous batch.

    Writes alternate between two slots, so a replayed batch finds its input state intact and old versions do
    not accumulate.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def before(self, batch_id: int, initial_df: DataFrame | None = None) -> DataFrame:
        """Return the previous batch's state. For the first batch, return ``initial_df`` or an empty DataFrame."""
        if batch_id:
            return self.spark.read.schema(self.schema).parquet(self._slot(batch_id - 1))
        return (
            files.empty_frame(self.spark, self.schema)
            if initial_df is None
            else initial_df
        )

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        state_df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._slot(batch_id)
        )

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/slot={batch_id % 2}"
