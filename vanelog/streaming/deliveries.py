"""Streaming source for numbered deliveries, read from an inbox with one ``batch_no=N`` directory per delivery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vanelog.schema import DELIVERIES_SCHEMA
from vanelog.sources import files
from vanelog.sources.scratch import ScratchFolder


def stream_deliveries(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType = DELIVERIES_SCHEMA,
    max_file_age: str = files.MAX_FILE_AGE,
) -> DataFrame:
    """Stream the deliveries that arrive in ``inbox_path``. Move each delivery's directory in only once it is complete.

    Readings may be of any age, but their files must be written within ``max_file_age`` of the newest file.
    """
    files.make_folder(spark, inbox_path)
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", max_file_age)
        .parquet(inbox_path)
    )


def replay(
    deliveries_df: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay recorded deliveries through a streaming job one at a time, in ``batch_no`` order.

    ``start_query`` takes the stream and starts a query that stops after processing all available input. It is called
    once per delivery, like a scheduled job, so each run resumes from the previous run's checkpoint.
    """
    spark = deliveries_df.sparkSession
    with ScratchFolder(spark) as scratch:
        staging_path = scratch.path("waiting")
        inbox_path = scratch.path("inbox")
        deliveries_df.write.parquet(staging_path, partitionBy="batch_no")
        stream_df = stream_deliveries(spark, inbox_path, deliveries_df.schema)
        batch_dirs = [
            name
            for name in files.list_child_names(spark, staging_path)
            if name.startswith("batch_no=")
        ]
        if not batch_dirs:
            start_query(stream_df).awaitTermination()
        for name in sorted(batch_dirs, key=lambda name: int(name.partition("=")[2])):
            files.rename(spark, f"{staging_path}/{name}", f"{inbox_path}/{name}")
            start_query(stream_df).awaitTermination()
