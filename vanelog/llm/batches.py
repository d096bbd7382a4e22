"""Helpers for applying NumPy and Arrow functions to a column in size-limited batches."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20
LARGEST_MODEL_BYTES = 1 << 30


def with_batch_columns(
    df: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to batches of ``source``.

    ``batch_fn`` must return one array per column, in schema order. Only ``source`` is sent to the Python workers.
    """
    limit_arrow_batches(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk in balanced_slices(byte_sizes(array), batch_bytes):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(batch_fn(array[chunk]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
                # Workers are reused, so Arrow's pool would otherwise retain the memory freed by each workload.
                pa.default_memory_pool().release_unused()

    # The explode blocks predicate pushdown, so filtering on an output column does not evaluate the UDF twice.
    result_col = f"result_{uuid.uuid4().hex}"
    result_df = df.withColumn(result_col, explode(F.array(process_batches(source))))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from Spark's 64 MB default, unless the session sets it explicitly.

    Several copies of each batch are held off-heap during transfer.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, None) or "7m")


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or numeric list, or 0 for null."""
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    return pc.binary_length(values).fill_null(0).to_numpy()


def balanced_slices(sizes: np.ndarray, budget: int) -> list[slice]:
    """Return contiguous slices of roughly equal total size. A slice may exceed ``budget`` by at most one item."""
    if not len(sizes):
        return []
    end_offsets = np.cumsum(sizes + 1, dtype=np.int64)
    targets = np.linspace(0, end_offsets[-1], math.ceil(end_offsets[-1] / budget) + 1)
    return [
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(end_offsets, targets, "right")).tolist()
        )
    ]


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its serialized size, which should depend on its parameters, not the corpus."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > LARGEST_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(pickled)} bytes is too large to send to every executor"
        )
    return spark.sparkContext.broadcast(_PickledByValue(pickled))


class _PickledByValue:
    """Unpickles to the wrapped object, including its class, which a plain broadcast would pickle by reference."""

    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
