"""Shared column expressions, and helpers that prevent name collisions between input and temporary columns."""

import operator
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NUMBER_TYPES = {"int": np.int32, "long": np.int64, "double": np.float64}


def wrap_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unwrap_row(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the input columns from the ``row`` struct and append ``new_cols``, replacing any with the same name."""
    input_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    # Assign names last, or Spark could confuse a temporary column with an input column of the same name.
    return df.select(
        *(col("row")[name] for name in input_cols), *new_cols.values()
    ).toDF(*input_cols, *new_cols)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def literal_array(values: Sequence[float], element_type: str) -> Column:
    """Build a single array literal. Given a Python list, Spark would create one expression node per element."""
    return lit(np.array(values, _NUMBER_TYPES[element_type]))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's inclusive prefix scan with an associative function (a cumulative sum by default).

    The stride doubles on each pass, giving O(n log n) cost for n elements. Appending to a growing array would
    cost O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, get(acc, i - stride))).otherwise(
                x
            ),
        )

    return let(
        values,
        lambda items: aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, scan_step
        ),
    )
