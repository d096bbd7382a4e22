"""Curriculum-based source mixing, with weights that change during training. Uses only built-in Spark functions.

A source's *schedule* is its weight at evenly spaced points from the start (0) to the end (1) of training, linearly
interpolated. Its integral determines the source's share of the budget, and the integral up to a point is the source's
cumulative demand there. A document is positioned where that demand reaches the document's midpoint.

Documents are never split, so one that makes up much of its source could cause a large deviation from the target. Each
source is therefore sampled in two *lanes* with the same schedule: one for its few long documents and one for the
short ones, which compensates for any overshoot or shortfall in the first.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from vanelog.llm.columns import let, prefix_scan, unwrap_row, word_count, wrap_row
from vanelog.session import shuffle_partitions
from vanelog.sources.scratch import materialize

# Weights are summed as decimals, since a sum of doubles depends on the order in which tasks finish.
_EXACT_DECIMAL_TYPE = "decimal(38,15)"
# A document is long if it exceeds 1 / _MAX_LONG_DOCS of its source's size, which also bounds their number per source.
_MAX_LONG_DOCS = 20


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and when each of ``docs`` (doc_id, source) is used in training.

    ``schedules`` has columns (source, weights array<double>). ``size`` defaults to the word count of ``text``. The
    total budget is ``budget`` times the corpus size. Each source is capped at ``max_epochs`` times its own size, and
    the excess is redistributed to the others by weight. Whole documents are sampled by cycling through each source
    in shuffled order. A source misses its target by at most half a short document, unless it has too few of those to
    compensate for half a long one. If its target is at least its size, all its documents are used.

    Adds ``size``, the source's ``source_size`` and ``target``, ``taken`` (the size including repeats), and the
    ``positions`` from 0 to 1 at which the document is used.

    A null source is treated like any other. Sources without a schedule and documents of size 0 or null are not used.
    Null, negative and non-finite weights count as 0. If a source has several schedules, the one that sorts last
    applies. Rows with duplicate or null ids are treated as separate documents, in ascending order of size.
    """
    size = word_count(col("text")) if size is None else size
    shuffle_key = xxhash64("doc_id", lit(seed))
    # "stretch" is a range bucket of the shuffle key. More buckets spread out a large source without changing results.
    bucket_bits = (4 * shuffle_partitions(docs)).bit_length()
    rows = wrap_row(
        docs,
        key=struct("source"),
        shuffled=shuffle_key,
        stretch=shiftright(shuffle_key, 64 - bucket_bits),
        size=greatest(size.cast("long"), lit(0)),
    )
    buckets = materialize(
        rows.groupBy("key", "stretch").agg(F.sum("size").alias("stretch_size"))
    )
    sources = buckets.groupBy("key").agg(F.sum("stretch_size").alias("source_size"))
    targets = _allocate_budget(
        materialize(sources.join(_integrate_schedules(schedules), "key", "left")),
        budget,
        max_epochs,
    )
    lanes = materialize(
        _compute_lane_offsets(
            rows, materialize(buckets.join(sources, "key")), targets, max_epochs
        )
    )

    bucket_window = Window.partitionBy("key", "stretch", "is_long").orderBy(
        "shuffled", "size"
    )
    cumulative_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    num_copies = _repeat_count(col("middle"), col("lane_target"), col("lane_size"))
    positioned = (
        rows.join(lanes, ["key", "stretch"])
        .filter(col("is_long") == _is_long_doc())
        .withColumn("middle", col("stretch_start") + cumulative_size - col("size") / 2)
        .withColumn(
            "copies", when(col("size") > 0, num_copies).otherwise(0).cast("int")
        )
    )
    midpoints = transform(
        array_repeat("middle", col("copies")),
        lambda mid, epoch: mid + epoch * col("lane_size"),
    )
    return unwrap_row(
        positioned,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=col("size") * col("copies"),
        positions=transform(
            midpoints,
            lambda mid: _inverse_schedule_cdf(
                mid / col("lane_target"), col("weights"), col("areas")
            ),
        ),
    )


def build_training_order(mixed: DataFrame) -> DataFrame:
    """Return one row per use of a document, with its ``epoch`` and ``position``, range-sorted by position, then id."""
    exploded = wrap_row(mixed, positions=col("positions")).select(
        "row", posexplode("positions").alias("epoch", "at")
    )
    return (
        unwrap_row(exploded, epoch=col("epoch"), position=col("at"))
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def add_sequence_numbers(df: DataFrame) -> DataFrame:
    """Add a zero-based ``sequence`` number to a training order that was written to Parquet and read back.

    Spark names files in sort order but reads them by size, so the order is recovered from each row's file path and
    row index. Without file metadata, rows get increasing, non-consecutive numbers in their current order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("sequence", monotonically_increasing_id())
    rows = wrap_row(df, file=metadata["file_path"], place=metadata["row_index"])
    files = rows.groupBy("file").agg((F.max("place") + 1).alias("places"))
    # Sort by path length first, because part numbers gain digits from 100,000 files onward.
    offset = F.sum("places").over(Window.orderBy(length("file"), "file")) - col(
        "places"
    )
    file_offsets = materialize(files.select("file", offset.alias("earlier")))
    return unwrap_row(
        rows.join(file_offsets, "file", "left"), sequence=col("earlier") + col("place")
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources of ``docs``, in code point order with nulls last."""
    # The ids follow the range sort: partition index in the upper bits, row index within the partition in the lower 33.
    ordered = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = materialize(ordered.withColumn("id", monotonically_increasing_id()))
    sources = indexed.select(
        "source",
        shiftright("id", 33).alias("task"),
        (col("id") % (1 << 33)).alias("place"),
    )
    offset = F.sum("count").over(Window.orderBy("task")) - col("count")
    partition_offsets = (
        sources.groupBy("task").count().select("task", offset.alias("earlier"))
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = ((col("earlier") + col("place")) % len(schedules)).cast("int")
    return sources.join(partition_offsets, "task").select(
        "source", schedule_array[schedule_index].alias("weights")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Integrate each schedule with the trapezoidal rule, adding its cumulative ``areas`` and mean ``weight``."""
    cleaned = transform(
        F.max("weights").cast("array<double>"),
        lambda weight: when((weight > 0) & (weight < float("inf")), weight).otherwise(
            0.0
        ),
    )
    points = let(
        cleaned,
        lambda weights: when(F.size(weights) == 1, concat(weights, weights)).otherwise(
            weights
        ),
    )
    segment_areas = transform(
        "weights",
        lambda weight, i: when(i > 0, (weight + get("weights", i - 1)) / 2).otherwise(
            0.0
        ),
    )
    return (
        schedules.filter(F.size("weights") > 0)
        .groupBy(struct("source").alias("key"))
        .agg(points.alias("weights"))
        .withColumn("areas", prefix_scan(segment_areas))
        .withColumn(
            "weight",
            (element_at("areas", -1) / (F.size("areas") - 1)).cast(_EXACT_DECIMAL_TYPE),
        )
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: raise the rate per unit weight until the budget is spent or all sources are capped."""
    weight = coalesce("weight", lit(0))
    capacity = col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = weight * rate > capacity
        total_size, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_rate = (
            (budget * total_size - capped_total) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn(
                "target", least(weight * rate, capacity.cast("double"))
            )
        rate = next_rate


def _compute_lane_offsets(
    rows: DataFrame, buckets: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    """Compute each bucket's start offset within its lane, along with the size and target of the lane and source."""
    lane_window = Window.partitionBy("key", "is_long")
    source_window = Window.partitionBy("key")
    long_sizes = col("long_sizes")
    lane_size = col("lane_size")
    target = col("target")

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)

    def sampled_size(size: Column, end: Column) -> Column:
        return size * _repeat_count(
            end - size / 2, col("long_target"), array_sum(long_sizes)
        )

    remaining_target = target - array_sum(
        zip_with(long_sizes, prefix_scan(long_sizes), sampled_size)
    )
    min_target = when(target >= col("source_size"), lane_size).otherwise(0)
    short_target = least(greatest(remaining_target, min_target), lane_size * max_epochs)
    long_documents = collect_list(when(_is_long_doc(), struct("shuffled", "size")))
    return (
        rows.join(buckets, ["key", "stretch"])
        .groupBy("key", "stretch", _is_long_doc().alias("is_long"))
        .agg(F.sum("size").alias("part"), long_documents.alias("long_documents"))
        .join(targets, "key")
        .withColumn(
            "stretch_start",
            F.sum("part").over(lane_window.orderBy("stretch")) - col("part"),
        )
        .withColumn("lane_size", F.sum("part").over(lane_window))
        .withColumn(
            "long_sizes",
            sort_array(flatten(collect_list("long_documents").over(source_window)))[
                "size"
            ],
        )
        .withColumn(
            "long_target",
            try_divide(target * array_sum(long_sizes), col("source_size")),
        )
        .withColumn(
            "lane_target",
            when(col("is_long"), col("long_target")).otherwise(short_target),
        )
        .drop("part", "long_documents", "long_sizes", "long_target")
    )


def _is_long_doc() -> Column:
    return col("size") * _MAX_LONG_DOCS > col("source_size")


def _repeat_count(midpoint: Column, target: Column, lane_size: Column) -> Column:
    """Count how many times a document's midpoint is passed when cycling through its lane up to ``target``."""
    return greatest(ceil(try_divide(target - midpoint, lane_size)), lit(0))


def _inverse_schedule_cdf(fraction: Column, weights: Column, areas: Column) -> Column:
    """Return the training position at which the cumulative area under a schedule reaches ``fraction`` of the total."""
    target_area = fraction * element_at(areas, -1)
    num_segments = F.size(areas) - 1

    def solve_in_segment(index: Column) -> Column:
        # Solve intercept * x + slope * x * x / 2 = remaining_area, in a form that is also valid when the slope is 0.
        intercept = weights[index]
        slope = weights[index + 1] - weights[index]
        remaining_area = target_area - areas[index]
        weight_at_x = sqrt(
            greatest(intercept * intercept + 2 * slope * remaining_area, lit(0.0))
        )
        return (
            index
            + coalesce(
                try_divide(2 * remaining_area, intercept + weight_at_x), lit(0.0)
            )
        ) / num_segments

    return let(
        least(F.size(F.filter(areas, lambda area: area <= target_area)), num_segments)
        - 1,
        solve_in_segment,
    )
