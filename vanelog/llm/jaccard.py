"""Exact Jaccard similarity self-join on word shingles, computed as the incidence matrix times its transpose.

Identical shingle sets are deduplicated, and the remaining rows are partitioned into blocks of bounded size. Each pair
of blocks is a *tile* of the product, computed by one task. Three filters based on set sizes prune candidate pairs
without false negatives:

- Overlap filter: a row with too few shared columns cannot link to any other.
- Prefix filter: two linked rows share a column in their prefixes (their rarest columns), so a row is compared only
  with blocks that contain one of its prefix columns.
- Positional filter: the overlap of two rows is at most the number of columns either has from their rarest shared one
  onward. Each prefix position therefore limits the size of a match, and a row skips blocks where that column's rows
  exceed its limit or it exceeds theirs.

A tile emits one record per row, with its link count and one row it is connected to. Pairs are thus never materialized
as Spark rows, and a large cluster of near-duplicates is distributed over many tasks. Counting the links in such a
cluster still requires all its tiles. If only components are needed, a few tiles connect it and the rest are skipped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from vanelog.llm.columns import unwrap_row, wrap_row
from vanelog.llm.incidence import build_incidence_rows
from vanelog.llm.tiles import find_links_in_tile
from vanelog.operators.components import connected_components
from vanelog.sources.scratch import ScratchFolder, materialize

# Fixed weight added to each row's entry count. It bounds the rows per block, and hence the cells per tile.
_ROW_WEIGHT = 256
_MAX_BROADCAST_IDS = 4_000_000


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = True,
    block_weight: int = 1 << 17,
    hot_from: int = 1000,
) -> DataFrame:
    """Link documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per id with ``n_shingles``, ``component_id`` (the smallest id in its connected component) and,
    if ``count_links`` is set, ``n_links`` (the number of documents it is linked to).

    Shingles are ``width`` consecutive words, split on ASCII whitespace with A to Z lowercased, and are compared by
    64-bit hash. A shorter text forms a single shingle. Texts that are null or have no words get no links. Rows with
    a null id are dropped; for duplicate ids, the text that sorts last is used.

    ``block_weight`` (entries per block of rows) and ``hot_from`` affect only how the work is distributed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    bound = Fraction(threshold).limit_denominator(10_000)
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    )
    sizes, rows = build_incidence_rows(texts, width, bound, hot_from)

    with ScratchFolder(docs.sparkSession) as scratch:
        distinct_sets = scratch.keep(_distinct_sets(rows))
        product = _BlockMatrixProduct(rows, bound, block_weight, scratch)
        links = (
            product.all_links(distinct_sets)
            if count_links
            else product.connecting_links(distinct_sets)
        )
        set_results = materialize(
            distinct_sets.join(_component_roots(links), "doc_id", "left")
            .join(
                links.groupBy("doc_id").agg(F.sum("links").alias("links")),
                "doc_id",
                "left",
            )
            .select(
                "digest",
                coalesce("root", "doc_id").alias("component_id"),
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            )
        )
    joined = sizes.join(
        rows.select("doc_id", "digest").join(set_results, "digest"), "doc_id", "left"
    )
    link_cols = [zeroifnull("n_links").alias("n_links")] if count_links else []
    return joined.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        *link_cols,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates. Rows with a null id are all kept."""
    components = jaccard_join(docs, threshold, width, count_links=False)
    drop_ids = materialize(
        components.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    if drop_ids.count() <= _MAX_BROADCAST_IDS:
        drop_ids = broadcast(drop_ids)
    return unwrap_row(
        wrap_row(deduplicate_by_id(docs), doc_id=col("doc_id")).join(
            drop_ids, "doc_id", "left_anti"
        )
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate non-null ids, keeping a row whose text sorts last. Only rows with duplicate ids are shuffled."""
    dup_ids = materialize(
        docs.groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .select("doc_id")
        .dropna()
    )
    if dup_ids.isEmpty():
        return docs
    rows = wrap_row(docs, doc_id=col("doc_id"), text=struct("text"))
    deduped = (
        rows.join(dup_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", "text").alias("row"))
    )
    return unwrap_row(
        rows.join(dup_ids, "doc_id", "left_anti")
        .select("row")
        .union(deduped.select("row"))
    )


@dataclass(frozen=True)
class _BlockMatrixProduct:
    """Block product of the ``rows`` listed in a DataFrame of distinct sets, co-locating rows by ``group``."""

    rows: DataFrame
    bound: Fraction
    block_weight: int
    scratch: ScratchFolder

    def all_links(self, distinct_sets: DataFrame) -> DataFrame:
        blocked = self._blocked(distinct_sets)
        prefixes = self._prefixes(blocked)
        return self._multiply(
            blocked,
            prefixes.join(self.scratch.keep(_build_prefix_index(prefixes)), "column"),
        )

    def connecting_links(self, distinct_sets: DataFrame) -> DataFrame:
        """Find enough links to preserve the connected components, at a cost linear in near-duplicate cluster size."""
        # Pass 1: compare each row with its own block and with the first block containing each of its prefix columns.
        blocked = self._blocked(distinct_sets)
        prefixes = self._prefixes(blocked)
        first_blocks = self.scratch.keep(
            prefixes.groupBy("column").agg(F.min("block").alias("first"))
        )
        prefix_index = _build_prefix_index(prefixes).join(first_blocks, "column")
        probe_block = explode(array_distinct(array("other_block", "first"))).alias(
            "block"
        )
        local_or_from_first = prefixes.join(
            prefix_index.select("*", probe_block), ["column", "block"]
        )
        to_first = prefixes.join(
            prefix_index.filter(col("other_block") == col("first")), "column"
        )
        links = self._multiply(blocked, local_or_from_first.unionByName(to_first))

        # Pass 2: compare all candidates, except pairs already within the most frequent component for a column.
        regrouped = distinct_sets.join(
            _component_roots(links), "doc_id", "left"
        ).withColumn("group", coalesce("root", "doc_id"))
        blocked = self._blocked(self.scratch.keep(regrouped))
        prefixes = self._prefixes(blocked)
        groups = prefixes.groupBy("column", "group").count().groupBy("column")
        top_groups = groups.agg(
            max_by("group", struct("count", "group")).alias("leading"),
            count("*").alias("n"),
        )
        prefixes = prefixes.join(
            self.scratch.keep(top_groups.filter(col("n") > 1)), "column"
        )
        prefixes = prefixes.withColumn("leads", col("group") == col("leading"))
        probe_flags = when(col("leads"), lit([False])).otherwise(lit([False, True]))
        prefix_index = self.scratch.keep(
            _build_prefix_index(
                prefixes.withColumn("leads", explode(probe_flags)), "leads"
            )
        )
        return links.union(
            self._multiply(blocked, prefixes.join(prefix_index, ["column", "leads"]))
        )

    def _blocked(self, distinct_sets: DataFrame) -> DataFrame:
        """Assign each row a ``block`` by group, salting groups that would fill more than a quarter of a block."""
        groups = self.scratch.keep(
            distinct_sets.groupBy("group").agg(F.sum("weight").alias("group_weight"))
        )
        num_blocks = math.ceil(
            (groups.agg(F.sum("group_weight")).first()[0] or 1) / self.block_weight
        )
        salt = pmod(
            xxhash64("doc_id"), ceil(4 * col("group_weight") / self.block_weight)
        )
        block = pmod(xxhash64("group", salt), lit(num_blocks)).alias("block")
        assignments = distinct_sets.join(groups, "group").select(
            "doc_id", "copies", "group", block
        )
        return self.scratch.keep(
            self.rows.select("doc_id", "size", "columns").join(assignments, "doc_id")
        )

    def _prefixes(self, blocked: DataFrame) -> DataFrame:
        """Explode each row's prefix: enough of its rarest columns that the rest alone cannot reach the threshold.

        ``room`` is the maximum size of a matching row, assuming the two share no rarer column. An entry is dropped
        if the size filter rules out every row with that column.
        """
        numerator, denominator = self.bound.as_integer_ratio()
        min_overlap = expr(f"(size * {numerator} - 1) div {denominator} + 1")
        prefix = F.slice("columns", 1, (size("columns") - min_overlap + 1).cast("int"))
        row_cols = ["doc_id", "group", "block", "size"]
        num_shared = size("columns").cast("long").alias("shared")
        entries = blocked.select(
            *row_cols, num_shared, posexplode(prefix).alias("rarer", "column")
        ).select(
            *row_cols,
            "column",
            expr(
                f"(shared - rarer) * {numerator + denominator} div {numerator} - size AS room"
            ),
        )
        bounds = self.scratch.keep(entries.groupBy("column").agg(*_size_bounds()))
        return self.scratch.keep(
            entries.join(bounds, "column")
            .filter(_passes_size_filter())
            .select(*entries.columns)
        )

    def _multiply(self, blocked: DataFrame, candidates: DataFrame) -> DataFrame:
        """Replicate rows to the tiles given by ``candidates`` (prefixes joined to the prefix index) and find links."""
        numerator, denominator = self.bound.as_integer_ratio()
        candidate_blocks = (
            candidates.filter(
                (col("first_id") != col("doc_id")) | (col("last_id") != col("doc_id"))
            )
            .filter(_passes_size_filter())
            .select("doc_id", "other_block")
            .distinct()
        )
        tile_keys = {
            "low": least("block", "other_block"),
            "high": greatest("block", "other_block"),
        }
        tiles = (
            blocked.join(candidate_blocks, "doc_id")
            .withColumns(tile_keys)
            .groupBy(*tile_keys)
        )
        schema = "doc_id long, connected_to long, links long"
        return self.scratch.keep(
            tiles.applyInArrow(
                lambda tile: find_links_in_tile(tile, Fraction(numerator, denominator)),
                schema,
            )
        )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.min("anchor").alias("group"),
        (F.min("size") + _ROW_WEIGHT).alias("weight"),
    )


def _build_prefix_index(prefixes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the id range and size bounds of the rows for each prefix column and block."""
    return prefixes.groupBy("column", *keys, col("block").alias("other_block")).agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        *_size_bounds(),
    )


def _size_bounds() -> list[Column]:
    return [F.min("size").alias("smallest"), F.max("room").alias("most_room")]


def _passes_size_filter() -> Column:
    """Check a row against the :func:`_size_bounds` of its candidates, applying the size limit in both directions."""
    return (col("smallest") <= col("room")) & (col("size") <= col("most_room"))


def _component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.select("doc_id", "connected_to")).toDF(
        "doc_id", "root"
    )
