"""Distributed suffix array construction and repeat detection over symbol sequences.

The input has one row per symbol: ``doc``, ``position`` and ``symbol``. Duplicate rows count once.
A stretch is a sequence of contiguous positions, and matches never extend past its end. Suffixes are sorted
by prefix doubling (Manber and Myers, SICOMP 1993). A suffix's rank is the number of suffixes with a
smaller prefix, so each round only splits groups, and stretches shorter than the prefix are skipped.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.llm.frames import stage_to_storage

# Each round performs two doublings in one sort, halving the shuffle count (Dementiev et al., JEA 2008).
PREFIX_GROWTH_FACTOR = 2 * 2
LOCATION_COLUMNS = ("doc", "position", "stretch")
# Slots per block at the first level of the LCP interval traversal; also the growth factor per level.
BLOCK_SLOTS = 1024


def _stretch_window() -> Window:
    return Window.partitionBy("stretch").orderBy("position")


def _refine_ranks(suffixes: DataFrame, key: Column) -> DataFrame:
    """Increase each ``rank`` by the number of suffixes with the same rank and a smaller ``key``.

    Range partitioning can split groups and ties of any size. Ranks are computed per partition, then
    offset using one row per partition with the running counts for its last group and key.
    """
    partitioned = suffixes.withColumn("key", key).repartitionByRange(
        "rank", "key", "stretch", "position"
    )
    rank_window = Window.partitionBy("part", "rank").orderBy("key")
    local_ranks = partitioned.withColumn("part", F.spark_partition_id()).withColumns(
        {
            "seen": F.row_number().over(rank_window),
            "smaller": F.rank().over(rank_window) - 1,
        }
    )
    local_ranks = stage_to_storage(local_ranks, "suffix-ranks")

    last_rows = (
        local_ranks.groupBy("part")
        .agg(F.max(F.struct("rank", "key", "seen", "smaller")).alias("last"))
        .coalesce(1)
    )
    offsets = last_rows.select("part", "last.*").select(
        F.lead("part").over(Window.orderBy("part")).alias("part"),
        F.col("rank").alias("last_rank"),
        F.col("key").alias("last_key"),
        F.sum("seen").over(Window.partitionBy("rank").orderBy("part")).alias("n_group"),
        F.sum(F.col("seen") - F.col("smaller"))
        .over(Window.partitionBy("rank", "key").orderBy("part"))
        .alias("n_tied"),
    )
    global_rank = F.expr(
        "rank + smaller + IF(rank = last_rank, n_group - IF(key = last_key, n_tied, 0), 0)"
    )
    return (
        local_ranks.join(F.broadcast(offsets), "part", "left")
        .withColumn("rank", global_rank)
        .select(suffixes.columns)
    )


def build_stretches(symbols: DataFrame) -> DataFrame:
    """Return one row per stretch with a unique ``stretch`` id, ``doc``, start ``position`` and ``symbols``."""
    sorted_symbols = F.sort_array(F.collect_set(F.struct("position", "symbol")))
    docs = symbols.groupBy(F.col("doc.hash"), "doc").agg(sorted_symbols.alias("own"))
    is_boundary = (
        "i IN (0, size(own)) OR get(own, i).position != get(own, i - 1).position + 1"
    )
    stretches = (
        docs.withColumn(
            "edges", F.expr(f"filter(sequence(0, size(own)), i -> {is_boundary})")
        )
        .withColumn("ends", F.slice("edges", 2, F.size("edges")))
        .selectExpr(
            "doc",
            "explode(transform(ends, (end, i) -> slice(own, edges[i] + 1, end - edges[i]))) AS own",
        )
        .selectExpr("doc", "own[0].position AS position", "own.symbol AS symbols")
    )
    return stage_to_storage(
        stretches.withColumn("stretch", F.monotonically_increasing_id()), "stretches"
    )


def build_suffix_array(stretches: DataFrame) -> DataFrame:
    """Return one row per suffix with its sorted index as ``slot``. A unique sentinel per stretch breaks ties.

    ``remaining`` is the suffix length, ``before`` is the preceding symbol within its stretch, and
    ``ranks[t]`` is its rank by the first ``PREFIX_GROWTH_FACTOR**t`` symbols.
    """
    max_length = stretches.agg(F.max(F.size("symbols"))).first()[0] or 0
    suffixes = stretches.selectExpr(
        "* EXCEPT (symbols)",
        "size(symbols) AS stretch_length",
        "posexplode(transform(symbols, (symbol, i) -> struct(symbol, get(symbols, i - 1) AS before))) AS (skip, own)",
    ).selectExpr(
        "stretch",
        "doc",
        "position + skip AS position",
        "stretch_length",
        "stretch_length - skip AS remaining",
        "own.*",
    )
    suffixes = _refine_ranks(
        suffixes.withColumn("rank", F.lit(0).cast("long")), F.col("symbol")
    )
    suffixes = suffixes.drop("symbol").withColumn("ranks", F.array("rank"))

    def get_rank_at_offset(offset: int) -> Column:
        lead_rank = F.lead("rank", offset).over(_stretch_window())
        return F.coalesce(lead_rank, -1 - F.col("stretch")).alias(f"after_{offset}")

    finished_dfs, prefix_length = [], 1
    while prefix_length <= max_length:
        finished_dfs.append(suffixes.filter(F.col("stretch_length") < prefix_length))
        next_ranks = F.struct(
            *map(
                get_rank_at_offset,
                range(
                    prefix_length, PREFIX_GROWTH_FACTOR * prefix_length, prefix_length
                ),
            )
        )
        suffixes = _refine_ranks(
            suffixes.filter(F.col("stretch_length") >= prefix_length), next_ranks
        )
        suffixes = suffixes.withColumn("ranks", F.array_append("ranks", F.col("rank")))
        prefix_length *= PREFIX_GROWTH_FACTOR
    return stage_to_storage(
        reduce(DataFrame.union, finished_dfs, suffixes).withColumnRenamed(
            "rank", "slot"
        ),
        "suffix-array",
    )


def with_lcp(suffixes: DataFrame) -> DataFrame:
    """Return each suffix's location, ``slot`` and ``lcp`` (longest common prefix length with the previous slot).

    The per-round ranks bound each LCP to within a factor of ``PREFIX_GROWTH_FACTOR``. Symbols are compared
    only where the two suffixes have different preceding symbols, for O(n log n) comparisons in total; every
    other LCP is one less than that of the previous position (Kärkkäinen et al., CPM 2009).
    """
    prev_suffix = F.struct("stretch", "position", "remaining", "before", "ranks").alias(
        "other"
    )
    equal_ranks = F.filter(
        F.zip_with("ranks", "other.ranks", lambda left, right: left == right),
        lambda is_equal: is_equal,
    )
    pairs = (
        suffixes.join(
            suffixes.select((F.col("slot") + 1).alias("slot"), prev_suffix),
            "slot",
            "left",
        )
        .withColumn(
            "unequal_depth",
            F.pow(
                PREFIX_GROWTH_FACTOR, F.coalesce(F.array_size(equal_ranks), F.lit(0))
            ).cast("long"),
        )
        .selectExpr(
            *LOCATION_COLUMNS,
            "slot",
            "other.stretch AS other_stretch",
            "other.position AS other_position",
            f"unequal_depth div {PREFIX_GROWTH_FACTOR} AS at_least",
            "least(unequal_depth - 1, remaining, other.remaining) AS at_most",
            "NOT coalesce(before = other.before, false) AS is_left_maximal",
        )
    )
    pairs = stage_to_storage(pairs, "neighbours")

    symbols = suffixes.select(
        "stretch", F.col("position").cast("long"), F.col("ranks")[0].alias("symbol")
    )
    mismatches = (
        pairs.filter("is_left_maximal AND at_least < at_most")
        .withColumn("step", F.expr("explode(sequence(at_least, at_most - 1))"))
        .withColumns(
            {
                name: F.col(name) + F.col("step")
                for name in ("position", "other_position")
            }
        )
        .join(symbols, ["stretch", "position"])
        .join(
            symbols.toDF("other_stretch", "other_position", "other_symbol"),
            ["other_stretch", "other_position"],
        )
        .filter("symbol != other_symbol")
        .groupBy("slot")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.when(
        F.col("is_left_maximal"), F.col("position") + F.coalesce("mismatch", "at_most")
    )
    lcp = F.last(match_end, ignorenulls=True).over(_stretch_window()) - F.col(
        "position"
    )
    return pairs.join(mismatches, "slot", "left").select(
        *LOCATION_COLUMNS, "slot", lcp.alias("lcp")
    )


def _traverse_lcp_intervals(
    corpus_ranks: list[int], lcps: list[int], is_final_level: bool
) -> Iterator[tuple[int, int]]:
    """Traverse LCP intervals bottom-up, yielding each resolved row's index and its interval's depth.

    A row is resolved when its best-matching neighbour occurs earlier in the corpus: no suffix has a longer
    match, and the neighbour can represent it. ``lcps`` is updated in place to link the unresolved rows.
    """
    stack: list[int] = []
    for row in range(len(corpus_ranks) + is_final_level):
        right_lcp = lcps[row] if row < len(corpus_ranks) else 0
        while stack:
            top, left_lcp = stack[-1], lcps[stack[-1]]
            resolved_by_left = (
                left_lcp >= right_lcp
                and len(stack) > 1
                and corpus_ranks[stack[-2]] < corpus_ranks[top]
            )
            resolved_by_right = right_lcp >= left_lcp and (
                right_lcp == 0 or corpus_ranks[row] < corpus_ranks[top]
            )
            if not (resolved_by_left or resolved_by_right):
                break
            yield stack.pop(), max(left_lcp, right_lcp)
            right_lcp = min(left_lcp, right_lcp)
        if row < len(corpus_ranks):
            lcps[row] = right_lcp
            stack.append(row)


def _traverse_block(is_final_level: bool, block: pa.Table) -> pa.Table:
    block = block.drop_columns("block").sort_by("slot")
    corpus_order = pc.sort_indices(
        block.flatten(),
        [(name, "ascending") for name in ("doc.id", "doc.hash", "position")],
    )
    lcps = block["lcp"].to_pylist()
    lengths = dict(
        _traverse_lcp_intervals(
            np.argsort(corpus_order.to_numpy()).tolist(), lcps, is_final_level
        )
    )
    block = block.drop_columns(["lcp", "length"]).append_column(
        "lcp", pa.array(lcps, pa.int64())
    )
    return block.append_column(
        "length", pa.array(map(lengths.get, range(len(lcps))), pa.int64())
    )


def _traverse_level(df: DataFrame, block_width: int, is_final_level: bool) -> DataFrame:
    blocks = df.withColumn("block", F.expr(f"slot div {block_width}")).groupBy("block")
    traversed = blocks.applyInArrow(
        lambda block: _traverse_block(is_final_level, block), df.schema.toNullable()
    )
    return stage_to_storage(traversed, "intervals")


def find_repeated_runs(symbols: DataFrame, block_slots: int = BLOCK_SLOTS) -> DataFrame:
    """Return the ``doc``, ``start`` and ``end`` of each maximal run that also occurs earlier in the corpus.

    The corpus is ordered by ``doc.id`` (nulls last), ``doc.hash`` and position. Identical stretches would
    share the same LCP intervals, so only the earliest is sorted. Intervals are resolved within blocks of
    slots. When an interval crosses a block boundary, only its earliest suffix advances to the next level
    of wider blocks, so no task has to hold an entire interval.
    """
    stretches = build_stretches(symbols)
    earliest = F.min(
        F.struct(F.isnull("doc.id").alias("is_unnamed"), *LOCATION_COLUMNS)
    ).alias("earliest")
    distinct_stretches = stretches.groupBy(F.xxhash64("symbols"), "symbols").agg(
        earliest
    )
    distinct_stretches = stage_to_storage(
        distinct_stretches.select("symbols", "earliest.*"), "distinct-stretches"
    )
    duplicates = stretches.join(distinct_stretches, "stretch", "left_anti").select(
        *LOCATION_COLUMNS, F.size("symbols").alias("length")
    )

    suffixes = build_suffix_array(distinct_stretches)
    n_slots = suffixes.count()
    pending = with_lcp(suffixes).withColumn("length", F.lit(None).cast("long"))
    block_width = 1
    while block_width < n_slots:
        block_width *= block_slots
        pending = _traverse_level(pending, block_width, block_width >= n_slots)
        duplicates = duplicates.union(
            pending.filter("length > 0").select(*LOCATION_COLUMNS, "length")
        )
        pending = pending.filter("length IS NULL")
    runs = duplicates.withColumn(
        "end", F.col("position") + F.col("length").cast("long")
    )
    maximal_runs = runs.withColumn(
        "reached", F.lag("end", 1, 0).over(_stretch_window())
    ).filter("end > reached")
    return maximal_runs.selectExpr("doc", "bigint(position) AS start", "end")
