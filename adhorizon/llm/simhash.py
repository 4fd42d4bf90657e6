"""Near-duplicate detection with SimHash, using deletion-variant signatures for candidate generation.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one
segment differs in at most one bit (Zhang et al., "HmSearch", SSDBM 2013). Replacing that bit with a
wildcard makes the segments equal, so an equi-join on all single-wildcard variants finds them.

Fingerprints are deduplicated first and variants are generated from distinct segment values, so each
variant has at most two rows regardless of the corpus. Candidate fingerprints are verified in blocks
of bounded size, each of which emits only a spanning forest of the edges it finds.

Tables that grow with the corpus use sort-merge joins. Otherwise Spark would estimate their size from
the compressed files, even after each row is exploded into dozens of variants, and broadcast them.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adhorizon.llm.frames import (
    batched_udf,
    identity,
    join_counts_with_skew,
    unused_column_name,
    stage_to_storage,
    text_bytes,
)
from adhorizon.operators.components import connected_components, compute_spanning_edges
from adhorizon.operators.skew import with_group_aggregates

BITS = 64
HASH_SEED = 42
# Target number of fingerprints per block; each verification call compares two blocks.
BLOCK_SIZE = 512


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed fingerprint by a strict bitwise majority vote over the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is one shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _explode_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and segment, with the segment's ``mask`` and unshifted bits as ``value``."""
    segment_bits = np.array_split(
        np.uint64(1) << np.arange(BITS, dtype=np.uint64), max_distance // 2 + 1
    )
    masks = [
        F.lit(int(bits.sum().view(np.int64))).cast("long") for bits in segment_bits
    ]
    return fingerprints.select(
        "fingerprint", F.explode(F.array(*masks)).alias("mask")
    ).withColumn("value", F.expr("fingerprint & mask"))


def _find_candidate_block_pairs(segment_values: DataFrame) -> DataFrame:
    """Return the pairs of blocks whose segment values are equal or share a single-wildcard variant."""
    wildcards = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(BITS))
    )
    variants = (
        segment_values.withColumn("wildcard", F.explode(wildcards))
        .filter("wildcard & mask != 0")
        .selectExpr(
            "mask",
            "wildcard",
            "value & ~wildcard AS variant",
            "value & wildcard != 0 AS is_set",
            "n_blocks",
        )
    )
    set_bit_variants = variants.filter("is_set").withColumnRenamed(
        "n_blocks", "n_other_blocks"
    )
    neighbours = variants.filter("NOT is_set").join(
        set_bit_variants.hint("merge"), ["variant", "wildcard", "mask"]
    )
    pairs = neighbours.selectExpr(
        "mask",
        "variant AS value",
        "variant | wildcard AS other_value",
        "n_blocks",
        "n_other_blocks",
    ).union(
        segment_values.filter("size > 1").selectExpr(
            "mask", "value", "value", "n_blocks", "n_blocks"
        )
    )
    return (
        pairs.withColumn("block", F.expr("explode(sequence(0, n_blocks - 1))"))
        .withColumn("other_block", F.expr("explode(sequence(0, n_other_blocks - 1))"))
        .filter("value != other_value OR block <= other_block")
    )


def _verify_candidate_pairs(
    max_distance: int, members: list[int], others: list[int]
) -> list[tuple[int, int]]:
    left = np.array(members, np.int64)
    right = np.array(others, np.int64)
    left_idx, right_idx = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    nodes, parents = compute_spanning_edges(
        np.stack([left[left_idx], right[right_idx]])
    )
    return list(zip(nodes.tolist(), parents.tolist()))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build ``(node, parent)`` edges between distinct fingerprints.

    The edges produce the same connected components as linking all pairs within ``max_distance``.
    """
    segments = _explode_segments(fingerprints, max_distance)
    segment_counts = segments.groupBy("mask", "value").agg(F.count("*").alias("size"))
    segment_values = stage_to_storage(
        segment_counts.withColumn("n_blocks", F.ceil(F.col("size") / block_size)),
        "segment-values",
    )
    blocks = stage_to_storage(
        join_counts_with_skew(
            segments, segment_values, ["value", "mask"], "size", merge=True
        )
        .groupBy(
            "mask",
            "value",
            F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks")).alias("block"),
        )
        .agg(F.collect_list("fingerprint").alias("members")),
        "fingerprint-blocks",
    ).hint("merge")
    candidates = (
        _find_candidate_block_pairs(segment_values)
        .join(blocks, ["value", "mask", "block"])
        .join(
            blocks.toDF("mask", "other_value", "other_block", "others"),
            ["other_value", "mask", "other_block"],
        )
    )

    def has_near_duplicate(member: Column) -> Column:
        return F.exists(
            "others",
            lambda other: F.bit_count(member.bitwiseXOR(other)).between(
                1, max_distance
            ),
        )

    verify_udf = batched_udf(
        partial(_verify_candidate_pairs, max_distance),
        "array<struct<node: bigint, parent: bigint>>",
    )
    return candidates.filter(F.exists("members", has_near_duplicate)).select(
        F.inline(verify_udf("members", "others"))
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a mapping from each fingerprint to its group's ``first`` document key."""
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"Shingles need a word or more, and the distance must be from 0 to {BITS - 1}."
        )
    fingerprint = batched_udf(partial(simhash, shingle_words=shingle_words), "bigint")(
        text_bytes()
    )
    fingerprints = stage_to_storage(
        docs.select(identity().alias("doc"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    sort_key = F.struct(F.isnull("doc.id").alias("is_unnamed"), "doc")
    distinct_fingerprints = stage_to_storage(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("size"), F.min(sort_key).alias("place")
        ),
        "distinct-prints",
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = distinct_fingerprints.join(roots.hint("merge"), "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_group_aggregates(
        with_roots.hint("merge"), ["root"], "fingerprint", earliest=(F.min, "place")
    )
    return fingerprints, stage_to_storage(
        groups.select("fingerprint", "size", F.col("earliest.doc").alias("first")),
        "groups",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, which always holds
    for duplicate rows and for texts with no words. ``component_id`` is the smallest id in the connected
    component, and is null only if all its ids are null. Null text has no words; other columns are ignored.
    """
    fingerprints, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    members = join_counts_with_skew(
        fingerprints, groups, ["fingerprint"], "size", merge=True
    )
    return members.selectExpr(
        "doc.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by smallest text hash.

    Null ids sort last. Duplicate rows are reduced to one row, as are all null and empty texts. All
    columns are preserved, and empty input produces empty output.
    """
    _, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    key_col = unused_column_name(docs)
    canonical_keys = groups.select(F.col("first").alias(key_col)).distinct()
    # Joining and deduplicating on the same key shuffles the texts only once.
    return (
        docs.withColumn(key_col, identity())
        .join(canonical_keys.hint("merge"), key_col)
        .dropDuplicates([key_col])
        .drop(key_col)
    )
