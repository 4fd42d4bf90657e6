"""Partition a corpus's windows into small buckets that co-locate duplicates, without shuffling every window.

A window is a fixed number of consecutive units (words or bytes). Its anchor is the minimum hash of the
shorter n-grams it contains (Schleimer et al., "Winnowing", SIGMOD 2003). The anchor depends only on the
window's content, so all copies of a window share it. Adjacent windows usually have the same anchor and
are shuffled together as one passage; each window belongs to exactly one passage. An anchor that occurs
only once has no duplicate windows, so the text of most passages is never shuffled.

Boilerplate that appears in many different contexts would produce an unbounded bucket. The passages of
such a hot anchor are re-bucketed by longer n-grams, and finally by the hash of the whole window. Hashes
are only used for partitioning: the operator that reads the buckets checks windows for equality.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adhorizon.llm.frames import (
    SLICE_ROWS,
    join_doc_column,
    batched_udf,
    identity,
    join_counts_with_skew,
    iter_rows,
    stage_to_storage,
    text_bytes,
)
from adhorizon.llm.spans import SPANS_SCHEMA, as_spans, merge_spans, word_hashes

# N-gram length (`run`) for each bucketing pass, as a fraction of the window size.
RUN_FRACTIONS = (0.2, 0.75, 1.0)
# An anchor is hot once it has roughly 2**HOT_ANCHOR_BITS distinct passages.
HOT_ANCHOR_BITS = 10
# Whole buckets are batched until they reach this size, which keeps the working set in the CPU cache.
CHUNK_BYTES = 1 << 17
# Multiplicative hashing: the odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PASSAGE_METADATA_FIELDS = {
    "offset": "bigint",
    "n_windows": "bigint",
    "anchor": "bigint",
    "uses": "bigint",
    "sketch": "bigint",
}


@dataclass(frozen=True)
class TextUnits:
    """Functions to split a text into units, join them back together, and encode each unit as an integer."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]


WORDS = TextUnits(bytes.split, b" ".join, word_hashes)
BYTES = TextUnits(
    bytes, bytes, lambda text: np.frombuffer(text, np.uint8) + np.uint64(1)
)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def compute_passage_metadata(codes: np.ndarray, window: int, run: int) -> np.ndarray:
    """Return the passage metadata of one text as an array with one row per field of ``PASSAGE_METADATA_FIELDS``.

    ``uses`` is 2 if the anchor occurs more than once in the text, since the passage may then contain its
    own duplicates, and 1 otherwise. ``sketch`` is the lowest set bit of the passage's hash. The bitwise OR
    of an anchor's sketches estimates its distinct passage count (Flajolet and Martin, JCSS 1985).
    """
    if len(codes) < window:
        return np.zeros((len(PASSAGE_METADATA_FIELDS), 0), np.int64)
    ngram_hashes = (
        _rolling_reduce(
            codes,
            run,
            lambda left, right: (left ^ (left >> np.uint64(29))) * HASH_MULTIPLIER
            + right,
        )
        * HASH_MULTIPLIER
    )
    ngrams_per_window = window - run + 1
    min_hashes = _rolling_reduce(ngram_hashes, ngrams_per_window, np.minimum)
    boundaries = np.concatenate(
        [[0], np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1, [len(min_hashes)]]
    )
    # Only periodic text keeps an anchor for more windows than one occurrence covers. Split it into equal passages.
    if len(
        periodic_indices := np.flatnonzero(
            boundaries[1:] - boundaries[:-1] > ngrams_per_window
        )
    ):
        boundaries = np.union1d(
            boundaries,
            np.concatenate(
                [
                    np.arange(boundaries[i], boundaries[i + 1], ngrams_per_window)
                    for i in periodic_indices
                ]
            ),
        )
    starts, ends = boundaries[:-1], boundaries[1:]
    anchors = min_hashes[starts]
    sorted_hashes = np.sort(ngram_hashes[ngram_hashes <= anchors.max()])
    anchor_counts = np.minimum(
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors),
        2,
    )
    prefix_sums = np.cumsum(ngram_hashes)
    passage_hashes = (
        (
            prefix_sums[ends + ngrams_per_window - 2]
            - prefix_sums[starts]
            + ngram_hashes[starts]
        )
        >> np.uint64(32)
    ).view(np.int64)
    return np.stack(
        [
            starts,
            ends - starts,
            anchors.view(np.int64),
            anchor_counts,
            passage_hashes & -passage_hashes,
        ]
    )


def _compute_metadata_batches(
    units: TextUnits, window: int, run: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), SLICE_ROWS):
            rows = batch.slice(offset, SLICE_ROWS)
            metadata_per_text = [
                compute_passage_metadata(units.codes(units.split(text)), window, run)
                for text in rows["text"].to_pylist()
            ]
            parent_rows = rows.drop_columns("text").take(
                np.repeat(
                    np.arange(len(rows)),
                    [metadata.shape[1] for metadata in metadata_per_text],
                )
            )
            yield pa.record_batch(
                [*parent_rows.columns, *np.hstack(metadata_per_text)],
                [*parent_rows.column_names, *PASSAGE_METADATA_FIELDS],
            )


def _extract_passages(
    units: TextUnits, window: int, text: bytes, start: int, wanted: list[dict]
) -> list[tuple]:
    parts = units.split(text)
    return [
        (
            start + offset,
            units.join(parts[offset : offset + n_windows + window - 1]),
            anchor,
            is_hot,
        )
        for offset, n_windows, anchor, is_hot in sorted(
            tuple(passage.values()) for passage in wanted
        )
    ]


def _collect_per_document(
    df: DataFrame, value: Column, output_name: str, *extra_keys: str
) -> DataFrame:
    """Collect the distinct values per document. The hash is the first grouping key because Spark sorts numbers faster than structs."""
    return (
        df.groupBy(F.col("doc.hash"), "doc", *extra_keys)
        .agg(F.collect_set(value).alias(output_name))
        .drop("hash")
    )


def _split_into_candidate_passages(
    texts: DataFrame, units: TextUnits, window: int, run: int, hot_anchor_bits: int
) -> DataFrame:
    """Split rows of ``doc``, ``start`` and ``text`` into passages, keeping those whose anchor occurs more than once."""
    metadata_fields = StructType.fromDDL(
        ", ".join(map(" ".join, PASSAGE_METADATA_FIELDS.items()))
    )
    schema = StructType([*texts.drop("text").schema, *metadata_fields])
    metadata = stage_to_storage(
        texts.mapInArrow(
            partial(_compute_metadata_batches, units, window, run), schema
        ),
        "outlines",
    )
    sketch_mask = (1 << hot_anchor_bits) - 1
    is_hot = (F.bit_or("sketch").bitwiseAND(sketch_mask) == sketch_mask) & F.lit(
        run < window
    )
    anchor_stats = metadata.groupBy("anchor").agg(
        F.sum("uses").alias("size"), is_hot.alias("is_crowded")
    )
    candidates = join_counts_with_skew(
        metadata,
        stage_to_storage(anchor_stats.filter("size > 1"), "anchors"),
        ["anchor"],
        "size",
    )
    candidates_per_doc = _collect_per_document(
        candidates,
        F.struct("offset", "n_windows", "anchor", "is_crowded"),
        "wanted",
        "start",
    )
    extract_udf = batched_udf(
        partial(_extract_passages, units, window),
        "array<struct<start: bigint, text: binary, anchor: bigint, is_crowded: boolean>>",
    )
    passages = texts.join(candidates_per_doc, ["doc", "start"]).select(
        "doc", F.inline(extract_udf("text", "start", "wanted"))
    )
    return stage_to_storage(
        passages.withColumn("digest", F.xxhash64("text")), "passages"
    )


def find_candidate_passages(
    docs: DataFrame,
    units: TextUnits,
    window: int,
    hot_anchor_bits: int = HOT_ANCHOR_BITS,
) -> DataFrame:
    """Find the passages that may contain a duplicate window.

    Returns the document key ``doc``, ``start`` (in units), ``text``, ``anchor`` and ``digest``. Each
    occurrence of a duplicate window is in exactly one passage, and all occurrences share an anchor.
    ``digest`` identifies a text among the few with its anchor, so results can be joined back without the text.
    """
    if window < 1:
        raise ValueError("A window needs one unit or more.")
    texts = docs.select(
        identity().alias("doc"),
        F.lit(0).cast("long").alias("start"),
        text_bytes().alias("text"),
    )
    candidate_dfs = []
    for run in sorted({max(1, round(fraction * window)) for fraction in RUN_FRACTIONS}):
        passages = _split_into_candidate_passages(
            texts, units, window, run, hot_anchor_bits
        )
        candidate_dfs.append(passages.filter("NOT is_crowded").drop("is_crowded"))
        texts = passages.filter("is_crowded").select("doc", "start", "text")
        if not texts.count():
            break
    return reduce(DataFrame.union, candidate_dfs)


def deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate on ``anchor``, ``digest`` and ``text``, counting ``copies``. Rows are combined map-side before the shuffle."""
    return passages.groupBy("anchor", "digest", "text").agg(
        F.count("*").alias("copies")
    )


def find_spans_by_bucket(
    passages: DataFrame,
    distinct_passages: DataFrame,
    find_spans: Callable[[list[tuple]], pa.Array],
) -> DataFrame:
    """Return ``doc``, ``start`` and ``spans`` for passages with duplicate spans, processing each distinct passage once.

    ``find_spans`` receives the rows of ``distinct_passages`` for a few complete buckets, sorted by anchor,
    and returns the spans of each row.
    """

    def process_chunk(chunk: list[tuple]) -> pa.RecordBatch:
        anchors, digests, _, copies = zip(*chunk)
        return pa.record_batch(
            {
                "anchor": anchors,
                "digest": digests,
                "copies": copies,
                "spans": find_spans(chunk),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_bytes = [], 0
        for passage in iter_rows(batches):
            if n_bytes >= CHUNK_BYTES and passage[0] != chunk[-1][0]:
                yield process_chunk(chunk)
                chunk, n_bytes = [], 0
            chunk.append(passage)
            n_bytes += len(passage[2])
        if chunk:
            yield process_chunk(chunk)

    buckets = distinct_passages.repartition("anchor").sortWithinPartitions("anchor")
    passage_spans = buckets.mapInArrow(
        process_partition,
        f"anchor bigint, digest bigint, copies bigint, spans {SPANS_SCHEMA}",
    )
    repeated_passages = stage_to_storage(
        passage_spans.filter(F.size("spans") > 0), "repeated-passages"
    )
    return join_counts_with_skew(
        passages, repeated_passages, ["digest", "anchor"], "copies"
    ).select("doc", "start", "spans")


def with_spans(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``spans`` to each document by converting its passages' spans to document offsets and merging them."""
    doc_span = F.struct(
        F.expr("start + span.start AS start"), F.expr("start + span.end AS end")
    )
    exploded_spans = passages.select("doc", "start", F.explode("spans").alias("span"))
    merge_udf = batched_udf(lambda spans: merge_spans(as_spans(spans)), SPANS_SCHEMA)
    merged_spans = stage_to_storage(
        _collect_per_document(exploded_spans, doc_span, "spans").withColumn(
            "spans", merge_udf("spans")
        ),
        "spans",
    )
    return join_doc_column(docs, merged_spans, "spans").withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    )
