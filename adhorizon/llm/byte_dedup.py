"""Byte-level exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Finding duplicate windows only requires sorting suffixes up to the window length. The sort runs most
significant digit first. The leading digit is the window's anchor, which Spark partitions by (see
``passages``); the remaining digits are its bytes, sorted eight at a time within each task. Singleton
groups are dropped after each pass. The groups still tied at full depth are exactly the duplicate
windows, since the sort compares bytes rather than hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adhorizon.llm.frames import batched_udf, text_bytes
from adhorizon.llm.passages import (
    BYTES,
    HOT_ANCHOR_BITS,
    deduplicate_passages,
    find_spans_by_bucket,
    find_candidate_passages,
    with_spans,
)
from adhorizon.llm.spans import as_spans, between, total_span_length

DIGIT_BYTES = 8


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted ``suffixes`` of ``data`` that share their first ``depth`` bytes with another in their group.

    ``groups`` holds ascending group ids from earlier passes. Each suffix must be at least ``depth`` bytes long.
    """
    digit_view = np.ndarray(len(data), ">u8", data + bytes(DIGIT_BYTES), strides=1)
    for offset in range(0, depth, DIGIT_BYTES):
        if not len(suffixes):
            break
        digits = digit_view[suffixes + offset] >> np.uint64(
            8 * max(0, offset + DIGIT_BYTES - depth)
        )
        same_group = groups[1:] == groups[:-1]
        is_unsorted = np.zeros(groups[-1] + 1, bool)
        is_unsorted[groups[1:][same_group & (digits[1:] < digits[:-1])]] = True
        unsorted_idx = np.flatnonzero(is_unsorted[groups])
        order = unsorted_idx[np.lexsort((digits[unsorted_idx], groups[unsorted_idx]))]
        suffixes[unsorted_idx], digits[unsorted_idx] = suffixes[order], digits[order]
        is_boundary = np.concatenate(
            [[True], ~same_group | (digits[1:] != digits[:-1]), [True]]
        )
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        suffixes = suffixes[is_tied]
        groups = np.cumsum(is_boundary[:-1][is_tied])
    return suffixes


def _find_repeated_spans(window: int, passages: list[tuple]) -> pa.Array:
    """Find the repeated spans in each passage. ``passages`` must be deduplicated and sorted by anchor."""
    anchors, _, texts, frequencies = zip(*passages)
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    passage_starts = np.cumsum(lengths) - lengths
    passage_idx = np.repeat(np.arange(len(texts)), lengths - window + 1)
    suffixes = np.arange(len(passage_idx)) + passage_idx * (window - 1)

    # If a passage occurs more than once, every window in it is a duplicate.
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = (np.array(frequencies) > 1)[passage_idx]
    buckets = np.unique(anchors, return_inverse=True)[1]
    is_repeated[
        find_tied_suffixes(data, suffixes.copy(), buckets[passage_idx], window)
    ] = True

    is_match = is_repeated[suffixes]
    continues_span = (
        is_match[1:] & is_match[:-1] & (passage_idx[1:] == passage_idx[:-1])
    )
    is_start = is_match & ~np.append(False, continues_span)
    is_end = is_match & ~np.append(continues_span, False)
    offsets = suffixes - passage_starts[passage_idx]
    spans = pa.StructArray.from_arrays(
        [offsets[is_start], offsets[is_end] + window], ["start", "end"]
    )
    list_offsets = np.searchsorted(passage_idx[is_start], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(list_offsets, spans)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, crowd_bits: int = HOT_ANCHOR_BITS
) -> DataFrame:
    """Remove from ``text`` every sequence of at least ``min_bytes`` UTF-8 bytes that repeats in the corpus.

    Adds ``n_bytes`` (input length), ``spans`` (maximal removed ranges), ``n_removed`` and ``kept_bytes``.
    A span can split a character: ``kept_bytes`` is exact, while ``text`` gets the replacement character.
    All occurrences are removed, including the first, so no tie-breaking is needed. They may overlap or be in
    the same document, and duplicate rows count as repeats. Null text has zero bytes and stays null, other
    columns pass through, and empty input gives an empty result. ``crowd_bits`` does not affect the result.
    """
    passages = find_candidate_passages(docs, BYTES, min_bytes, crowd_bits)
    spans_df = with_spans(
        docs,
        find_spans_by_bucket(
            passages,
            deduplicate_passages(passages),
            partial(_find_repeated_spans, min_bytes),
        ),
    )

    remove_spans = batched_udf(
        lambda text, spans: text and b"".join(between(text, as_spans(spans))), "binary"
    )
    kept_bytes = F.coalesce(
        remove_spans(F.when(F.size("spans") > 0, text_bytes()), "spans"), text_bytes()
    )
    counts = {
        "n_bytes": F.length(text_bytes()).cast("long"),
        "n_removed": total_span_length("spans"),
    }
    text = F.when(
        F.size("spans") > 0, F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    ).otherwise(F.col("text"))
    return spans_df.withColumns(counts | {"kept_bytes": kept_bytes}).withColumn(
        "text", text
    )
