"""Word and text span utilities. A span is a zero-based, half-open interval ``(start, end)``."""

import re
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[int, int]

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
# Matches a run of anything except ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the CRC32 of each word, widened to uint64 for further hashing."""
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def as_spans(records: Iterable[dict]) -> list[Span]:
    """Convert a ``SPANS_SCHEMA`` value to a list of tuples."""
    return [(record["start"], record["end"]) for record in records]


def between(items: Sequence, spans: Sequence[Span]) -> list[Sequence]:
    """Return the slices of ``items`` before, between and after disjoint, sorted spans."""
    boundaries = [0, *(boundary for span in spans for boundary in span), len(items)]
    return [items[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_word_spans(
    text: bytes, spans: Sequence[Span], word_pattern: str = WORD_PATTERN
) -> bytes:
    """Remove the words in ``spans`` and their trailing separators, leaving the rest of ``text`` unchanged."""
    word_offsets = [
        *(match.start() for match in re.finditer(word_pattern.encode(), text)),
        len(text),
    ]
    return b"".join(
        between(
            text, [(word_offsets[start], word_offsets[end]) for start, end in spans]
        )
    )
