"""Remove benchmark text from training documents using a generalised suffix automaton.

Normalised benchmark items are indexed in a broadcast automaton. Documents are scanned word by word,
without a shuffle, tracking the longest n-gram shared with any item. A match counts as contamination
once it is long enough or covers enough of an item. A benchmark too large for one automaton is split
into shards of bounded size, and the corpus is scanned against each shard in turn.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adhorizon.llm.automaton import SuffixAutomaton
from adhorizon.llm.frames import (
    CachedBroadcast,
    batched_udf,
    unused_column_name,
    stage_to_storage,
    text_bytes,
)
from adhorizon.llm.spans import (
    SPANS_SCHEMA,
    Span,
    as_spans,
    total_span_length,
    merge_spans,
    remove_word_spans,
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NORMALISATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
SCAN_RESULT_SCHEMA = f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>, kept: binary, still_hit: boolean>"

BenchmarkItem = tuple[str | None, list[bytes]]


def normalise_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split the text into words on ASCII punctuation and whitespace."""
    return text.translate(NORMALISATION_TABLE).split()


class BenchmarkMatcher:
    """Suffix automaton over benchmark items, with an inverted index from n-grams to item ids."""

    def __init__(self, items: list[BenchmarkItem], min_words: int, min_coverage: float):
        self.automaton = SuffixAutomaton((words, 1) for _, words in items)
        item_ids_by_ngram = defaultdict(set)
        for item_id, words in items:
            size = min(min_words, math.ceil(min_coverage * len(words)))
            for _, _, state in self.automaton.matches(words, size):
                item_ids_by_ngram[self.automaton.shortened(state, size), size].add(
                    item_id
                )
        self.owners = dict(item_ids_by_ngram)
        self.sizes = sorted(
            {min_words, *(size for _, size in item_ids_by_ngram)}, reverse=True
        )

    def find(self, words: list[bytes]) -> tuple[list[Span], set[str | None]]:
        """Return the spans of all indexed n-grams in ``words`` and the ids of the items containing them."""
        spans, matched_ngrams = [], set()
        for end, length, state in self.automaton.matches(words, self.sizes[-1]):
            for size in self.sizes:
                if size <= length:
                    state = self.automaton.shortened(state, size)
                    if (state, size) in self.owners:
                        spans.append((end - size, end))
                        matched_ngrams.add((state, size))
        return spans, set().union(*map(self.owners.get, matched_ngrams))


def _shard_benchmark(
    benchmark: DataFrame, shard_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield one or more shards of at most ``shard_words`` words. An oversized item gets its own shard."""
    shard, word_count = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), text_bytes()
    ).toLocalIterator():
        if words := normalise_words(bytes(text)):
            if shard and word_count + len(words) > shard_words:
                yield shard
                shard, word_count = [], 0
            shard.append((item_id, words))
            word_count += len(words)
    yield shard


def _is_contaminated(matcher: CachedBroadcast, text: bytes | None) -> bool:
    return bool(text and matcher.value.find(normalise_words(text))[0])


def _scan_document(
    matcher: CachedBroadcast,
    recheck: bool,
    text: bytes,
    spans: list[dict],
    item_ids: list[str],
) -> tuple:
    words = normalise_words(text)
    new_spans, ids = matcher.value.find(words)
    merged = merge_spans(as_spans(spans) + new_spans)
    cleaned = remove_word_spans(text, merged, WORD_PATTERN) if merged else None
    return (
        len(words),
        merged,
        sorted(ids.union(item_ids) - {None}),
        cleaned,
        recheck and _is_contaminated(matcher, cleaned),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    shard_words: int = 250_000,
    recheck: bool = False,
) -> DataFrame:
    """Remove from ``text`` the word n-grams it shares with any item in ``benchmark`` (``item_id``, ``text``).

    A match is removed if it has at least ``min_words`` words or covers at least ``min_coverage`` of its item.
    Adds ``n_words`` (input word count), ``spans`` (maximal removed ranges, as word offsets), ``n_hit`` (their
    total length) and ``item_ids`` (sorted, distinct strings). Each row is evaluated on its text alone. Null
    text has zero words and stays null, and other columns pass through.

    Matching runs on the input text, so removing a span can create a new match from the words around it. With
    ``recheck``, modified texts are scanned again and the ``still_hit`` column flags any remaining contamination.

    Items with no words and empty benchmarks match nothing. Duplicate items count once, and items with a null
    id are removed from texts but omitted from ``item_ids``. An automaton uses about 600 bytes per word, so
    ``shard_words`` controls its memory usage.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A run needs one word or more, and a coverage above 0 and at most 1."
        )
    tmp_col = unused_column_name(docs)
    docs = docs.withColumn(
        tmp_col,
        F.expr(f"CAST((0, array(), array(), NULL, false) AS {SCAN_RESULT_SCHEMA})"),
    )
    scan = F.col(tmp_col)
    matchers = []
    for shard in _shard_benchmark(benchmark, shard_words):
        if matchers:
            docs = stage_to_storage(docs, "partly-scanned")
        matchers.append(
            CachedBroadcast(
                docs.sparkSession, BenchmarkMatcher(shard, min_words, min_coverage)
            )
        )
        scan_udf = batched_udf(
            partial(_scan_document, matchers[-1], recheck), SCAN_RESULT_SCHEMA
        )
        docs = docs.withColumn(
            tmp_col, scan_udf(text_bytes(), scan["spans"], scan["item_ids"])
        )
    output_cols = {field: scan[field] for field in ("n_words", "spans", "item_ids")} | {
        "n_hit": total_span_length(scan["spans"])
    }
    if recheck:
        # Only the last shard has been checked against the final text, so recheck the earlier ones.
        for matcher in matchers[:-1]:
            has_match = scan["still_hit"] | batched_udf(
                partial(_is_contaminated, matcher), "boolean"
            )(scan["kept"])
            docs = stage_to_storage(docs, "partly-rechecked").withColumn(
                tmp_col, scan.withField("still_hit", has_match)
            )
        output_cols["still_hit"] = scan["still_hit"]
    return docs.withColumns(
        output_cols | {"text": F.coalesce(scan["kept"].cast("string"), "text")}
    ).drop(tmp_col)
