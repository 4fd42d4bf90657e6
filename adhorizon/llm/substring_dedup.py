"""Word-level substring deduplication using matching statistics from suffix automata.

The corpus is matched against itself. Each reference shard holds the distinct passages of one anchor and
their occurrence counts (see ``passages``), and its automaton tracks the frequency of each word sequence.
Each document passage is matched only against the one shard that can contain its windows, so the cost
scales with corpus size rather than corpus size times shard count.

To mitigate skew, the automata of the hottest shards are broadcast, up to a size limit, and their passages
are matched map-side: a text shared by a third of all documents is never shuffled to a single task. The
remaining cold shards have their automata built in the task that receives their distinct passages.
"""

from collections.abc import Iterable
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from adhorizon.llm.automaton import SuffixAutomaton
from adhorizon.llm.frames import (
    HOT_KEYS,
    CachedBroadcast,
    batched_udf,
    stage_to_storage,
    text_bytes,
)
from adhorizon.llm.passages import (
    HOT_ANCHOR_BITS,
    WORDS,
    deduplicate_passages,
    find_spans_by_bucket,
    find_candidate_passages,
    with_spans,
)
from adhorizon.llm.spans import (
    SPANS_SCHEMA,
    Span,
    as_spans,
    total_span_length,
    merge_spans,
    remove_word_spans,
)


def _build_automaton(shard: Iterable[tuple]) -> SuffixAutomaton:
    """Build a suffix automaton from rows whose last two fields are passage text and occurrence count."""
    return SuffixAutomaton((text.split(), count) for *_, text, count in shard)


def _find_repeated_spans(
    automaton: SuffixAutomaton, text: bytes, min_words: int
) -> list[Span]:
    # The shard includes this passage, so a sequence must occur at least twice to be a duplicate.
    return merge_spans(
        (end - length, end)
        for end, length, _ in automaton.matches(text.split(), min_words, 2)
    )


def _select_hot_anchors(shards: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Select the anchors with the most passages, up to a combined shard size of ``broadcast_bytes``."""
    anchor_stats = shards.groupBy("anchor").agg(
        F.sum("copies").alias("traffic"), F.sum(F.length("text")).alias("size")
    )
    sort_order = [F.desc("traffic"), "anchor"]
    top_anchors = (
        anchor_stats.where(F.col("size") <= broadcast_bytes)
        .orderBy(sort_order)
        .limit(HOT_KEYS)
    )
    running_totals = top_anchors.withColumn(
        "total", F.sum("size").over(Window.orderBy(sort_order))
    )
    return running_totals.where(F.col("total") <= broadcast_bytes).select("anchor")


def _match_with_broadcast(
    passages: DataFrame, shards: DataFrame, min_words: int
) -> DataFrame:
    """Match passages against broadcast automata of ``shards``. The caller must bound the size of ``shards``."""
    rows = sorted(shards.select("anchor", "text", "copies").collect())
    automata = {
        anchor: _build_automaton(shard)
        for anchor, shard in groupby(rows, itemgetter(0))
    }
    broadcast_automata = CachedBroadcast(passages.sparkSession, automata)
    match_udf = batched_udf(
        lambda anchor, text: _find_repeated_spans(
            broadcast_automata.value[anchor], text, min_words
        ),
        SPANS_SCHEMA,
    )
    return passages.select("doc", "start", match_udf("anchor", "text").alias("spans"))


def _match_by_shard(
    min_words: int, spans_type: pa.DataType, passages: list[tuple]
) -> pa.Array:
    """Build each shard's automaton in turn and match the shard's distinct passages against it."""
    spans = []
    for _, rows in groupby(passages, itemgetter(0)):
        automaton = _build_automaton(shard := list(rows))
        spans += [
            _find_repeated_spans(automaton, text, min_words) for *_, text, _ in shard
        ]
    return pa.array(spans, spans_type)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    broadcast_bytes: int = 1 << 20,
    crowd_bits: int = HOT_ANCHOR_BITS,
) -> DataFrame:
    """Remove from ``text`` every sequence of at least ``min_words`` words that also occurs elsewhere.

    Adds ``spans`` (the maximal removed spans, as word positions in the input) and ``n_removed``. All
    occurrences are removed, including the first, so no tie-breaking is needed. Occurrences may overlap or
    be in the same document, and duplicate rows count as separate occurrences. Words are compared exactly,
    ignoring the whitespace between them. Null and empty texts are unchanged, other columns are preserved,
    and empty input produces empty output.

    ``broadcast_bytes`` limits the source text of the broadcast automata, which use about fifty times as
    much memory. Neither it nor ``crowd_bits`` affects the result.
    """
    passages = find_candidate_passages(docs, WORDS, min_words, crowd_bits)
    shards = stage_to_storage(deduplicate_passages(passages), "shards")
    hot_anchors = F.broadcast(
        stage_to_storage(_select_hot_anchors(shards, broadcast_bytes), "busy-anchors")
    )
    hot_spans = _match_with_broadcast(
        *(df.join(hot_anchors, "anchor", "left_semi") for df in (passages, shards)),
        min_words,
    )
    match_shards = partial(
        _match_by_shard, min_words, to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))
    )
    cold_spans = find_spans_by_bucket(
        *(df.join(hot_anchors, "anchor", "left_anti") for df in (passages, shards)),
        match_shards,
    )
    docs_with_spans = with_spans(docs, hot_spans.union(cold_spans))
    remove_spans_udf = batched_udf(
        lambda text, spans: text and remove_word_spans(text, as_spans(spans)), "binary"
    )
    deduplicated_text = remove_spans_udf(
        F.when(F.size("spans") > 0, text_bytes()), "spans"
    ).cast("string")
    return docs_with_spans.withColumns(
        {
            "text": F.coalesce(deduplicated_text, "text"),
            "n_removed": total_span_length("spans"),
        }
    )
