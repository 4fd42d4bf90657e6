"""Quality rules using only built-in Spark functions: per-document text metrics and per-host boilerplate removal.

Menus, footers and notices repeat across a site. Normalised lines are hashed and their document frequency
is computed per host. Lines above the thresholds are removed, and documents with too little text left are
rejected. Finding those lines shuffles only hashes; texts are shuffled once, and only if the cleaned text is used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adhorizon.functions.binding import let
from adhorizon.llm.frames import (
    join_doc_column,
    identity,
    join_counts_with_skew,
    stage_to_storage,
    with_struct_fields,
)
from adhorizon.llm.spans import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
# Low bits of an n-gram's sort key that store its position. No Spark string can have 2**30 words.
POSITION_BITS = 30


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for removing a host's frequent lines and flagging documents as depleted.

    A line is removed if it appears in more than ``max_documents`` of the host's documents, or in at least
    ``min_documents`` that make up more than the fraction ``max_host_share`` of them. A document that loses
    lines is depleted if it retains less than the fraction ``min_share_left`` of its characters, or fewer
    than ``min_chars_left`` characters.
    """

    max_documents: int = 100
    max_host_share: float = 0.01
    min_documents: int = 4
    min_share_left: float = 0.5
    min_chars_left: int = 100


def _repeated_word_count(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Each n-gram's hash and position are packed into one integer, and sorting these finds the few candidate
    duplicates. Only the candidates are then sorted and compared by their words.
    """
    position_mask = (1 << POSITION_BITS) - 1

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_duplicates(items: Column, key) -> Column:
        def find_adjacent_matches(sorted_items: Column) -> Column:
            return F.filter(
                sorted_items,
                lambda item, i: key(item).isin(
                    key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
                ),
            )

        return let(F.sort_array(items), find_adjacent_matches)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    sort_keys = F.transform(
        start_words,
        lambda _, start: F.shiftleft(F.xxhash64(*get_ngram(start)), POSITION_BITS)
        + start,
    )
    candidate_keys = find_duplicates(
        sort_keys, lambda key: F.shiftright(key, POSITION_BITS)
    )
    candidate_starts = F.transform(
        candidate_keys, lambda key: key.bitwiseAND(position_mask).cast("int")
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    duplicate_starts = find_duplicates(candidate_ngrams, lambda ngram: ngram["words"])[
        "start"
    ]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    duplicate_starts,
                    lambda start: F.sequence(start, start + REPEAT_WINDOW - 1),
                )
            )
        )
    )


def with_text_measures(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add per-document text metrics. All counts are 0 for a null or empty text.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of symbol characters.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words in trigrams that occur more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda nonblank_lines: F.size(nonblank_lines)
                - F.size(F.array_distinct(nonblank_lines)),
            ),
            "n_repeat_words": _repeated_word_count(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    docs_with_metrics = with_struct_fields(
        docs, let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return docs_with_metrics.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def _find_frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """Return the ``(host, line)`` hashes that exceed ``limits``, with their document frequency as ``size``."""
    n_documents = F.count_distinct("doc")
    host_counts = stage_to_storage(
        lines.filter("position = 0")
        .groupBy("host")
        .agg(n_documents.alias("host_size")),
        "hosts",
    )
    line_counts = (
        lines.filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(n_documents.alias("size"))
    )
    doc_freq = F.col("size")
    candidates = stage_to_storage(
        line_counts.filter(
            (doc_freq >= limits.min_documents) | (doc_freq > limits.max_documents)
        ),
        "common-lines",
    )
    is_frequent = (doc_freq > limits.max_documents) | (
        doc_freq > limits.max_host_share * F.col("host_size")
    )
    return stage_to_storage(
        join_counts_with_skew(candidates, host_counts, ["host"], "host_size").filter(
            is_frequent
        ),
        "frequent-lines",
    )


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove from ``text`` the lines that are frequent among documents with the same ``host_col`` value.

    Lines are normalised to lowercase letters before comparison, so that dates, counters and whitespace do
    not hide boilerplate. Lines without letters are always kept. Every occurrence of a frequent line is removed.

    Adds ``removed_lines`` (zero-based line positions) and ``depleted``. A null host forms its own group,
    and duplicate rows count as one document and get the same result. Null and empty texts are unchanged,
    other columns pass through, and empty input gives empty output.
    """
    doc_key = F.struct(identity().alias("identity"), F.xxhash64(host_col).alias("host"))
    normalised_line = F.lower(F.regexp_replace("content", r"\P{L}+", ""))
    exploded_lines = F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias(
        "position", "content"
    )
    lines = docs.select(
        doc_key.alias("doc"), F.length("text").alias("doc_chars"), "text"
    ).select("*", exploded_lines)
    hashed_lines = lines.select(
        "doc",
        "doc.host",
        "doc_chars",
        "position",
        F.nullif(F.xxhash64(normalised_line), F.xxhash64(F.lit(""))).alias("line"),
        (F.length("content") + 1).alias("line_chars"),
    )
    lines = stage_to_storage(hashed_lines, "lines")

    removed_lines = join_counts_with_skew(
        lines, _find_frequent_lines(lines, limits), ["host", "line"], "size"
    ).groupBy("doc", "doc_chars")
    removed_lines = removed_lines.agg(
        F.sort_array(F.collect_set(F.struct("position", "line_chars"))).alias("lines")
    )
    remaining_chars = F.aggregate(
        "lines.line_chars", F.col("doc_chars"), lambda acc, line_chars: acc - line_chars
    )
    is_depleted = (remaining_chars < limits.min_share_left * F.col("doc_chars")) | (
        remaining_chars < limits.min_chars_left
    )
    result_struct = F.struct(
        F.col("lines.position").alias("positions"), is_depleted.alias("depleted")
    )
    doc_results = stage_to_storage(
        removed_lines.select("doc", result_struct.alias("removed_lines")),
        "line-verdicts",
    )

    annotated_docs = join_doc_column(
        docs, doc_results, "removed_lines", doc_key
    ).withColumns(
        {
            "depleted": F.coalesce("removed_lines.depleted", F.lit(False)),
            "removed_lines": F.coalesce(
                "removed_lines.positions", F.array().cast("array<int>")
            ),
        }
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(
                retained_positions, lambda position: F.get(all_lines, position)
            ),
            "\n",
        )

    cleaned_text = F.when(
        F.size("removed_lines") > 0, let(F.split("text", "\n"), rebuild_text)
    )
    return annotated_docs.withColumn("text", cleaned_text.otherwise(F.col("text")))


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Compute text metrics, remove frequent lines, and add ``kept``, which is true unless ``base_failed`` or ``depleted``."""
    annotated_docs = remove_frequent_lines(with_text_measures(docs), host_col, limits)
    return annotated_docs.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
