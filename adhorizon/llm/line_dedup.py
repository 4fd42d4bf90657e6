"""Line-level deduplication: remove later copies of repeated line runs, using a suffix array over line ids.

A line's id is its 128-bit hash. A unique line cannot be part of a repeat, so it only terminates a
sequence, and the suffix array is built over the remaining lines. Its LCP intervals give, for each
position, the longest run that also starts earlier in the corpus. Only ids are sorted; texts are shuffled once.
"""

from functools import partial
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adhorizon.llm.frames import (
    join_doc_column,
    batched_udf,
    identity,
    join_counts_with_skew,
    unused_column_name,
    stage_to_storage,
    text_bytes,
)
from adhorizon.llm.spans import (
    SPANS_SCHEMA,
    as_spans,
    between,
    total_span_length,
    merge_spans,
)
from adhorizon.llm.suffix_array import find_repeated_runs


def find_repeated_line_runs(docs: DataFrame) -> DataFrame:
    """Find the maximal runs of lines that also start earlier in the corpus.

    Returns the document key ``doc`` and the line positions ``start`` and ``end`` of each run.
    """
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    lines = docs.select(identity().alias("doc"), "text").select("doc", exploded_lines)
    lines = stage_to_storage(
        lines.select("doc", "position", F.unhex(F.md5("line")).alias("symbol")),
        "line-ids",
    )
    duplicate_counts = stage_to_storage(
        lines.groupBy("symbol").count().filter("count > 1"), "repeated-lines"
    )
    return find_repeated_runs(
        join_counts_with_skew(lines, duplicate_counts, ["symbol"], "count")
    )


def _delete_runs(
    min_lines: int, min_chars: int, text: bytes | None, runs: list[dict] | None
) -> tuple:
    if text is None:
        return None, []
    lines = text.split(b"\n")
    cumulative_chars = list(
        accumulate(
            (len(line.strip().decode(errors="replace")) for line in lines), initial=0
        )
    )
    spans = merge_spans(
        (start, end)
        for start, end in as_spans(runs)
        if end - start >= min_lines
        and cumulative_chars[end] - cumulative_chars[start] >= min_chars
    )
    return b"\n".join(chain.from_iterable(between(lines, spans))), spans


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 30
) -> DataFrame:
    """Remove from ``text`` every sufficiently long run of lines that also starts earlier in the corpus.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters, excluding each line's leading
    and trailing whitespace. A short line is therefore kept when it repeats by chance, but removed as part
    of a duplicated block. Lines are split on ``\\n`` and compared exactly. The first occurrence is kept,
    ordered by document id (nulls last), then text hash, then line position. Duplicate rows count as one
    document and get the same result.

    Adds ``n_lines`` (input line count, 0 for null), ``spans`` (removed line positions) and ``n_removed``.
    Null and empty texts are unchanged, other columns pass through, and empty input gives empty output.
    """
    runs = find_repeated_line_runs(docs).groupBy(F.col("doc.hash"), "doc")
    runs = runs.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    docs = join_doc_column(docs, stage_to_storage(runs, "line-runs"), "spans")
    docs = docs.withColumn(
        "n_lines",
        F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).cast("long"),
    )
    delete_runs_udf = batched_udf(
        partial(_delete_runs, min_lines, min_chars),
        f"text binary, spans {SPANS_SCHEMA}",
    )
    temp_name = unused_column_name(docs)
    result = F.col(temp_name)
    edited_docs = docs.withColumn(
        temp_name, delete_runs_udf(F.when(F.isnotnull("spans"), text_bytes()), "spans")
    )
    text = F.coalesce(result["text"].cast("string"), "text")
    return edited_docs.withColumns(
        {
            "text": text,
            "spans": result["spans"],
            "n_removed": total_span_length(result["spans"]),
        }
    ).drop(temp_name)
