"""Test the suffix array and line deduplication against brute-force results."""

import random
from itertools import pairwise, takewhile

from adhorizon.llm.line_dedup import remove_repeated_lines
from adhorizon.llm.queries import repeated_line_removal
from adhorizon.llm.suffix_array import (
    find_repeated_runs,
    build_stretches,
    build_suffix_array,
)
from adhorizon.runtime import configured
from tests.llm import brute_force
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    preserves_extra_columns,
    make_documents,
    edge_case_documents,
    random_text,
    read_rows,
    with_clashing_columns,
)
from tests.support.compare import records

COLUMNS = ("doc_id", "text", "n_lines", "n_removed")
# Stop AQE from coalescing small shuffles, so that groups and ties span partition boundaries.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_symbols_df(spark, sequences):
    rows = [
        ((doc_id, 0), position, symbol)
        for doc_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
        if symbol is not None
    ]
    return spark.createDataFrame(
        rows, "doc struct<id: bigint, hash: bigint>, position int, symbol string"
    )


def test_suffixes_are_sorted_across_partitions(spark):
    sequences = [
        "banana",
        "aaaaaaa",
        "ana",
        "banana",
        ["b", "a", None, "a", "n"],
        "a",
        "a",
        "a",
    ]
    with configured(spark, NO_COALESCE_CONF):
        rows = (
            build_suffix_array(build_stretches(make_symbols_df(spark, sequences)))
            .orderBy("slot")
            .collect()
        )
    suffixes = [
        (list(takewhile(bool, sequences[row.doc.id][row.position :])), -row.stretch)
        for row in rows
    ]
    assert [row.slot for row in rows] == list(range(29)) and suffixes == sorted(
        suffixes
    )


def test_finds_longest_earlier_matches_across_blocks(spark):
    rng = random.Random(9)
    sequences = [
        rng.choices(["a", "b", None], [12, 6, 1], k=rng.randint(1, 25))
        for _ in range(25)
    ]
    sequences += [
        sequences[3],
        sequences[4][2:],
        ["a"] * 30,
        ["a"] * 31,
        ["a", "b"] * 8,
    ]
    rows = find_repeated_runs(
        make_symbols_df(spark, sequences), block_slots=8
    ).collect()
    lengths = brute_force.longest_earlier_runs(sequences)
    expected = [
        (doc_id, start, start + length)
        for doc_id, match_lengths in enumerate(lengths)
        for start, (prev_length, length) in enumerate(pairwise([0, *match_lengths]))
        if length >= max(prev_length, 1)
    ]
    assert sorted((row.doc.id, row.start, row.end) for row in rows) == expected


def test_keeps_first_occurrence_and_removes_short_lines_only_in_duplicate_blocks(spark):
    line_a = random_text(1, 12)
    line_b = random_text(2, 12)
    texts = [
        f"Hi.\n{line_a}\nBye.",
        f"Hi.\n{line_b}\nBye.",
        f"New.\nHi.\n{line_a}\nBye.",
        f"{line_b}\n\n{line_b}",
        f"{line_a} ",
    ]
    docs = [
        {"doc_id": None, "text": f"{line_a}\nLast.", "source": None},
        *make_documents(texts),
        *edge_case_documents(),
    ]
    result = records(
        remove_repeated_lines(with_clashing_columns(make_documents_df(spark, docs)))
    )
    expected = brute_force.line_removal(docs)
    assert to_sorted_tuples(result, *COLUMNS) == to_sorted_tuples(
        expected, *COLUMNS
    ) and preserves_extra_columns(result, "spans")
    assert [row["text"] for row in expected[:6]] == [
        "Last.",
        texts[0],
        texts[1],
        "New.",
        "",
        texts[4],
    ]


def test_repeated_line_removal_matches_brute_force(spark, corpus_dir):
    expected = brute_force.line_removal(read_rows(corpus_dir, "documents"))
    assert to_sorted_tuples(
        records(repeated_line_removal(spark, corpus_dir)), *COLUMNS
    ) == to_sorted_tuples(expected, *COLUMNS)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
