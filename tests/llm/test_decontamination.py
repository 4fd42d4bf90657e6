"""Test benchmark decontamination against a brute-force n-gram lookup."""

import pytest

from adhorizon.llm.decontamination import decontaminate
from adhorizon.llm.queries import benchmark_overlap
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

ITEM_SCHEMA = "item_id bigint, text string"


def test_benchmark_overlap_matches_brute_force(spark, corpus_dir):
    expected = brute_force.benchmark_overlap(
        read_rows(corpus_dir, "documents"), read_rows(corpus_dir, "benchmark")
    )
    for row in expected:
        row["n_items"], row["items_sha256"] = len(row["item_ids"]), brute_force.sha256(
            ",".join(row["item_ids"])
        )
        row["contaminated"] = row["n_hit"] > 0
    result_df = benchmark_overlap(spark, corpus_dir)
    assert to_sorted_tuples(records(result_df), *result_df.columns) == to_sorted_tuples(
        expected, *result_df.columns
    )


@pytest.mark.parametrize("shard_words", [1000, 40])
def test_handles_short_overlapping_and_edge_case_items_regardless_of_sharding(
    spark, shard_words
):
    # Synthetic benchmark items: one contained in another, plus periodic, empty, duplicate and null-id items.
    words = random_text(1, 30).split()
    texts = {
        10: random_text(1, 30),
        9: random_text(1, 12),
        2: " ".join(words[14:17]),
        3: "ha " * 12,
        4: "?!",
        5: None,
        6: "One",
    }
    items = [
        {"item_id": item_id, "text": text}
        for item_id, text in [
            *texts.items(),
            (9, random_text(1, 12)),
            (None, random_text(2, 11)),
        ]
    ]
    injected_texts = [
        random_text(1, 9),
        random_text(1, 10),
        "_, ".join(words[5:]).replace("a", "A"),
        "ha " * 30,
        random_text(2, 20),
        "É ha",
    ]
    docs = (
        make_documents(
            [
                f"{random_text(7, 5)} ({text}) {random_text(8, 5)}"
                for text in injected_texts
            ]
        )
        + edge_case_documents()
    )

    docs_df = with_clashing_columns(make_documents_df(spark, docs))
    result = records(
        decontaminate(
            docs_df, spark.createDataFrame(items, ITEM_SCHEMA), shard_words=shard_words
        )
    )
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "kept")
    expected = brute_force.benchmark_overlap(docs, items)
    result = [
        row | {"kept": brute_force.normalise_and_tokenise(row["text"])}
        for row in result
    ]
    assert to_sorted_tuples(result, *columns) == to_sorted_tuples(
        expected, *columns
    ) and preserves_extra_columns(result, "spans")
    assert [row["n_hit"] for row in expected[:6]] == [0, 10, 25, 30, 11, 0]


def test_removes_short_match_that_meets_min_coverage(spark):
    docs_df = make_documents_df(
        spark, make_documents(["Keep: a b c; keep.\n", "Keep: a b; keep."])
    )
    result_df = decontaminate(
        docs_df, spark.createDataFrame([(1, "a b c d")], ITEM_SCHEMA), min_coverage=0.75
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        "Keep: keep.\n",
        "Keep: a b; keep.",
    ]


@pytest.mark.parametrize("shard_words", [1000, 2])
def test_recheck_flags_matches_created_by_span_removal(spark, shard_words):
    docs_df = make_documents_df(
        spark, make_documents(["a x y b", "x a b y", "a x y c", "a c", "x y", None])
    )
    items_df = spark.createDataFrame([(1, "a b"), (2, "x y")], ITEM_SCHEMA).coalesce(1)
    result = (
        decontaminate(docs_df, items_df, shard_words=shard_words, recheck=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["a b", "x y", "a c", "a c", "", None]
    assert [row.still_hit for row in result] == [True, True, False, False, False, False]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result = records(
        decontaminate(
            make_documents_df(spark, edge_case_documents()),
            spark.createDataFrame([], ITEM_SCHEMA),
        )
    )
    assert to_sorted_tuples(result, "doc_id", "text") == to_sorted_tuples(
        edge_case_documents(), "doc_id", "text"
    )
    assert (
        decontaminate(
            make_documents_df(spark, []), spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
