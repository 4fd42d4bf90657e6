"""Test word-level and byte-level substring deduplication against brute-force window counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adhorizon.llm import frames
from adhorizon.llm.automaton import SuffixAutomaton
from adhorizon.llm.byte_dedup import remove_repeated_bytes, find_tied_suffixes
from adhorizon.llm.passages import (
    BYTES,
    WORDS,
    compute_passage_metadata,
    find_candidate_passages,
)
from adhorizon.llm.queries import repeated_byte_removal, repeated_word_removal
from adhorizon.llm.substring_dedup import remove_repeated_words
from tests.llm import brute_force
from tests.llm.brute_force import sha256, sliding_windows, split_words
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

SMALL_ALPHABET_BYTES = st.text("abc", max_size=40).map(str.encode)


def corpus() -> list[dict]:
    """Build a corpus with boilerplate of varying length and context, periodic text and coincidental repeats."""
    rng = random.Random(5)
    boilerplate_texts = [
        f"{random_text(seed, 14)}\n{random_text(-1, 6 + seed % 3 * 5)}  {random_text(seed + 500, 14)}"
        for seed in range(2, 130)
    ]
    small_vocab_texts = [" ".join(rng.choices(["aaa", "é"], k=150)) for _ in range(6)]
    periodic_texts = [
        "la " * 12,
        "lo " * 13,
        f"{random_text(700, 20)} x {random_text(700, 20)}",
        "tick tock " * 400,
    ]
    return (
        make_documents(boilerplate_texts + small_vocab_texts + periodic_texts)
        + edge_case_documents()
    )


@given(
    st.lists(st.tuples(SMALL_ALPHABET_BYTES, st.integers(1, 2)), max_size=4),
    SMALL_ALPHABET_BYTES,
    st.integers(1, 3),
)
@settings(deadline=None)
def test_suffix_automaton_finds_longest_matches_meeting_min_count(
    texts, query, min_count
):
    substring_counts = Counter(
        substring
        for text, n_copies in texts
        for size in range(1, 41)
        for substring in sliding_windows(text, size) * n_copies
    )
    expected = {}
    for end in range(1, len(query) + 1):
        expected |= {
            end: size
            for size in range(1, end + 1)
            if substring_counts[query[end - size : end]] >= min_count
        }
    assert {
        end: length
        for end, length, _ in SuffixAutomaton(texts).matches(query, 1, min_count)
    } == expected


@given(
    st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=30), max_size=3),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_radix_sort_returns_duplicate_windows_in_order(parts, depth):
    data = b"".join(parts + parts[:2])
    windows = sliding_windows(data, depth)
    tied_starts = find_tied_suffixes(
        data, np.arange(len(windows)), np.zeros(len(windows), int), depth
    )
    assert [windows[start] for start in tied_starts] == sorted(
        window for window in windows if windows.count(window) > 1
    )


@given(SMALL_ALPHABET_BYTES, st.integers(1, 4), st.integers(0, 5))
@settings(deadline=None)
def test_each_window_belongs_to_one_passage_and_duplicates_share_an_anchor(
    text, anchor_length, extra_length
):
    _, n_windows, anchors, anchor_counts, _ = compute_passage_metadata(
        BYTES.codes(text), anchor_length + extra_length, anchor_length
    )
    windows = sliding_windows(text, anchor_length + extra_length)
    assert len(set(zip(windows, np.repeat(anchors, n_windows), strict=True))) == len(
        set(windows)
    )
    assert all(
        count == 2
        for window, count in zip(windows, np.repeat(anchor_counts, n_windows))
        if windows.count(window) > 1
    )


def test_skewed_anchors_are_split_into_small_buckets(spark):
    def get_max_bucket_size(crowd_bits: int) -> int:
        passages_df = find_candidate_passages(
            make_documents_df(spark, corpus()[:128]), WORDS, 12, crowd_bits
        )
        return (
            passages_df.groupBy("anchor")
            .agg(F.count_distinct("text").alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )

    assert get_max_bucket_size(1) < 15 < 60 < get_max_bucket_size(20)


@pytest.mark.parametrize(
    "broadcast_bytes, crowd_bits", [(1 << 20, 10), (1500, 2), (0, 10)]
)
def test_word_dedup_is_invariant_to_sharding(spark, broadcast_bytes, crowd_bits):
    docs_df = with_clashing_columns(make_documents_df(spark, corpus()))
    result = records(remove_repeated_words(docs_df, 12, broadcast_bytes, crowd_bits))
    columns = ("doc_id", "n_removed", "kept")
    expected = brute_force.word_removal(corpus(), 12)
    assert to_sorted_tuples(
        [row | {"kept": split_words(row["text"])} for row in result], *columns
    ) == to_sorted_tuples(expected, *columns)
    assert {row["text"] for row in result if not row["n_removed"]} <= {
        doc["text"] for doc in corpus()
    }
    assert preserves_extra_columns(result, "spans")


@pytest.mark.parametrize("hot_keys, crowd_bits", [(10_000, 10), (5, 2)])
def test_byte_dedup_is_invariant_to_bucket_assignment(
    spark, monkeypatch, hot_keys, crowd_bits
):
    monkeypatch.setattr(frames, "HOT_KEYS", hot_keys)
    deduped_df = remove_repeated_bytes(
        with_clashing_columns(make_documents_df(spark, corpus())), 45, crowd_bits
    )
    result = records(deduped_df.withColumn("n_spans", F.size("spans")))
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    assert to_sorted_tuples(result, *columns) == to_sorted_tuples(
        brute_force.byte_removal(corpus(), 45), *columns
    )
    assert all(
        (row["text"] or "") == row["kept_bytes"].decode(errors="replace")
        for row in result
    )
    assert preserves_extra_columns(result, "spans")


def test_repeated_word_removal_matches_brute_force(spark, corpus_dir):
    expected = brute_force.word_removal(read_rows(corpus_dir, "documents"), 35)
    expected = [
        row | {"kept_sha256": sha256(" ".join(row["kept"]))} for row in expected
    ]
    result_df = repeated_word_removal(spark, corpus_dir)
    assert to_sorted_tuples(records(result_df), *result_df.columns) == to_sorted_tuples(
        expected, *result_df.columns
    )


def test_repeated_byte_removal_matches_brute_force(spark, corpus_dir):
    expected = brute_force.byte_removal(read_rows(corpus_dir, "documents"), 200)
    expected = [row | {"kept_sha256": sha256(row["kept_bytes"])} for row in expected]
    result_df = repeated_byte_removal(spark, corpus_dir)
    assert to_sorted_tuples(records(result_df), *result_df.columns) == to_sorted_tuples(
        expected, *result_df.columns
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
