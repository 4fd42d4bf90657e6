"""Test the subword quality classifier for held-out accuracy, determinism and edge cases."""

import zlib
from statistics import mean

import numpy as np

from adhorizon.llm.quality_classifier import (
    PAIR_WEIGHT,
    QualityModel,
    TrainingConfig,
    sample_labelled_texts,
    subword_buckets,
    train_classifier,
)
from adhorizon.llm.queries import quality_scores, training_labels
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    make_documents,
    edge_case_documents,
    random_text,
    read_rows,
    with_clashing_columns,
)
from tests.support.compare import index_by_key, records

FAST_TRAINING = TrainingConfig(steps=4_000, bucket_bits=14)
LABELS_SCHEMA = "doc_id bigint, label int"


def junk(seed: int) -> str:
    # Synthetic spam: either uppercase words with exclamation marks or heavily repeated words.
    words = random_text(seed, 40).split()
    return (
        "!! ".join(words).upper()
        if seed % 4
        else " ".join(word for word in words[:4] for _ in range(15))
    )


def labelled_corpus(spark):
    docs = make_documents(
        [random_text(seed, 40) if seed % 2 else junk(seed) for seed in range(120)]
    )
    return docs, spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(80)], LABELS_SCHEMA
    )


def test_quality_scores_predict_held_out_labels(spark, corpus_dir):
    scores = index_by_key(quality_scores(spark, corpus_dir), "doc_id")
    assert scores.keys() == {
        doc["doc_id"] for doc in read_rows(corpus_dir, "documents")
    }
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    assert not any(
        scores[row.doc_id]["held_out"]
        for row in training_labels(spark, corpus_dir).collect()
    )
    labelled_rows = [
        row | scores[row["doc_id"]]
        for row in read_rows(corpus_dir, "labels")
        if row["quality"] is not None
    ]
    assert (
        mean(
            row["predicted"] == row["quality"]
            for row in labelled_rows
            if row["held_out"]
        )
        >= 0.9
    )


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    docs, labels_df = labelled_corpus(spark)
    trailing_spam_doc = {
        "doc_id": 500,
        "text": random_text(500, 300) + " " + " ".join(map(junk, range(200))),
        "source": "a",
    }
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*docs, trailing_spam_doc, *edge_case_documents()])
    )
    result = records(train_classifier(docs_df, labels_df, FAST_TRAINING).score(docs_df))
    assert len(result) == len(docs) + 1 + len(
        edge_case_documents()
    ) and preserves_extra_columns(result, "score")
    assert all(0 <= row["score"] <= 1 for row in result)
    assert len({row["score"] for row in result if not row["text"]}) == 1
    assert all(
        row["predicted"] == row["doc_id"] % 2
        for row in result
        if row["doc_id"] in (*range(80, 120), 500)
    )


def test_training_is_invariant_to_partitioning_duplicates_and_invalid_labels(spark):
    docs, labels_df = labelled_corpus(spark)
    noisy_labels_df = spark.createDataFrame(
        [(None, 1), (100, None), (101, 7), (12345, 0), (0, 1)], LABELS_SCHEMA
    )
    baseline_model = train_classifier(
        make_documents_df(spark, docs, 1), labels_df, FAST_TRAINING
    )
    noisy_model = train_classifier(
        make_documents_df(spark, docs[::-1] + docs[:9], 5),
        labels_df.union(labels_df).union(noisy_labels_df),
        FAST_TRAINING,
    )
    assert np.array_equal(
        baseline_model.embeddings, noisy_model.embeddings
    ) and np.array_equal(baseline_model.output, noisy_model.output)


def test_sampling_respects_limits_without_truncating_texts(spark):
    docs, labels_df = labelled_corpus(spark)
    assert (
        len(
            sample_labelled_texts(
                make_documents_df(spark, docs),
                labels_df,
                TrainingConfig(max_examples=7),
            )
        )
        == 7
    )
    texts = [
        text
        for text, _ in sample_labelled_texts(
            make_documents_df(spark, docs), labels_df, TrainingConfig(max_bytes=2000)
        )
    ]
    assert 1500 < sum(map(len, texts)) <= 2000 and set(texts) <= {
        doc["text"].encode() for doc in docs
    }


def test_scores_default_to_one_half_without_training_data(spark):
    model = train_classifier(
        make_documents_df(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        FAST_TRAINING,
    )
    assert model.score(make_documents_df(spark, [])).count() == 0
    assert {
        (row.score, row.predicted)
        for row in model.score(
            make_documents_df(spark, edge_case_documents())
        ).collect()
    } == {(0.5, 1)}


def test_character_ngrams_do_not_cross_word_boundaries():
    n_words_with_eos = 3
    n_bigram_features = 2 * PAIR_WEIGHT
    ngrams_per_word = 3 + 2 + 1
    assert (
        len(subword_buckets("ab \n éd".encode(), 18))
        == n_words_with_eos + n_bigram_features + 2 * ngrams_per_word
    )


def test_model_save_load_round_trip(spark, tmp_path):
    docs, labels_df = labelled_corpus(spark)
    model = train_classifier(
        make_documents_df(spark, docs), labels_df, TrainingConfig(steps=200)
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    np.testing.assert_array_equal(loaded.embeddings, model.embeddings, strict=True)
    np.testing.assert_array_equal(loaded.output, model.output, strict=True)
