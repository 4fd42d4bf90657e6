"""A supervised quality classifier based on subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017): words,
word bigrams and character n-grams are hashed to rows of an embedding matrix, a document is the mean of
its embeddings, and a softmax layer predicts the label from that mean. Both matrices are trained by
stochastic gradient descent on a bounded sample. Scoring is one pass over the corpus, without a shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.llm.frames import batched_udf, text_bytes
from adhorizon.llm.spans import word_hashes

MAX_NGRAM_LENGTH = 4
# A word has about this many character n-grams of each length. Word bigrams get this weight so they are not outweighed.
PAIR_WEIGHT = 5
# Multiplicative hashing: the odd number nearest to 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The training sample is the first ``max_examples`` labelled texts in hash order. Texts that would exceed
    the ``max_bytes`` budget are skipped rather than truncated. Only this sample is collected to the driver.
    """

    max_examples: int = 4_000
    max_bytes: int = 32 << 20
    bucket_bits: int = 18
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 1.0
    seed: int = 42


def subword_buckets(text: bytes, bucket_bits: int) -> np.ndarray:
    """Return the embedding index of each word, word bigram, character 2- to 4-gram and the end-of-text marker.

    Character n-grams stay within a word and its two boundaries. A bigram is hashed as the difference of
    its word hashes, so all immediately repeated words share one bucket, even if unseen during training.
    """
    words = text.split()
    hashes = word_hashes([*words, b""]).astype(np.uint32)
    features = [hashes, np.tile(np.diff(hashes), PAIR_WEIGHT)]
    padded_text = b" ".join([b"", *words, b""]).decode(errors="replace")
    ngram_hashes = code_points = np.frombuffer(
        padded_text.encode("utf-32-le"), np.uint32
    )
    in_word = np.ones(len(code_points), bool)
    for ngram_length in range(2, MAX_NGRAM_LENGTH + 1):
        last_chars = code_points[ngram_length - 1 :]
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + last_chars
        in_word = in_word[:-1]
        features.append(ngram_hashes[in_word])
        in_word = in_word & (last_chars != ord(" "))
    return (np.concatenate(features) * HASH_MULTIPLIER) >> np.uint32(32 - bucket_bits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier.

    ``embeddings`` has one row per hash bucket. ``output`` maps the mean embedding to the logits of labels 0 and 1.
    """

    embeddings: np.ndarray
    output: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table, one row per dimension, for reuse on other corpora."""
        weights = {
            "dimension": range(len(self.output)),
            "embeddings": [*self.embeddings.T],
            "output": [*self.output],
        }
        spark.createDataFrame(pa.table(weights)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model that ``save`` wrote to ``path``."""
        weights = spark.read.parquet(path).toArrow().sort_by("dimension")
        return cls(
            np.stack(weights["embeddings"].to_numpy(), axis=1),
            np.stack(weights["output"].to_numpy()),
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``.

        The score depends only on the text, so every row is scored and duplicate rows get the same score.
        Null text is treated as empty, long texts are not truncated, and other columns pass through.
        """
        bucket_bits = len(self.embeddings).bit_length() - 1
        # The output layer is linear, so it can be applied to each embedding before averaging.
        broadcast_logits = docs.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray((self.embeddings @ self.output).T)
        )

        def predict_probability(text: bytes) -> float:
            feature_logits = broadcast_logits.value.take(
                subword_buckets(text, bucket_bits), axis=1
            )
            return float(_softmax(feature_logits.mean(axis=1, dtype=np.float64))[1])

        scored_docs = docs.withColumn(
            "score", batched_udf(predict_probability, "double")(text_bytes())
        )
        return scored_docs.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list[tuple[bytes, int]]:
    """Sample distinct texts and their labels within the limits of ``config``. Selection shuffles only hashes and sizes."""
    digest = F.xxhash64(text_bytes(), F.lit(config.seed)).alias("digest")
    candidates = (
        docs.select("doc_id", digest, F.length(text_bytes()).alias("size"))
        .join(
            labels.select("doc_id", F.col("label").cast("int")).filter(
                "label IN (0, 1)"
            ),
            "doc_id",
        )
        .groupBy("digest", "size")
        .agg(F.min("label").alias("label"))
    )
    label_by_digest = {}
    remaining_bytes = config.max_bytes
    for row in candidates.orderBy("digest").limit(config.max_examples).collect():
        if row.size <= remaining_bytes:
            label_by_digest[row.digest], remaining_bytes = (
                row.label,
                remaining_bytes - row.size,
            )
    sampled_digests = docs.sparkSession.createDataFrame(
        pa.table({"digest": pa.array(list(label_by_digest), pa.int64())})
    )
    texts = (
        docs.select(digest, text_bytes())
        .join(F.broadcast(sampled_digests), "digest", "left_semi")
        .distinct()
    )
    return [
        (bytes(text), label_by_digest[key]) for key, text in sorted(texts.collect())
    ]


def fit_embeddings(
    examples: list[tuple[bytes, int]], config: TrainingConfig
) -> QualityModel:
    """Minimise cross-entropy with SGD, using one random example per step and linear learning rate decay to zero."""
    rng = np.random.default_rng(config.seed)
    shape = (1 << config.bucket_bits, config.dimensions)
    embeddings = (2 * rng.random(shape, np.float32) - 1) / config.dimensions
    output_weights = np.zeros((config.dimensions, 2), np.float32)
    for step in range(config.steps if examples else 0):
        text, label = examples[rng.integers(len(examples))]
        # Rehashing the text at each step is cheap; caching its features would take six times its size.
        buckets, counts = np.unique(
            subword_buckets(text, config.bucket_bits), return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        bucket_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ bucket_embeddings
        gradient = _softmax(doc_embedding @ output_weights)
        gradient[label] -= 1
        gradient *= config.learning_rate * (1 - step / config.steps)
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, output_weights @ gradient
        )
        output_weights -= np.outer(doc_embedding, gradient)
    return QualityModel(embeddings, output_weights)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``label``) from the text of ``docs``.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Texts are deduplicated,
    and conflicting labels resolve to 0. With no training examples, the model scores every text 0.5.
    Training is deterministic and does not depend on the input partitioning.
    """
    return fit_embeddings(sample_labelled_texts(docs, labels, config), config)
