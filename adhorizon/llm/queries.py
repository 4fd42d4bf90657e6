"""Queries that run each corpus operator with production settings on the full tables of a data directory.

Results contain counts and digests instead of texts, so that runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.llm.byte_dedup import remove_repeated_bytes
from adhorizon.llm.decontamination import decontaminate
from adhorizon.llm.line_dedup import remove_repeated_lines
from adhorizon.llm.packing import pack_documents
from adhorizon.llm.quality_classifier import train_classifier
from adhorizon.llm.quality_rules import apply_quality_rules
from adhorizon.llm.simhash import find_near_duplicate_groups
from adhorizon.llm.substring_dedup import remove_repeated_words
from adhorizon.llm.tokens import Encoder
from adhorizon.llm.training_order import write_training_shards
from adhorizon.llm.url_filter import (
    CuratedRule,
    classify_urls,
    mine_rules,
    with_curated_rule,
)
from adhorizon.runtime import new_work_folder

CURATED_RULES = (
    CuratedRule("allow", "org", "/"),
    CuratedRule("block", "example.org", "/es/"),
    CuratedRule("block", "example.org", "/en/1"),
    CuratedRule("allow", "com", "/fr/"),
    CuratedRule("block", "com", "/de/"),
)
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels for training. A fifth of the ids are held out to evaluate the classifier."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = train_classifier(docs, training_labels(spark, data_dir)).score(docs)
    return scored_docs.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences and a checksum of its 32-bit token ids."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Encoder(id_bytes=4)
    ).select(*PIECE_COLUMNS, "size_class")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages matched by curated rules serve as labels to mine rules for the rest."""
    pages = read_table(spark, data_dir, "pages")
    labelled_urls = with_curated_rule(pages, CURATED_RULES).selectExpr(
        "url", "verdict = 'block' AS blocked"
    )
    classified_pages = classify_urls(pages, CURATED_RULES, mine_rules(labelled_urls))
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows, returning each document's removed word count and a digest of the remaining words."""
    docs = remove_repeated_words(read_table(spark, data_dir, "documents"))
    # The pattern matches any run of whitespace other than a single space.
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s++|(?<! ))", " ")
    )
    return docs.withColumn("kept", normalised_text).selectExpr(
        "doc_id",
        "n_removed + octet_length(kept) - octet_length(replace(kept, ' ')) + int(kept != '') AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a digest of those items' ids."""
    docs = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shared storage as shuffled binary shards and return the shard index."""
    output_dir = new_work_folder(spark, "training-shards")
    return write_training_shards(
        read_table(spark, data_dir, "documents"), output_dir, Encoder(), key="epoch-0"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it is kept after removing its source's frequent lines."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    docs = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        *metric_columns,
        "kept",
        F.size("removed_lines").cast("long").alias("n_frequent_lines"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line-level deduplication, and the number of lines removed."""
    docs = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        "text",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte windows, returning each document's removed byte count and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
