"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output. Results are checkpointed to the shared directory and
read back, so losing an executor only recomputes part of one stage. Every stage except the last preserves
its input columns, passes extra columns through unchanged and keeps ``n_chars`` in sync with the text. See
the operators in ``adhorizon.llm`` for how nulls, ties, duplicate rows and empty tables are handled.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.llm.decontamination import decontaminate
from adhorizon.llm.frames import STAGING_WRITE_CONF
from adhorizon.llm.line_dedup import remove_repeated_lines
from adhorizon.llm.packing import pack_documents
from adhorizon.llm.quality_classifier import train_classifier
from adhorizon.llm.queries import PIECE_COLUMNS, read_table, training_labels
from adhorizon.llm.simhash import drop_near_duplicates
from adhorizon.llm.spans import WORD_PATTERN
from adhorizon.llm.tokens import Encoder
from adhorizon.operators.facts import fingerprint
from adhorizon.runtime import configured
from adhorizon.sources.store import open_store

# If more than this fraction of a document's words match benchmark items, it is dropped instead of cleaned.
MAX_CONTAMINATED_SHARE = 0.5
INPUT_TABLES = ("documents", "labels", "benchmark")


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], drop_condition: Column
) -> DataFrame:
    """Apply an operator that removes ``spans`` from the text, then drop edited documents matching ``drop_condition``.

    Pass-through columns are temporarily renamed by position to avoid collisions with the operator's output columns.
    """
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    is_edited = F.size("spans") > 0
    edited_df = operator(docs.toDF(*aliases)).filter(~(is_edited & drop_condition))
    if "n_chars" in aliases:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        edited_df = edited_df.withColumn(
            "n_chars", F.when(is_edited, text_length).otherwise(F.col("n_chars"))
        )
    return edited_df.select(aliases).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and filter out low-quality documents.

    Null text is scored as empty text, and duplicate rows get the same prediction. Without labels, all rows are kept.
    """
    model = train_classifier(docs, training_labels(spark, sf_dir))
    return (
        model.score(docs.select("text", F.struct("*").alias("row")))
        .filter("predicted = 1")
        .select("row.*")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate blocks of lines, keeping the first occurrence, and drop documents this leaves without words.

    Documents with null or empty text are kept, and duplicate rows count as one document.
    """
    return _apply_text_operator(
        docs, remove_repeated_lines, ~F.col("text").rlike(WORD_PATTERN)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each connected component.

    Documents are connected if their SimHash fingerprints over three-word shingles are within Hamming distance 3.
    Duplicate rows are reduced to one, as are all documents without words. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that match the benchmark in ``sf_dir``, and drop documents that are mostly contaminated.

    A document is also dropped if removing a span creates a new match, so the output contains no matches.
    Documents with null or empty text are kept. If the benchmark is empty, all documents are kept.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    drop_condition = (
        F.col("n_hit") > MAX_CONTAMINATED_SHARE * F.col("n_words")
    ) | F.col("still_hit")
    return _apply_text_operator(
        docs, lambda df: decontaminate(df, benchmark_df, recheck=True), drop_condition
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece, with its position and 32-bit token ids.

    All rows are packed, including duplicates and null ids. Null or empty text is encoded as just the EOS token.
    """
    return pack_documents(docs, Encoder(id_bytes=4)).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def _hash_input_metadata(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without reading any data columns."""
    input_dfs = (read_table(spark, sf_dir, name) for name in INPUT_TABLES)
    files_df = reduce(
        DataFrame.union,
        (df.select(df.metadataColumn("_metadata").alias("file")) for df in input_dfs),
    )
    return fingerprint(
        files_df.select(
            "file.file_path", "file.file_size", "file.file_modification_time"
        )
    )


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is committed under the stage name to the store in ``store_dir``, which defaults to a
    new store in the shared directory. A rerun on the same store resumes after the last completed stage, or
    restarts from the first stage if an input file has changed.
    """
    store = open_store(spark, store_dir, "corpus")
    input_hash = _hash_input_metadata(spark, sf_dir)
    if store.snapshot().notes.get("corpus_input") != input_hash:
        with store.change(corpus_input=input_hash) as txn:
            for name, _ in STAGES:
                txn.forget(name)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store.snapshot().tables:
            with store.change() as txn, configured(spark, STAGING_WRITE_CONF):
                txn.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs
