"""Small corpora, all made up for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ja",
    "ke",
    "li",
    "mo",
    "nu",
    "ré",
    "sü",
    "ta",
    "ve",
    "wo",
    "zi",
]
# Column names that collide with the operators' internal columns or contain special characters.
CLASHING_COLUMNS = (
    "doc",
    "spans",
    "start",
    "position",
    "line",
    "size",
    "count",
    "score",
    "first",
    "row",
    "host",
    "_",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds are very unlikely to share a long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(
    texts: list[str | None], first_id: int = 0, source: str | None = "a"
) -> list[dict]:
    return [
        {"doc_id": first_id + i, "text": text, "source": source}
        for i, text in enumerate(texts)
    ]


def edge_case_documents() -> list[dict]:
    """Return documents covering nulls in each column, empty and very long texts, duplicate rows and a reused id."""
    duplicate_doc = {"doc_id": -1, "text": random_text(901, 60), "source": "a"}
    return [
        *make_documents(
            [
                None,
                "",
                " \t\n\x0b\x0c\r",
                "\n\n",
                "one",
                "x" * 30_000,
                random_text(902, 25_000),
            ],
            9000,
        ),
        *make_documents(
            ["Ünï\u00a0ÉCOLE \x1c \x85 東京 😀\x00 end\r\n", random_text(903, 70)],
            9100,
            None,
        ),
        {"doc_id": None, "text": random_text(904, 60), "source": "a"},
        {"doc_id": None, "text": None, "source": None},
        {"doc_id": 9100, "text": random_text(905, 55), "source": "b"},
        duplicate_doc,
        duplicate_doc,
    ]


def make_documents_df(
    spark: SparkSession, rows: list[dict], n_partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(n_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def preserves_extra_columns(rows: list[dict], *overwritten_columns: str) -> bool:
    return all(
        row[name] == "extra"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in overwritten_columns
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def to_sorted_tuples(rows: list[dict], *columns: str) -> list[tuple]:
    """Project rows onto ``columns`` and sort them deterministically, keeping duplicates."""
    return sorted((tuple(row[name] for name in columns) for row in rows), key=repr)
