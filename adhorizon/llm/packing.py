"""Harmonic bin packing of tokenised documents into sequences (Lee and Lee, JACM 1985).

A piece with more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens is in size class ``k``,
and a sequence of that class holds exactly ``k`` pieces. Placement depends only on a piece's rank within
its class, so pieces are hash-partitioned into lanes that workers pack independently after one shuffle.
The last class holds all shorter pieces and fills its sequences by cumulative length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adhorizon.llm.frames import CachedBroadcast
from adhorizon.llm.tokens import Encoder

# sequence_id = lane * 2**LANE_SHIFT + index within the lane. Indices are consecutive from 0.
LANE_SHIFT = 32
MAX_LANES = 1 << 20
# Bytes of text tokenised at a time. Tokenisation uses about five times this much memory.
CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class Packing:
    """Configuration for splitting documents and packing them into sequences.

    A document's last piece is split further if a sequence of same-sized pieces would have a padding
    fraction above ``max_padding``; a value of 1 never splits a document that fits in one sequence. Each
    lane can leave one partially filled sequence per class, so larger lanes reduce padding and smaller
    lanes increase parallelism.
    """

    capacity: int = 2048
    classes: int = 12
    max_padding: float = 0.04
    lane_documents: int = 4096

    def __post_init__(self):
        if min(self.capacity, self.classes - 1, self.lane_documents) < 1:
            raise ValueError(
                "Packing needs a positive capacity and lane size, and two classes or more."
            )

    def piece_lengths(self, n_tokens: int) -> list[int]:
        """Return the piece lengths for a document of ``n_tokens`` tokens.

        Full sequences come first, then pieces that exactly fill a size class's slot, until the remainder
        is within the padding limit or falls in the last class.
        """
        n_full, remainder = divmod(n_tokens, self.capacity)
        lengths = [self.capacity] * n_full
        while remainder:
            per_sequence, padding = divmod(self.capacity, remainder)
            fits = (
                per_sequence >= self.classes
                or padding <= self.max_padding * self.capacity
            )
            lengths.append(remainder if fits else self.capacity // (per_sequence + 1))
            remainder -= lengths[-1]
        return lengths


def _tokenise_and_split(
    docs: pa.RecordBatch, encoder: Encoder, config: Packing
) -> pa.RecordBatch:
    """Tokenise a batch of documents and split them into pieces, reusing the token id buffer without copying."""
    token_ids = encoder.encode(docs["text"])
    token_counts = (
        pc.binary_length(token_ids).to_numpy().astype(np.int64) // encoder.id_bytes
    )
    lengths_per_doc = [
        config.piece_lengths(n_tokens) for n_tokens in token_counts.tolist()
    ]
    doc_indices = np.repeat(
        np.arange(len(lengths_per_doc)), list(map(len, lengths_per_doc))
    )
    lengths = np.concatenate(lengths_per_doc)
    token_offsets = np.append(0, np.cumsum(lengths))
    byte_offsets = pa.py_buffer((token_offsets * encoder.id_bytes).astype(np.int32))
    pieces = {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": token_offsets[:-1]
        - (np.cumsum(token_counts) - token_counts)[doc_indices],
        "length": lengths,
        "doc_tokens": token_counts[doc_indices],
        "ids": pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, byte_offsets, token_ids.buffers()[2]]
        ),
    }
    return pa.record_batch(pieces)


def _split_into_pieces(docs: DataFrame, encoder: Encoder, config: Packing) -> DataFrame:
    broadcast_encoder = CachedBroadcast(docs.sparkSession, encoder)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
                // CHUNK_BYTES
            )
            for start, end in pairwise(
                [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
            ):
                yield _tokenise_and_split(
                    batch[start:end], broadcast_encoder.value, config
                )
                # Arrow's allocator would otherwise retain the freed memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    piece_fields = StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return texts.mapInArrow(
        tokenise_batches, StructType([texts.schema[0], *piece_fields])
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, config: Packing = Packing()
) -> DataFrame:
    """Pack documents into sequences of at most ``config.capacity`` tokens, returning one row per document piece.

    Output columns: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (in the encoder's format),
    ``ids_crc32``, ``size_class``, ``lane``, ``sequence_id`` and ``offset``. Pieces are contiguous within a
    sequence. ``ids`` is only shuffled if it is selected.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only
    the end token, and invalid UTF-8 is treated as the replacement character. Other columns are ignored,
    empty input gives no pieces, and the result does not depend on the input partitioning.
    """
    n_lanes = min(docs.count() // config.lane_documents + 1, MAX_LANES)
    sort_keys = ["doc_id", "start", "length", "doc_tokens", "ids_crc32"]
    pieces = (
        _split_into_pieces(docs, encoder, config)
        .withColumn("ids_crc32", F.crc32("ids"))
        .withColumn(
            "size_class",
            F.least(F.expr(f"{config.capacity} div length"), F.lit(config.classes)),
        )
        .withColumn("lane", F.pmod(F.xxhash64(*sort_keys), F.lit(n_lanes)))
        .repartition("lane")
    )

    class_window = Window.partitionBy("lane", "size_class").orderBy(
        F.hash(*sort_keys), *sort_keys
    )
    preceding_tokens = F.sum("length").over(
        class_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("length")
    pieces = pieces.withColumns(
        {"turn": F.row_number().over(class_window) - 1, "before": preceding_tokens}
    )
    # A last-class piece that starts within the first `stride` tokens of a sequence is guaranteed to fit.
    stride = config.capacity - config.capacity // config.classes + 1
    pieces = pieces.withColumn(
        "bin",
        F.expr(
            f"IF(size_class < {config.classes}, turn div size_class, before div {stride})"
        ),
    )
    sequence_index = (
        F.dense_rank().over(Window.partitionBy("lane").orderBy("size_class", "bin")) - 1
    )
    sequence_window = Window.partitionBy("lane", "size_class", "bin")
    return pieces.select(
        *sort_keys,
        "ids",
        "size_class",
        "lane",
        (F.shiftleft("lane", LANE_SHIFT) + sequence_index).alias("sequence_id"),
        (F.col("before") - F.min("before").over(sequence_window)).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids`` and unpadded ``ids``.

    No additional shuffle is needed when applied directly to the output of ``pack_documents``.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("lane", "sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        token_ids.alias("ids"),
    )
