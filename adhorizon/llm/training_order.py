"""Write and read packed sequences as binary shards in training order.

A keyed Feistel network with cycle-walking (Black and Rogaway, CT-RSA 2002) permutes the sequence
indices, so each worker computes its sequences' global slots without a sort or a lookup table.
Each slot range maps to one partition and one file. Records are fixed-size, so every slot has a
known file and byte offset, and a reader needs only a slot number to resume.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from adhorizon.llm.frames import STAGING_WRITE_CONF, stage_to_storage
from adhorizon.llm.packing import (
    LANE_SHIFT,
    Packing,
    assemble_sequences,
    pack_documents,
)
from adhorizon.llm.tokens import Encoder
from adhorizon.runtime import configured
from adhorizon.sources import files

MANIFEST_FILE = "manifest.json"
# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def feistel_slots(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` to slots using the permutation of ``range(count)`` determined by ``key``.

    Eight rounds permute the smallest domain of even bit width that covers ``count`` values. Out-of-range
    results are permuted again until they are in range, which takes fewer than four iterations on average.
    """
    half_bits = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    slots = indices.astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            mixed = right + round_key
            for multiplier in MIX_MULTIPLIERS:
                mixed = (mixed ^ (mixed >> np.uint64(30))) * multiplier
            left, right = right, left ^ (mixed >> (np.uint64(64) - half_bits))
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Manifest metadata that a reader needs to locate the record for any slot."""

    n_sequences: int
    sequence_length: int
    shard_sequences: int
    id_bytes: int
    pad_id: int
    key: str

    @property
    def stride(self) -> int:
        """The record size in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)


def shard_path(directory: str, shard: int) -> str:
    """Return the path of the shard file that starts at slot ``shard * shard_sequences``."""
    return f"{directory}/shard-{shard:08d}.bin"


def _with_slots(sequences: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Add ``slot`` and count the sequences. Collects one count per lane to the driver, at most ``MAX_LANES``."""
    lane_counts = (
        sequences.groupBy(F.shiftright("sequence_id", LANE_SHIFT).alias("lane"))
        .count()
        .toArrow()
    )
    lane_sizes = np.bincount(
        lane_counts["lane"].to_numpy(), lane_counts["count"].to_numpy()
    ).astype(np.int64)
    n_sequences = int(lane_sizes.sum())
    lane_offsets = sequences.sparkSession.sparkContext.broadcast(
        np.cumsum(lane_sizes) - lane_sizes
    )

    @F.arrow_udf("bigint")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        lane, index_in_lane = np.divmod(sequence_ids.to_numpy(), 1 << LANE_SHIFT)
        return pa.array(
            feistel_slots(lane_offsets.value[lane] + index_in_lane, n_sequences, key)
        )

    return (
        sequences.withColumn("slot", compute_slots.asNondeterministic()("sequence_id")),
        n_sequences,
    )


def _write_shard(
    address: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a shard file and yield its index rows. Task retries are idempotent."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, directory = FileSystem.from_uri(address)
    path = shard_path(directory, first_batch["shard"][0].as_py())
    temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
    padding = layout.pad_id.to_bytes(layout.id_bytes, "little") * layout.sequence_length
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        for batch in chain([first_batch], batches):
            checksums = []
            for ids in batch["ids"]:
                record = (ids.as_py() + padding)[: layout.stride]
                stream.write(record)
                checksums.append(zlib.crc32(record))
            yield batch.drop_columns("ids").append_column(
                "record_crc32", pa.array(checksums, pa.int64())
            )
    fs.move(temp_path, path)


def write_training_shards(
    docs: DataFrame,
    output_dir: str,
    encoder: Encoder,
    key: str,
    packing: Packing = Packing(),
    shard_sequences: int = 4096,
    pad_id: int = 0,
    passes: int = 2,
) -> DataFrame:
    """Pack ``docs``, permute the sequences using ``key`` and write them to ``output_dir`` on shared storage.

    Returns the index, which is also stored there: one row per sequence with ``slot``, ``shard``,
    ``byte_offset``, ``sequence_id``, ``n_tokens`` before padding, ``doc_ids`` and ``record_crc32``.
    The manifest is written last and marks the output as complete. Shards are written in ``passes``
    batches, so only one batch's share of the corpus is held in shuffle files at a time.

    Input rows are handled as in ``pack_documents``; empty input produces a manifest with no shards. The
    same documents and key produce identical bytes. Raises ``FileExistsError`` if ``output_dir`` exists.
    """
    spark = docs.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} exists; training shards are written to a new folder."
        )
    sequences, n_sequences = _with_slots(
        stage_to_storage(
            assemble_sequences(pack_documents(docs, encoder, packing)), "sequences"
        ),
        key,
    )
    layout = ShardLayout(
        n_sequences, packing.capacity, shard_sequences, encoder.id_bytes, pad_id, key
    )
    sharded_df = sequences.selectExpr(
        "slot",
        f"slot div {shard_sequences} AS shard",
        f"slot % {shard_sequences} * {layout.stride} AS byte_offset",
        "* EXCEPT (slot)",
    )
    index_schema = sharded_df.drop("ids").schema.add("record_crc32", LongType())
    write_partition = partial(_write_shard, files.to_uri(spark, output_dir), layout)
    n_shards = max(layout.n_shards, 1)
    shards_per_pass = -(-n_shards // passes)
    for first_shard in range(0, n_shards, shards_per_pass):
        partition_id = (F.col("shard") - first_shard).cast("int")
        pass_df = sharded_df.filter(
            partition_id.between(0, shards_per_pass - 1)
        ).repartitionById(shards_per_pass, partition_id)
        with configured(spark, STAGING_WRITE_CONF):
            pass_df.sortWithinPartitions("slot").mapInArrow(
                write_partition, index_schema
            ).write.mode("append").parquet(f"{output_dir}/index")
    files.create_text(
        spark, f"{output_dir}/{MANIFEST_FILE}", json.dumps(asdict(layout), indent=2)
    )
    return spark.read.schema(index_schema).parquet(f"{output_dir}/index")


def read_training_shards(address: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order, starting at ``first_slot``. Does not require Spark.

    ``address`` is a URI or an absolute path. Raises ``ValueError`` if a shard has the wrong size,
    since every later sequence would shift to a different slot.
    """
    fs, directory = FileSystem.from_uri(address)
    with fs.open_input_stream(f"{directory}/{MANIFEST_FILE}") as stream:
        layout = ShardLayout(**json.load(stream))
    first_shard, record_offset = divmod(
        min(first_slot, layout.n_sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(shard_path(directory, shard)) as stream:
            expected_size = layout.stride * min(
                layout.shard_sequences,
                layout.n_sequences - shard * layout.shard_sequences,
            )
            if stream.size() != expected_size:
                raise ValueError(
                    f"{shard_path(directory, shard)} has {stream.size()} bytes instead of {expected_size}."
                )
            stream.seek(record_offset * layout.stride if shard == first_shard else 0)
            while record := stream.read(layout.stride):
                yield np.frombuffer(record, f"<u{layout.id_bytes}")
