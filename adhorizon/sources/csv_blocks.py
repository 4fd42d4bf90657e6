"""Read CSV files of any size in parallel by splitting them into blocks.

Records are assigned to blocks by start offset. If quoted fields may contain line breaks, a first pass counts
the quotes in each block: a block starts inside a quoted field if and only if an odd number of quotes precedes it.
"""

import codecs
import io
from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.runtime import register_pickle_by_value, repartition_by_keys
from adhorizon.sources import uploads
from adhorizon.sources.task_files import (
    FILE_ACCESS_ERRORS,
    FileLocator,
    flat_map_rows,
    open_file,
)

register_pickle_by_value(__name__)

PART_RECORDS = 200
# Records longer than this are assumed to result from an unclosed quote.
MAX_RECORD_BYTES = 32 << 20
_MALFORMED_RECORD = b'"'


def _iter_records(
    file: io.BufferedReader, offset: int, in_quotes: bool, multi_line: bool
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(byte offset, record)`` pairs starting at ``offset``, including empty records."""
    file.seek(offset)
    record = bytearray()
    while line := file.readline(MAX_RECORD_BYTES + 1):
        record += line
        in_quotes ^= multi_line and line.count(b'"') % 2 == 1
        if len(record) > MAX_RECORD_BYTES:
            break
        if not in_quotes:
            yield offset, bytes(
                record[:-2] if record.endswith(b"\r\n") else record.removesuffix(b"\n")
            )
            offset, record = offset + len(record), bytearray()
    if record:
        yield offset, _MALFORMED_RECORD


def _count_quotes(locate: FileLocator, block: dict) -> Iterator[dict]:
    try:
        with open_file(locate, block) as file:
            file.seek(block["block"])
            yield {
                "n_quotes": file.read(block["block_end"] - block["block"]).count(b'"')
            }
    except FILE_ACCESS_ERRORS:
        yield {"n_quotes": 0}


def _read_block(multi_line: bool, locate: FileLocator, block: dict) -> Iterator[dict]:
    try:
        file = open_file(locate, block)
    except FILE_ACCESS_ERRORS:
        yield {"index": 0, "lines": None}
        return
    with file:
        bom_length = (
            len(codecs.BOM_UTF8) if file.peek().startswith(codecs.BOM_UTF8) else 0
        )
        header_offset, header = next(
            (
                entry
                for entry in _iter_records(file, bom_length, False, multi_line)
                if entry[1]
            ),
            (0, None),
        )
        if block["block"] == 0:
            yield {"index": 0, "lines": [header] if header else []}
        # Skip the record containing this block's first byte; it belongs to the previous block.
        records = islice(
            _iter_records(file, block["block"], block["in_quotes"], multi_line), 1, None
        )
        block_records = takewhile(lambda entry: entry[0] <= block["block_end"], records)
        for part_index, part in enumerate(
            batched(
                (
                    line
                    for offset, line in block_records
                    if line and offset > header_offset
                ),
                PART_RECORDS,
            )
        ):
            yield {"index": part_index * PART_RECORDS, "lines": [header, *part]}


def read_parts(files_df: DataFrame, multi_line: bool = False) -> DataFrame:
    """Split the listed files into self-contained parts whose ``lines`` hold the header and a batch of records.

    Sorting by ``block`` and ``index`` (the position of the part's first record in its block) restores file order.
    Every file yields at least one part; ``lines`` is empty if it has no header, and null if it cannot be opened.
    """
    block_size = uploads.BLOCK_BYTES
    block_offsets = F.explode(
        F.expr(f"sequence(0, greatest(size - 1, 0), {block_size})")
    )
    blocks = files_df.select("file_id", "root", "path", block_offsets.alias("block"))
    blocks = repartition_by_keys(
        blocks.withColumn("block_end", F.col("block") + block_size), "file_id", "block"
    )
    if multi_line:
        n_preceding_quotes = F.sum("n_quotes").over(
            Window.partitionBy("file_id").orderBy("block")
        ) - F.col("n_quotes")
        quote_counts = flat_map_rows(blocks, _count_quotes, "n_quotes bigint")
        blocks = repartition_by_keys(
            quote_counts.withColumn("in_quotes", n_preceding_quotes % 2 == 1),
            "file_id",
            "block",
        )
    else:
        blocks = blocks.withColumn("in_quotes", F.lit(False))
    parts = flat_map_rows(
        blocks, partial(_read_block, multi_line), "index bigint, lines array<binary>"
    )
    decoded_lines = F.transform(
        "lines", lambda line: F.make_valid_utf8(line.cast("string"))
    )
    return parts.select("file_id", "block", "index", decoded_lines.alias("lines"))
