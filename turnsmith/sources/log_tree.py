"""Read a directory tree of chat logs into a DataFrame of files."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith.sources.file_tree import (
    CHUNK_BYTES,
    split_large_files,
    list_files,
    read_bytes,
    read_chunks,
    sum_preceding_chunks,
)

_LINE_END_PATTERN = re.compile(rb"\r?\n|\r(?=[^\n])")
_LOOKAHEAD_BYTES = 64 << 10


def read_log_tree(
    spark: SparkSession, root: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read every file under ``root``, regardless of name; see ``read_listed_logs``."""
    return read_listed_logs(list_files(spark, root), root, piece_bytes)


def read_listed_logs(
    listing: DataFrame, root: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the files in a listing of ``root`` as ``file_path``, ``first_line`` and ``file_bytes``.

    Files larger than ``piece_bytes`` are chunked at line boundaries, with one row per chunk.
    """
    listing = listing.withColumn("first_line", F.lit(0).cast("long"))
    chunks = split_large_files(
        listing, root, piece_bytes, _count_lines, _assign_line_numbers
    )
    return read_chunks(chunks, root, _read_lines).select(
        "file_path", "first_line", "file_bytes"
    )


def _assign_line_numbers(scanned: DataFrame) -> DataFrame:
    numbered = scanned.withColumn("first_line", sum_preceding_chunks(F.col("found")[0]))
    # If a file has no line terminators, the first chunk covers the whole file, so drop the others.
    return numbered.filter((F.col("start") == 0) | (F.col("first_line") > 0))


def _count_lines(file: pa.NativeFile, start: int, end: int) -> list[int]:
    content = _read_lines(file, start, end)
    return [content.count(b"\n") + content.count(b"\r") - content.count(b"\r\n")]


def _read_lines(file: pa.NativeFile, start: int, end: int) -> bytes:
    return read_bytes(
        file, _find_next_line_start(file, start), _find_next_line_start(file, end)
    )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Advance a chunk boundary to just after the next line terminator, without splitting a CRLF."""
    while 0 < offset < file.size():
        if line_end := _LINE_END_PATTERN.search(
            file.read_at(_LOOKAHEAD_BYTES + 1, offset)
        ):
            return offset + line_end.end()
        offset += _LOOKAHEAD_BYTES
    return min(offset, file.size())
