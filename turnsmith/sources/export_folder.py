"""Read a directory of CSV exports, produced by any CSV writer, into a DataFrame of files."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnsmith.operators.exports import CHUNK_COLUMNS, QUOTING_PATTERN
from turnsmith.schemas import SPLITS
from turnsmith.sources.file_tree import (
    CHUNK_BYTES,
    split_large_files,
    list_files,
    read_bytes,
    read_chunks,
    sum_preceding_chunks,
)
from turnsmith.storage import UNCOMMITTED_PATH_PATTERN

_HEADER_PATTERN = re.compile(rf'(?:\r?\n)*+(?>{QUOTING_PATTERN}|[^"\n]++)*+\n'.encode())
_READ_AHEAD_BYTES = 4 << 10


def read_export_folder(
    spark: SparkSession, root: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the CSV files under ``root`` as ``file_path``, ``split``, ``csv_text`` and the ``CHUNK_COLUMNS``.

    Includes every file ending in ``.csv`` (case-insensitive), except uncommitted job output. The split
    comes from the top-level directory (``train`` or ``split=train``) or, for a file directly in ``root``,
    from the file name prefix.

    Files larger than ``piece_bytes`` are chunked at record boundaries, with one row per chunk and the
    header repeated in each. The export operators give the same results for any ``piece_bytes``.
    """
    path = F.col("file_path")
    listing = list_files(spark, root).filter(
        F.lower(path).endswith(".csv") & ~path.rlike(UNCOMMITTED_PATH_PATTERN)
    )
    whole_files = listing.withColumns(
        {"first_record": F.lit(0).cast("long"), "is_cut_off": F.lit(False)}
    )
    chunks = split_large_files(
        whole_files, root, piece_bytes, _scan_quoting, _align_to_record_boundaries
    )
    top_level_dir = F.regexp_extract(path, r"\A(?:split=)?([^/]*)", 1)
    name_prefix = F.regexp_extract(path, rf"\A({'|'.join(SPLITS)}|[^.]*)", 1)
    return read_chunks(chunks, root, _read_chunk_with_header).select(
        "file_path",
        F.when(path.contains("/"), top_level_dir).otherwise(name_prefix).alias("split"),
        F.make_valid_utf8(F.col("file_bytes").cast("string")).alias("csv_text"),
        *CHUNK_COLUMNS,
    )


def _scan_quoting(file: pa.NativeFile, start: int, end: int) -> list[int | None]:
    """Scan a chunk for record boundaries, assuming first that it starts outside quotes, then inside.

    Returns three values per case: whether the chunk ends inside quotes, the number of record
    terminators, and the file offset just after the first terminator (None if there is none).
    """
    prefix = read_bytes(file, max(start - 2, 0), start).rjust(2, b"\n")
    chunk = read_bytes(file, start, end)
    # A run of consecutive quotes belongs to the chunk in which it starts.
    owns_trailing_quotes = chunk.endswith(b'"') and (prefix[1:] + chunk).rstrip(b'"')
    content = np.frombuffer(
        prefix + chunk + (_read_quote_run(file, end) if owns_trailing_quotes else b""),
        np.uint8,
    )
    line_ends = np.flatnonzero(content[2:] == ord("\n"))
    last_byte = content[line_ends + 1]
    second_last_byte = content[line_ends]
    line_ends = line_ends[
        (last_byte != ord("\n"))
        & ((last_byte != ord("\r")) | (second_last_byte != ord("\n")))
    ]
    stats = []
    for starts_in_quotes in (0, 1):
        run_starts, in_quotes = _compute_quote_states(content, starts_in_quotes)
        record_ends = line_ends[
            in_quotes[np.searchsorted(run_starts, line_ends + 2)] == 0
        ]
        stats += [
            int(in_quotes[-1]),
            len(record_ends),
            start + int(record_ends[0]) + 1 if len(record_ends) else None,
        ]
    return stats


def _read_quote_run(file: pa.NativeFile, start: int) -> bytes:
    size = _READ_AHEAD_BYTES
    while len(run := re.match(b'"*', file.read_at(size, start))[0]) == size:
        size *= 2
    return run


def _compute_quote_states(
    content: np.ndarray, starts_in_quotes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of odd-length quote runs and the state (1 = quoted) of each segment they delimit.

    The first two bytes of ``content`` are lookbehind context. An even-length run leaves the state unchanged.
    An odd-length run after a separator opens or closes a quoted field. Any other odd-length run closes a
    field or is literal text, so it always resets the state to unquoted.
    """
    run_starts, run_ends = (
        np.flatnonzero(np.diff(content == ord('"'), prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    run_starts = run_starts[(run_starts >= 2) & ((run_ends - run_starts) % 2 == 1)]
    toggles = np.append(
        starts_in_quotes, np.isin(content[run_starts - 1], list(b",\n"))
    )
    n_toggles = np.cumsum(toggles)
    return (
        run_starts,
        (n_toggles - np.maximum.accumulate(np.where(toggles, 0, n_toggles))) % 2,
    )


def _align_to_record_boundaries(scanned: DataFrame) -> DataFrame:
    stats = F.col("found")
    is_first_chunk = F.col("start") == 0
    is_truncated = F.col("is_cut_off")
    by_file = Window.partitionBy("file_path")
    # Each chunk preserves the quote state, toggles it, or resets it regardless of the incoming state.
    toggles_at_reset = F.max(
        F.when(stats[0] == stats[3], F.col("_toggles")).otherwise(0)
    ).over(by_file.orderBy("start"))
    ends_in_quotes = (F.col("_toggles") + stats[0] - toggles_at_reset) % 2 == 1
    starts_in_quotes = F.lag("_ends_inside", default=False).over(
        by_file.orderBy("start")
    )
    record_stats = F.when(starts_in_quotes, F.slice(stats, 5, 2)).otherwise(
        F.slice(stats, 2, 2)
    )
    n_records = F.col("_own")[0]
    first_record_end = F.col("_own")[1]
    end = F.coalesce(F.lead("start").over(by_file.orderBy("start")), "n_bytes")
    # Later chunks start after their first record terminator, which offsets the header in the preceding count.
    # A file that ends inside quotes is rejected entirely, so none of it needs to be read again.
    return (
        scanned.withColumn("_toggles", sum_preceding_chunks(stats[0]))
        .withColumn("_ends_inside", ends_in_quotes)
        .withColumns(
            {
                "_own": record_stats,
                "is_cut_off": F.max_by("_ends_inside", "start").over(by_file),
            }
        )
        .withColumns(
            {
                "first_record": sum_preceding_chunks(n_records),
                "start": F.when(is_first_chunk, 0).otherwise(first_record_end),
            }
        )
        .filter(is_first_chunk | ((F.col("start") < F.col("n_bytes")) & ~is_truncated))
        .withColumn("end", F.when(is_truncated, 0).otherwise(end))
        .drop("_toggles", "_ends_inside", "_own")
    )


def _read_chunk_with_header(file: pa.NativeFile, start: int, end: int) -> bytes:
    return (_read_header(file, start) if start else b"") + read_bytes(file, start, end)


def _read_header(file: pa.NativeFile, max_header_bytes: int) -> bytes:
    size = _READ_AHEAD_BYTES
    while not (header := _HEADER_PATTERN.match(file.read_at(size, 0))):
        if size >= max_header_bytes:
            raise OSError("A CSV file changed while it was being read")
        size *= 2
    return header[0]
