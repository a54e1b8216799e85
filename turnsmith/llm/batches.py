"""Rebatch a task's Arrow data so that memory usage is independent of partition size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20


def slices_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Yield slices with about ``max_bytes`` of a non-null string column. Oversized values are not split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < batch.num_rows:
            limit = max_bytes + (end_offsets[start - 1] if start else 0)
            stop = max(
                start + 1, int(np.searchsorted(end_offsets, limit, side="right"))
            )
            yield batch.slice(start, stop - start)
            start = stop


def group_aligned_batches(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1 << 16
) -> Iterator[pa.Table]:
    """Yield tables of about ``min_rows`` rows, split only at key boundaries. Input must be sorted by a numeric key."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows < min_rows:
            continue
        table = pa.Table.from_batches(buffer)
        keys = table[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield table.slice(0, last_group_start)
            buffer = table.slice(last_group_start).to_batches()
            n_rows = n_rows - last_group_start
    if n_rows:
        yield pa.Table.from_batches(buffer)


def utf8_values(strings: pa.Array) -> list[bytes]:
    """Return strings as UTF-8 bytes, on which ``split`` and ``lower`` handle only ASCII whitespace and A-Z."""
    return strings.cast(pa.large_binary()).to_pylist()
