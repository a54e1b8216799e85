"""Track the last N items per key in Spark's state store.

Transferring a group's state to Python takes milliseconds, however small it is. To amortize that overhead,
keys are hashed into buckets, and all keys in a bucket share one compressed state value.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from turnsmith.operators.columns import with_columns_once

STATE_BUCKETS = 4096
"""Fewer buckets suit large batches; more suit small ones. Must not change for an existing checkpoint."""

_MIN_LONG = -(2**63)
_HEX_DIGITS = 16
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Each entry is one line: a lexicographically sortable hex key followed by the item as JSON.
_PREAGGREGATED_SCHEMA = "bucket bigint, key_json string, n_seen bigint, entries string"
_STATE_UPDATE_SCHEMA = "key_json string, n_seen bigint, kept string, before string"


def keep_last_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column],
    item: Column,
    n: int,
    num_buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Track the last ``n`` items per key, emitting one row per key in each micro-batch (``update`` mode).

    ``kept`` holds the ``item`` structs of the key's last ``n`` rows so far, sorted by the integer ``order_cols``.
    ``before`` is its value prior to this batch, and ``n_seen`` is the key's cumulative row count. Each batch
    accesses only the buckets of its own keys and is pre-aggregated before the shuffle to limit skew.
    """
    key_type = df.select(*key_cols).schema
    item_type = df.select(item).schema[0].dataType
    entries_df = df.select(
        F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)).alias("bucket"),
        F.to_json(F.struct(*key_cols), _JSON_OPTIONS).alias("key_json"),
        F.concat(
            *map(_encode_sort_key, order_cols), F.to_json(item, _JSON_OPTIONS)
        ).alias("entry"),
    )
    bucket_groups = entries_df.mapInArrow(
        partial(_preaggregate_batches, n), _PREAGGREGATED_SCHEMA
    ).groupBy("bucket")

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_by_key = json.loads(zlib.decompress(*state.get)) if state.exists else {}
        previous_by_key = {}
        for pdf in pdf_iter:
            for _, key_json, n_new, new_entries in pdf.to_numpy().tolist():
                n_seen, old_entries = state_by_key.get(key_json, (0, ""))
                previous_by_key.setdefault(key_json, old_entries)
                state_by_key[key_json] = n_seen + n_new, _merge_last_n(
                    [old_entries, new_entries], n
                )
        state.update(
            (zlib.compress(json.dumps(state_by_key).encode(), zlib.Z_BEST_SPEED),)
        )
        updates = [
            (key_json, *state_by_key[key_json], old_entries)
            for key_json, old_entries in previous_by_key.items()
        ]
        yield pd.DataFrame(updates, columns=["key_json", "n_seen", "kept", "before"])

    def parse_items(col_name: str) -> Column:
        lines = F.array_remove(F.split(col_name, "\n"), "")
        json_start = F.lit(_HEX_DIGITS * len(order_cols) + 1)
        return F.transform(
            lines,
            lambda line: F.from_json(
                F.substr(line, json_start), item_type, _JSON_OPTIONS
            ),
        )

    updates_df = bucket_groups.applyInPandasWithState(
        update_state,
        _STATE_UPDATE_SCHEMA,
        "keys binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed_df = with_columns_once(
        updates_df,
        {
            "key": F.from_json("key_json", key_type, _JSON_OPTIONS),
            "kept": parse_items("kept"),
        },
    )
    return parsed_df.select(
        "key.*", "n_seen", "kept", parse_items("before").alias("before")
    )


def _encode_sort_key(number: Column) -> Column:
    """Encode an integer as a fixed-width hex string that preserves sort order, with nulls first."""
    unsigned = F.coalesce(number.cast("long"), F.lit(_MIN_LONG)).bitwiseXOR(
        F.lit(_MIN_LONG)
    )
    return F.lpad(F.hex(unsigned), _HEX_DIGITS, "0")


def _merge_last_n(entry_blocks: list[str], n: int) -> str:
    return "\n".join(
        sorted(
            [entry for block in entry_blocks if block for entry in block.split("\n")]
        )[-n:]
    )


def _preaggregate_batches(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries_by_key, last_index_by_key = defaultdict(list), {}
        for row_index, (*key, entry) in enumerate(zip(*batch.to_pydict().values())):
            entries_by_key[tuple(key)].append(entry)
            last_index_by_key[tuple(key)] = row_index
        yield (
            batch.drop_columns("entry")
            .take(pa.array(last_index_by_key.values(), pa.int64()))
            .append_column(
                "n_seen", pa.array(map(len, entries_by_key.values()), pa.int64())
            )
            .append_column(
                "entries",
                pa.array(
                    [_merge_last_n(entries, n) for entries in entries_by_key.values()],
                    pa.string(),
                ),
            )
        )
