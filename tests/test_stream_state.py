"""Keeping the last items of each key in a stream. All rows here are made up for the tests."""

import random

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tests.helpers import arrow_table, assert_same_rows
from turnsmith.streaming.state import keep_last_n_per_key

SCHEMA = "name string, rank bigint, text string"


@pytest.mark.parametrize("buckets", [1, 8])
def test_bucketed_state_keeps_last_n_items_per_key(spark, tmp_path, buckets):
    rng, inbox, seen_rows, batches = random.Random(3), tmp_path / "inbox", [], []
    names = [None, "", 'a "b"\né', *map(str, range(100))]
    ranks = [None, 1 - 2**63, -17, -1, 0, 9, 10, 16, 2**63 - 1]

    def get_last_texts(rows, name):
        key_rows = sorted(
            (rank is not None, rank, text) for key, rank, text in rows if key == name
        )
        return [text for *_, text in key_rows[-2:]]

    inbox.mkdir()
    stream_df = spark.readStream.schema(SCHEMA).parquet(str(inbox))
    latest_df = keep_last_n_per_key(
        stream_df, ["name"], [F.col("rank")], F.struct("text"), 2, buckets
    )
    writer = latest_df.select(
        "name", "n_seen", "kept.text", "before.text"
    ).writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch, _: batches.append(batch.collect())
    ).trigger(availableNow=True)
    for batch_id in range(2):
        new_rows = [
            (rng.choice(names), rng.choice(ranks), f"line\n{rng.randrange(10)}")
            for _ in range(300)
        ]
        new_rows += [(name, 1, "odd") for name in names[:3]]
        parquet.write_table(
            arrow_table(new_rows, SCHEMA), inbox / f"{batch_id}.parquet"
        )
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.awaitTermination()
        prev_rows, seen_rows = seen_rows, seen_rows + new_rows
        expected = [
            (
                name,
                sum(row[0] == name for row in seen_rows),
                get_last_texts(seen_rows, name),
                get_last_texts(prev_rows, name),
            )
            for name in {row[0] for row in new_rows}
        ]
        assert_same_rows(batches[batch_id], expected)
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == buckets
