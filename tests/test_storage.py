"""Tests for versioned table upserts and scratch directories."""

from types import SimpleNamespace

import pytest

from tests.helpers import assert_same_rows, create_df, session_settings
from turnsmith import scratch, storage
from turnsmith.operators import joins
from turnsmith.sources.upserts import GroupedTable, KeyedTable

SCHEMA = "key string, value int"


@pytest.mark.parametrize("changes_per_snapshot", [2, 32])
def test_upsert_keeps_latest_row_per_key(spark, tmp_path, changes_per_snapshot):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], changes_per_snapshot=changes_per_snapshot
    )
    assert table.read().isEmpty()
    for version, rows in enumerate(
        [[("a", 1), ("b", 1)], [("b", 2)], [], [("a", 4), ("c", 4)], [("c", 5)]]
    ):
        table.upsert(version, create_df(spark, rows, SCHEMA))
    table.upsert(4, create_df(spark, [("replayed", 0)], SCHEMA))

    assert_same_rows(table.read(), [("a", 4), ("b", 2), ("c", 5)])
    assert_same_rows(table.read(before=3), [("a", 1), ("b", 2)])
    assert_same_rows(
        table.read(keys=create_df(spark, zip("bz"), "key string")), [("b", 2)]
    )
    assert (tmp_path / "snapshot").exists() == (changes_per_snapshot == 2)


@pytest.mark.parametrize("changes_per_snapshot", [2, 32])
def test_replace_overwrites_entire_groups(spark, tmp_path, changes_per_snapshot):
    base_path = str(tmp_path / "base")
    create_df(
        spark, [("a", 0), ("a", 0), ("b", 0), ("c", 0), ("c", 0)], SCHEMA
    ).write.parquet(base_path)
    table = GroupedTable(
        spark,
        str(tmp_path / "changes"),
        SCHEMA,
        ["key"],
        base_path,
        changes_per_snapshot,
    )
    for keys, rows in [
        ("abd", [("a", 1), ("d", 1), ("d", 2)]),
        ("d", []),
        ("be", [("b", 3), ("e", 3), ("e", 3)]),
    ]:
        table.replace(
            table.next_version(),
            create_df(spark, zip(keys), "key string"),
            create_df(spark, rows, SCHEMA),
        )

    assert_same_rows(
        table.read(), [("a", 1), ("b", 3), ("c", 0), ("c", 0), ("e", 3), ("e", 3)]
    )
    assert_same_rows(
        table.read(before=1), [("a", 1), ("c", 0), ("c", 0), ("d", 1), ("d", 2)]
    )


def test_only_replaced_groups_are_joined_above_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    table = GroupedTable(spark, str(tmp_path), SCHEMA, ["key"])
    screen_by_keys = joins.screen_by_keys
    candidate_counts = []
    for version, key_range in enumerate(
        [range(500), range(497, 1000), range(499, 501)]
    ):
        df = create_df(spark, [(str(n), version) for n in key_range], SCHEMA)
        table.replace(version, df, df)

    def screen_and_count(*args):
        result = screen_by_keys(*args)
        candidate_counts.append(result.candidates.count())
        return result

    monkeypatch.setattr(joins, "screen_by_keys", screen_and_count)
    monkeypatch.setattr(joins.join_sparse_keys, "__defaults__", (0,))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            table.read(),
            [(str(n), 2 if n in (499, 500) else int(n >= 497)) for n in range(1000)],
        )
    assert candidate_counts == [5]


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    old_writer, new_writer = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], changes_per_snapshot=2)
        for _ in range(2)
    )
    for version in range(8):
        (new_writer if version else old_writer).upsert(
            version, create_df(spark, [(f"key {version}", version)], SCHEMA)
        )
    assert new_writer.read().count() == 8
    assert storage.list_names(spark, f"{tmp_path}/finished/rows") == [
        "0",
        "5",
        "6",
        "7",
    ]
    assert storage.list_names(spark, f"{tmp_path}/snapshot") == [
        "version=5",
        "version=7",
    ]


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    base_path = str(tmp_path / "base")
    spark.range(20_000).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    ).write.parquet(base_path)
    table = KeyedTable(
        spark,
        str(tmp_path / "changes"),
        SCHEMA,
        ["key"],
        base_path,
        changes_per_snapshot=1,
    )
    table.upsert(0, create_df(spark, [("new", 1)], SCHEMA))
    assert table.read().count() == 20_001
    assert not (tmp_path / "changes/snapshot").exists()


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = scratch.create_scratch_dir(spark, "outer")
    with scratch.scratch_scope(spark):
        inner_dir = scratch.create_scratch_dir(spark, "inner")
    assert storage.exists(spark, outer_dir) and not storage.exists(spark, inner_dir)


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    shared_dir = storage.resolve_arrow_path(
        storage.qualify_path(spark, scratch.get_shared_dir(spark))
    )[1]
    assert materialized_df.count() == 3
    assert all(shared_dir in uri for uri in materialized_df.inputFiles())


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_create_temp_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.create_temp_dir(spark, str(tmp_path))
