"""Tests that writing a split scans only that split's partition."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import physical_plan, session_settings
from turnsmith.plans.maintain_splits import append_new_pairs, write_and_verify_splits
from turnsmith.plans.prepare_pairs import prepare_pair_splits
from turnsmith.schemas import SPLITS
from turnsmith.sources import splits
from turnsmith.sources.tables import load_table, table_path


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each split at its most recent write."""
    write_splits, plans = splits.write_splits, {}

    def capture_plans_and_write(df, root, counts, *args, **kwargs):
        plans.update(
            {
                split: physical_plan(df.filter(F.col("split") == split), "formatted")
                for split in counts
            }
        )
        write_splits(df, root, counts, *args, **kwargs)

    monkeypatch.setattr(splits, "write_splits", capture_plans_and_write)
    return plans


def assert_partition_pruning(plans):
    for split in SPLITS:
        (filters,) = [
            line
            for line in plans[split].splitlines()
            if line.startswith("PartitionFilters")
        ]
        assert f"= {split})" in filters
        assert "InMemoryRelation" not in plans[split]


def test_prepare_prunes_partitions_by_split(
    spark, awkward_dir, tmp_path, written_plans
):
    assert prepare_pair_splits(
        spark, table_path(awkward_dir, "utterances"), str(tmp_path)
    ).verified
    assert_partition_pruning(written_plans)


def test_append_prunes_partitions_by_split(
    spark, awkward_dir, sample_dir, tmp_path, written_plans
):
    write_and_verify_splits(
        load_table(spark, awkward_dir, "pair_splits"), str(tmp_path)
    )
    assert not append_new_pairs(
        load_table(spark, sample_dir, "utterances"), str(tmp_path)
    ).isEmpty()
    assert_partition_pruning(written_plans)


@pytest.mark.parametrize(("parts", "scan_bytes"), [(12, "1m"), (2, "1m"), (2, "1k")])
def test_staged_split_file_count_is_independent_of_scan_partitioning(
    spark, tmp_path, parts, scan_bytes
):
    df = spark.range(2_000, numPartitions=parts).selectExpr(
        "md5(string(id)) AS context", "'val' AS split"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": scan_bytes}):
        splits.write_splits(
            splits.stage_splits(df), str(tmp_path), {"val": 2_000}, staged=True
        )
    assert len(list((tmp_path / "val").glob("*.parquet"))) == 8
    assert sorted(spark.read.parquet(str(tmp_path / "val")).collect()) == sorted(
        df.drop("split").collect()
    )
