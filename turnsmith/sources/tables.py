"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from turnsmith import schemas, storage

_MIN_BYTES_PER_TASK = 96 << 10
_BYTES_PER_ROW_GROUP = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return storage.join_path(data_dir, f"{name}.parquet")


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Load the table ``name`` from ``data_dir`` using its schema in ``schemas.TABLES``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name], spread)


def read_table(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory.

    Set ``spread`` before expensive per-row work to repartition a table that has fewer row groups
    than the cluster has cores. Larger tables are never shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if not spread or len(files := df.inputFiles()) >= parallelism:
        return df
    total_bytes = sum(storage.size_in_bytes(spark, unquote(uri)) for uri in files)
    n_partitions = min(parallelism, total_bytes // _MIN_BYTES_PER_TASK)
    if n_partitions <= len(files) or total_bytes >= parallelism * _BYTES_PER_ROW_GROUP:
        return df
    return df.repartition(n_partitions)


def read_validated_table(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read a user-supplied path with ``read_table``, raising on missing columns instead of reading them as null."""
    df = read_table(spark, path, schema, spread)
    require_columns(path, spark.read.parquet(path).columns, df.columns)
    return df


def require_columns(
    path: str, actual_columns: Sequence[str], required_columns: Sequence[str]
) -> None:
    """Raise ``ValueError`` if the table at ``path`` is missing any of ``required_columns``."""
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise ValueError(f"The table {path} lacks the columns {missing}")


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    storage.require_safe_overwrite(rows.sparkSession, path)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
