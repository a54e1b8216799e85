"""Distribute model or tokenizer parameters to executor tasks."""

from collections.abc import Callable

from pyarrow import parquet
from pyspark.sql import DataFrame

from turnsmith.scratch import create_scratch_dir
from turnsmith.storage import resolve_arrow_path, qualify_path

MAX_BROADCAST_ROWS = 300_000


def distribute_rows(
    df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> Callable[[], list[tuple]]:
    """Return a function that any task can call to load the rows of ``df``.

    Tables of up to ``max_broadcast_rows`` rows are broadcast. Larger tables are written to the shared
    scratch directory instead, and each task loads them from there like a model weights file.
    """
    spark = df.sparkSession
    rows = df.take(max_broadcast_rows + 1)
    if len(rows) <= max_broadcast_rows:
        broadcast_rows = spark.sparkContext.broadcast([tuple(row) for row in rows])
        return lambda: broadcast_rows.value

    uri = qualify_path(spark, create_scratch_dir(spark, "parameters"))
    df.write.parquet(uri, mode="append")

    def load_rows() -> list[tuple]:
        filesystem, path = resolve_arrow_path(uri)
        return list(
            zip(*parquet.read_table(path, filesystem=filesystem).to_pydict().values())
        )

    return load_rows
