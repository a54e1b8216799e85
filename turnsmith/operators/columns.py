"""Helpers for naming temporary columns and avoiding re-evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the values instead of recomputing them.

    Predicate pushdown through a projection inlines the column expressions and all their dependencies
    into the filter. A generator blocks this pushdown, even if it yields only one row.
    """
    computed = F.struct(*[column.alias(name) for name, column in columns.items()])
    exploded = df.withColumn("_computed", F.explode_outer(F.array(computed)))
    unpacked = exploded.withColumns(
        {name: F.col("_computed")[name] for name in columns}
    )
    return unpacked.drop("_computed")


def unused_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
