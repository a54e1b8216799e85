"""Helpers for building constant arrays and rows as single expressions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType


def array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build a constant array. Unlike ``F.array``, it is a single plan node regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def string_array(values: Iterable[str]) -> Column:
    """Build a constant array of strings."""
    return array_literal(values, StringType())


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small constant DataFrame. Unlike ``createDataFrame``, it needs no Python worker to scan."""
    row_type = StructType.fromDDL(schema)
    records = (dict(zip(row_type.names, row)) for row in rows)
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(records, row_type))
    )
