"""Helpers for building small test tables and comparing results."""

import csv
import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from turnsmith import schemas
from turnsmith.functions import chat

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = dict(field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in parquet.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def write_files(root: Path, files: Iterable[Sequence]) -> str:
    """Write (path, content) rows as files under root. Null content creates a symlink to the null device."""
    for name, content, *_ in files:
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if content is None:
            path.symlink_to(os.devnull)
        else:
            path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def read_exported_texts(root: Path) -> dict[str, list[str]]:
    """Read each split's exported texts in file order using the standard CSV reader."""
    texts: dict[str, list[str]] = {}
    for path in sorted(root.glob("split=*/*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            split = path.parent.name.removeprefix("split=")
            texts.setdefault(split, []).extend(
                record["full_text"] for record in csv.DictReader(file)
            )
    return texts


def render_messages(*messages: str) -> str:
    """Render messages as a chat with alternating user and assistant turns."""
    headers = (chat.USER_HEADER, chat.ASSISTANT_HEADER)
    blocks = (
        f"{headers[i % 2]}\n\n{message}{chat.EOT}" for i, message in enumerate(messages)
    )
    return (
        f"{chat.BOS}{chat.SYSTEM_HEADER}\n\n{chat.SYSTEM_PROMPT}{chat.EOT}"
        + "".join(blocks)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates, with a relative float tolerance of 1e-9."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in schemas.TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(sql))


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, (row.values() for row in expected.to_pylist()))


def expected_sample_positions(splits: Iterable[str]) -> list[tuple[str, int]]:
    """Return the expected (split, sample_pos) pairs under the default caps, given each candidate's split."""
    caps = {"train": 30_000, "val": 3_000, "test": 500}
    return [
        (split, i + 1)
        for split, n in Counter(splits).items()
        for i in range(min(n, caps.get(split, 0)))
    ]


def assert_binomial(count: int, n: int, probability: float) -> None:
    assert (
        abs(count - n * probability)
        <= 5 * math.sqrt(n * probability * (1 - probability)) + 1
    )


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, (int, float)):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
