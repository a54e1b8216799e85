"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df
from turnsmith.llm.queries import TABLES

SYLLABLES = (
    "an ble ed en er ha he in ing ly nd nt on or ou re sh st th ti tion wh".split()
)

# Names that collide with the operators' internal columns, plus some that need special quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc_key _doc_key DOC_KEY_ place plan epoch lot source_key numbers lines kept group_size hash content root "
    "fingerprint point origin count rank slots shard a.b"
).split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate deterministic text from random pseudo-words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = (
            rng.choice([". ", ". ", ".\n"])
            if i % 12 == 11
            else rng.choice([", ", *[" "] * 9])
        )
        parts.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(parts).strip()


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, generate_text(1), "en", "web"),
    (4, generate_text(1), "en", "web"),
    (5, generate_text(1).replace(" ", " \t"), None, "books"),
    (6, generate_text(1).upper(), "en", "books"),
    (7, generate_text(2), "en", "web"),
    (7, generate_text(3), "de", "web"),
    (None, generate_text(2), "en", "web"),
    (None, generate_text(4), "en", "web"),
    (-8, "One", "en", "web"),
    (9, "Two WORDS", "en", "web"),
    (10, "ÉCOLE école İ \U0001f427\u00a0penguin\x00 a\x1fb\u2028c END", "fr", "books"),
    (2**62, generate_text(5, 70_000), "en", "books"),
    (12, "x" * 200_000, "en", "web"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return create_df(spark, full_rows, TABLES["documents"]).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns passed through unchanged, then return the rows without them."""
    extra_cols = slice(5, 5 + len(CONFLICTING_COLUMN_NAMES))
    assert df.columns[: extra_cols.stop] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMN_NAMES,
    ]
    rows = df.collect()
    assert all(list(row[extra_cols]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return [row[:4] + row[extra_cols.stop :] for row in rows]


def min_doc_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(sql).fetchall()
