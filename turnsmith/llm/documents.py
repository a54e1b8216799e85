"""Shared helpers for document operators: word patterns, document keys and filtering by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.operators.columns import unused_name
from turnsmith.operators.joins import join_sparse_keys
from turnsmith.operators.ordered import first_n_per_group
from turnsmith.scratch import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

KEY = "doc_key"
"""Name of the operator output column that holds ``document_key``."""

_LAST_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def to_valid_utf8(column: str = "text") -> Column:
    """Make a column safe to decode in Python: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key(*extra_columns: str) -> Column:
    """Build a key that identifies a row even when ids are null or duplicated. Keys sort by id, nulls last.

    Rows with the same key have the same id, text and values in ``extra_columns``.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    extra_hash_inputs = [F.to_json(F.struct(*extra_columns))] if extra_columns else []
    return F.struct(
        doc_id.alias("id"),
        F.xxhash64(text_or_empty(), *extra_hash_inputs).alias("content"),
    )


def semi_join_documents(
    docs: DataFrame, keys: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the rows whose ``document_key`` is in the ``doc_key`` column of ``keys``."""
    return _filter_by_key(docs, keys, extra_columns, "left_semi")


def anti_join_documents(
    docs: DataFrame, keys: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the rows whose ``document_key`` is not in the ``doc_key`` column of ``keys``."""
    return _filter_by_key(docs, keys, extra_columns, "left_anti")


def keep_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, given every row's ``doc_key``, ``group_size`` and ``kept``.

    A representative that occurs more than once is deduplicated to a single row.
    """
    key_counts = groups.filter("group_size > 1").groupBy(KEY, "kept").count()
    duplicate_keys = materialize(key_counts.filter("NOT kept OR count > 1"), "surplus")
    unique_docs = anti_join_documents(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    rank_col = unused_name(docs, "place")
    deduped = first_n_per_group(
        semi_join_documents(docs, repeated_keys),
        [document_key()],
        [F.to_json(F.struct("*"))],
        1,
        rank_col,
    )
    return unique_docs.union(deduped.drop(rank_col))


def _filter_by_key(
    docs: DataFrame, keys: DataFrame, extra_columns: tuple[str, ...], how: str
) -> DataFrame:
    join_key = unused_name(docs, KEY)
    keyed = docs.withColumn(join_key, document_key(*extra_columns))
    return join_sparse_keys(
        keyed, keys.select(F.col(KEY).alias(join_key)), [join_key], how
    ).drop(join_key)
