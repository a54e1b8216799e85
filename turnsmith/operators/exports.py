"""Load CSV exports for training from a table with one row per file: ``file_path``, ``split``, ``csv_text``.

Spark's CSV source applies one header to all files, does not number records and silently accepts a
file truncated inside a quoted field. Exports from mixed sources need per-file headers, record numbers
and truncation checks, so they are parsed with column expressions instead.

A large file may be split into chunks, one per row, each holding the header and complete records. The
table then also has the ``CHUNK_COLUMNS``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.numbers import total
from turnsmith.operators.joins import join_keys
from turnsmith.operators.ordered import with_running_totals
from turnsmith.operators.sampling import value_for_split
from turnsmith.schemas import SPLITS, TEST, TRAIN, VAL
from turnsmith.scratch import materialize

TEXT_COLUMNS = ("full_text", "text")
"""Accepted names for the text column, in order of preference."""

CHUNK_COLUMNS = ("start", "first_record", "n_bytes", "is_cut_off")
"""A chunk's byte offset and first record number, its file's size, and whether that file ends inside quotes."""

CHUNK_KEY = ("file_path", "start")

SUBSET_LIMITS = {TRAIN: 10_000, VAL: 2_000, TEST: None}

QUOTING_PATTERN = r'(?<![^,\n])(?:"[^"]*+")++(?!")|(?<=[^,\n])"'
"""Matches a quoted section at the start of a field, or a literal quote later in a field, as in ``5" disk``."""

# Possessive quantifiers keep matching linear-time and non-recursive for input of any length.
_RECORD_PATTERN = rf'(?:{QUOTING_PATTERN}|[^"\r\n]++|\r(?!\n))++'
_FIELD_PATTERN = rf'((?:{QUOTING_PATTERN}|[^",]++)*+),'
_BALANCED_QUOTES_PATTERN = rf'\A(?:{QUOTING_PATTERN}|[^"]++)*+\z'


def to_training_text(chats: DataFrame) -> DataFrame:
    """Rename the text column (any of ``TEXT_COLUMNS``) to ``text``, as trainers expect."""
    if "full_text" not in chats.columns:
        return chats.withColumn("text", F.col("text"))
    return chats.drop("text").withColumnRenamed("full_text", "text")


def parse_export_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse valid files into one row per record: ``file_path``, ``record_no``, ``split``, ``text``.

    Text is never trimmed. Empty or missing fields become null. Each file's ``passthrough_cols``
    are copied to its records.
    """
    return (
        _with_file_validation(files)
        .select("*", F.posexplode(_data_records()).alias("_index", "_record"))
        .withColumn("_field", _text_field(F.col("_record")))
        .select(
            "file_path",
            (F.col("first_record") + F.col("_index")).cast("long").alias("record_no"),
            "split",
            _unquote(F.col("_field")).alias("text"),
            *passthrough_cols,
        )
    )


def summarise_files(files: DataFrame, sample_chars: int = 80) -> DataFrame:
    """Summarise each row of ``files`` for use by ``rejected_files`` and ``audit_exports``."""
    return (
        _with_file_validation(files)
        .withColumn(
            "_texts", F.transform(F.transform(_data_records(), _text_field), _unquote)
        )
        .withColumn("_present", F.array_compact("_texts"))
        .select(
            *CHUNK_KEY,
            "split",
            "reason",
            "n_bytes",
            F.array_size("_texts").alias("n_rows"),
            (F.array_size("_texts") - F.array_size("_present")).alias("n_null"),
            F.substring(F.get("_present", 0), 1, sample_chars).alias("sample_text"),
        )
    )


def rejected_files(summaries: DataFrame) -> DataFrame:
    """Return files that failed validation, with the ``reason``: unreadable, cut_off or no_text_column."""
    return summaries.filter("start = 0 AND reason IS NOT NULL").select(
        "file_path", "split", "reason"
    )


def audit_exports(summaries: DataFrame) -> DataFrame:
    """Report file, rejected file, record and null counts, size and a preview of the first text per split."""
    is_first_chunk = F.col("start") == 0
    reason = F.col("reason")
    sample = F.col("sample_text")
    return summaries.groupBy("split").agg(
        F.count_if(is_first_chunk).alias("n_files"),
        F.count_if(is_first_chunk & reason.isNotNull()).alias("n_rejected"),
        total("n_rows").alias("n_rows"),
        total("n_null").alias("n_null"),
        (
            total(
                F.when(
                    is_first_chunk & ~reason.eqNullSafe("unreadable"), F.col("n_bytes")
                )
            )
            / 1e6
        ).alias("size_mb"),
        F.min_by(sample, F.when(sample.isNotNull(), F.struct(*CHUNK_KEY))).alias(
            "sample_text"
        ),
    )


def load_subset(
    files: DataFrame,
    limits: Mapping[str, int | None] = SUBSET_LIMITS,
    *passthrough_cols: str,
) -> DataFrame:
    """Load each listed split up to its limit, in file order and numbered in ``pos``; ``None`` means no limit.

    Positions come from running totals of per-file record counts, so no text is sorted and only files
    within the limit are fully parsed.
    """
    files = _with_chunk_columns(files).filter(F.col("split").isin(*limits))
    limit = value_for_split(limits)
    n_records = F.coalesce(F.array_size(_data_records()), F.lit(0))
    record_counts = materialize(
        _with_file_validation(files).select("split", *CHUNK_KEY, n_records.alias("n")),
        "sizes",
    )
    offsets = (
        with_running_totals(record_counts, "split", CHUNK_KEY, {"_through": F.col("n")})
        .withColumn("_ahead", F.col("_through") - F.col("n"))
        .filter((F.col("n") > 0) & (limit.isNull() | (F.col("_ahead") < limit)))
        .select(*CHUNK_KEY, "_ahead")
    )
    chunks = join_keys(files, offsets, CHUNK_KEY, "inner").withColumn(
        "_ahead", F.col("_ahead") - F.col("first_record")
    )
    return (
        parse_export_files(chunks, "_ahead", *passthrough_cols)
        .withColumn("pos", F.col("_ahead") + F.col("record_no") + 1)
        .filter(limit.isNull() | (F.col("pos") <= limit))
        .select("split", "pos", "file_path", "record_no", "text", *passthrough_cols)
    )


def as_chat_examples(files: DataFrame) -> DataFrame:
    """Load exported chats as an evaluation table, with ids increasing in file order within each split."""
    records = load_subset(files, dict.fromkeys(SPLITS))
    example_id = F.col("pos") * len(SPLITS) + value_for_split(
        {split: i for i, split in enumerate(SPLITS)}
    )
    chats = records.select(
        example_id.alias("example_id"), "split", F.col("text").alias("full_text")
    )
    return materialize(chats, "chats")


def _with_chunk_columns(files: DataFrame) -> DataFrame:
    if set(CHUNK_COLUMNS) <= set(files.columns):
        return files
    zero = F.lit(0).cast("long")
    return files.withColumns(
        dict(zip(CHUNK_COLUMNS, [zero, zero, F.octet_length("csv_text"), F.lit(False)]))
    )


def _with_file_validation(files: DataFrame) -> DataFrame:
    """Add the 1-based position of each file's text column and its rejection ``reason``, if any."""
    text = F.col("csv_text")
    header = F.transform(_fields(F.regexp_extract(text, _RECORD_PATTERN, 0)), _unquote)
    positions = [
        F.nullifzero(F.array_position("_header", name)) for name in TEXT_COLUMNS
    ]
    reason = (
        F.when(text.isNull(), "unreadable")
        .when(F.col("is_cut_off") | ~text.rlike(_BALANCED_QUOTES_PATTERN), "cut_off")
        .when(F.col("_place").isNull(), "no_text_column")
    )
    return (
        _with_chunk_columns(files)
        .withColumn("_header", header)
        .withColumn("_place", F.coalesce(*positions).cast("int"))
        .withColumn("reason", reason)
    )


def _data_records() -> Column:
    records = F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 0)
    return F.when(
        F.col("reason").isNull(), F.filter(records, lambda _, index: index > 0)
    )


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _text_field(record: Column) -> Column:
    return F.try_element_at(_fields(record), F.col("_place"))


def _unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = F.substring(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    value = F.when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
    return F.when(~field.isin("", '""'), value)
