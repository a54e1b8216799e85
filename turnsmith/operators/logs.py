"""Parse raw log files with tab-separated timestamp, speaker, addressee and message fields.

The input has ``file_path`` and ``file_bytes``, which is null for an unreadable file. A large file
may be chunked into several rows, each with its starting line number in ``first_line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.text import replace_each, strip

LOG_FIELDS = ("timestamp_text", "speaker", "addressee", "message")


def parse_log_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one utterance per non-blank line, along with the file's ``passthrough_cols``.

    The path becomes ``dialogue_id``, and ``line_no`` is zero-based and counts blank lines. Invalid
    UTF-8 becomes U+FFFD, extra tabs stay in the message and missing fields default to empty strings.
    Lines are stripped before they are split, so an empty first field shifts the others left.
    """
    first_line = F.col("first_line") if "first_line" in files.columns else F.lit(0)
    line_no = (first_line + F.col("_index")).cast("long")
    fields = [
        F.coalesce(F.get("_fields", index), F.lit("")).alias(name)
        for index, name in enumerate(LOG_FIELDS)
    ]
    return (
        files.select("*", F.posexplode(_stripped_lines()).alias("_index", "_line"))
        .filter(F.col("_line") != "")
        .withColumn("_fields", F.split("_line", "\t", len(LOG_FIELDS)))
        .select(
            F.col("file_path").alias("dialogue_id"),
            line_no.alias("line_no"),
            *fields,
            *passthrough_cols
        )
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each file that could not be read."""
    return files.filter(F.col("file_bytes").isNull()).select("file_path").distinct()


def file_report(files: DataFrame) -> DataFrame:
    """Report each file's ``status``, size, total and incomplete row counts, and invalid UTF-8 flag."""
    lines = F.coalesce(F.array_remove(_stripped_lines(), ""), F.array())
    file_stats = files.withColumn("_lines", lines).select(
        "file_path",
        F.length("file_bytes").cast("long").alias("n_bytes"),
        F.size("_lines").cast("long").alias("n_rows"),
        F.size(F.filter("_lines", _has_missing_fields))
        .cast("long")
        .alias("n_short_rows"),
        F.coalesce(~F.is_valid_utf8(_raw_text()), F.lit(False)).alias("had_bad_bytes"),
    )
    if "first_line" in files.columns:
        file_stats = file_stats.groupBy("file_path").agg(
            F.when(F.count("n_bytes") == F.count("*"), F.sum("n_bytes")).alias(
                "n_bytes"
            ),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_short_rows").alias("n_short_rows"),
            F.bool_or("had_bad_bytes").alias("had_bad_bytes"),
        )
    status = (
        F.when(F.col("n_bytes").isNull(), "unreadable")
        .when(F.col("n_rows") == 0, "empty")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_path", status.alias("status"), *file_stats.columns[1:]
    )


def _raw_text() -> Column:
    return F.col("file_bytes").cast("string")


def _stripped_lines() -> Column:
    # Splitting on a single character is several times faster than on a regex for all three line endings.
    text = replace_each(F.make_valid_utf8(_raw_text()), [("\r\n", "\n"), ("\r", "\n")])
    return F.transform(F.split(text, "\n"), strip)


def _has_missing_fields(line: Column) -> Column:
    return F.size(F.split(line, "\t", len(LOG_FIELDS))) < len(LOG_FIELDS)
