"""Pack tokenized chats into fixed-length training blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.numbers import integer_divide
from turnsmith.operators.joins import join_keys
from turnsmith.operators.ordered import (
    MAX_NARROW_ROWS,
    MAX_WIDE_ROWS,
    with_running_totals,
)
from turnsmith.scratch import materialize

BLOCK_TOKENS = 2048


def pack_sequences(
    chats: DataFrame,
    order_cols: Sequence[str],
    block_tokens: int = BLOCK_TOKENS,
    max_rows: int = MAX_WIDE_ROWS,
) -> DataFrame:
    """Pack each split's chats in ``order_cols`` order and return one row per (chat, block) segment.

    A segment starts at ``block_offset`` within ``block_no`` and at ``chat_offset`` within the chat, and
    ``n_tokens`` is overwritten with the segment length. ``chats`` is materialized first so that
    tokenization runs only once; select only the required columns before calling.
    """
    tokenized = _materialize_tokenized(chats, block_tokens)
    return _split_at_block_boundaries(
        with_running_totals(
            tokenized, "split", order_cols, {"_end": F.col("n_tokens")}, max_rows
        ),
        block_tokens,
    )


def pack_blocks(
    chats: DataFrame,
    run_cols: Sequence[str],
    block_tokens: int = BLOCK_TOKENS,
    max_rows: int = MAX_NARROW_ROWS,
) -> DataFrame:
    """Return one row per block with its unpadded ``token_ids``. Only a split's last block can be partial.

    ``chats`` is the output of ``tokenize_runs``, and ``run_cols`` identify and order the runs, such as files.
    Chat offsets are derived from per-run token totals, so token IDs are shuffled only once, by block.
    """
    tokenized = _materialize_tokenized(
        chats.select("split", *run_cols, "tokens_before", "token_ids", "n_tokens"),
        block_tokens,
    )
    run_totals = tokenized.groupBy("split", *run_cols).agg(
        F.sum("n_tokens").alias("_in_run")
    )
    runs = with_running_totals(
        run_totals, "split", run_cols, {"_through_run": F.col("_in_run")}, max_rows
    )
    chat_end = (
        F.col("_through_run")
        - F.col("_in_run")
        + F.col("tokens_before")
        + F.col("n_tokens")
    )
    segment_token_ids = F.slice(
        "token_ids", F.col("chat_offset") + 1, F.col("n_tokens")
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("block_offset", "token_ids"))
    )
    return (
        _split_at_block_boundaries(
            join_keys(tokenized, runs, ["split", *run_cols], "inner").withColumn(
                "_end", chat_end
            ),
            block_tokens,
        )
        .select(
            "split",
            "block_no",
            "block_offset",
            "n_tokens",
            segment_token_ids.alias("token_ids"),
        )
        .repartition("split", "block_no")
        .groupBy("split", "block_no")
        .agg(
            F.flatten(sorted_segments["token_ids"]).alias("token_ids"),
            F.sum("n_tokens").cast("int").alias("n_tokens"),
            F.count("*").cast("int").alias("n_chats"),
        )
    )


def _materialize_tokenized(chats: DataFrame, block_tokens: int) -> DataFrame:
    if block_tokens < 1:
        raise ValueError(f"A block needs at least one token, got {block_tokens}")
    return materialize(chats, "tokenized").filter(F.col("n_tokens") > 0)


def _split_at_block_boundaries(chats: DataFrame, block_tokens: int) -> DataFrame:
    """Split chats into per-block segments. ``_end`` is a chat's exclusive end offset within its split."""
    chat_start = F.col("_end") - F.col("n_tokens")
    chat_end = F.col("_end")
    spanned_blocks = F.sequence(
        integer_divide(chat_start, block_tokens),
        integer_divide(chat_end - 1, block_tokens),
    )
    block_start = F.col("block_no") * block_tokens
    segment_start = F.greatest(chat_start, block_start)
    segments = chats.withColumn("block_no", F.explode(spanned_blocks)).withColumns(
        {
            "block_offset": (segment_start - block_start).cast("int"),
            "chat_offset": (segment_start - chat_start).cast("int"),
            "n_tokens": (
                F.least(chat_end, block_start + block_tokens) - segment_start
            ).cast("int"),
        }
    )
    return segments.drop("_end")
