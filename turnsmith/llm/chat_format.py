"""Render conversations as training text that is verified to parse back into the same turns.

Text containing the template's control strings could inject or terminate a turn. Every rendering is therefore
round-trip checked against its source, and conflicting content is escaped until the two are identical
(see ``chat_grammar``).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnsmith.llm.batches import SLICE_BYTES, Batches, slices_by_size
from turnsmith.llm.chat_grammar import ChatTemplate, Turn
from turnsmith.llm.documents import to_valid_utf8
from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize

MAX_PART_TURNS = 1024
MAX_PART_CHARS = 4 << 20

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_escaped": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_PART_TURNS,
    max_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as conv_id, text, loss_spans and n_escaped, in one shuffle.

    A conversation within the limits produces one row, flagged ``is_whole``. One that exceeds ``max_turns`` or
    ``max_chars`` is split at turn boundaries into several rows; concatenating their texts in (section, part)
    order gives the full conversation. Sections are ranges of turn numbers distributed across tasks, so no
    conversation has to fit in a single task.

    Null texts and roles are treated as empty, and rows with a null conv_id form one conversation. Null turn
    numbers sort last, and ties are broken by role and text. Duplicate rows are rendered as repeated turns.
    Other columns are ignored, and empty input produces no rows.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *[to_valid_utf8(c).alias(c) for c in ("role", "text")],
    )
    return (
        _with_sections(rows, max_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.col("turn").asc_nulls_last(), "role", "text"
        )
        .mapInArrow(
            partial(_render_batches, template, max_turns, max_chars),
            from_arrow_schema(_FORMATTED_SCHEMA),
        )
    )


def _with_sections(rows: DataFrame, max_turns: int) -> DataFrame:
    """Bucket each long conversation's turn numbers into equal-width ranges. ``section`` is null for the others."""
    turn = F.col("turn").cast("double")
    keyed = rows.withColumn("conversation", F.struct("conv_id"))
    turn_ranges = keyed.groupBy("conversation").agg(
        F.ceil(F.count("*") / max_turns).alias("n_sections"),
        F.min(turn).alias("first"),
        F.max(turn).alias("last"),
    )
    long_conversations = materialize(
        turn_ranges.where("n_sections > 1 AND first < last"), "conversations"
    )
    relative_position = (F.coalesce(turn, "last") - F.col("first")) / (
        F.col("last") - F.col("first") + 1
    )
    joined = join_keys(keyed, long_conversations, ["conversation"], "left")
    return joined.select(
        *rows.columns, F.floor(relative_position * F.col("n_sections")).alias("section")
    )


def _render_batches(
    template: ChatTemplate, max_turns: int, max_chars: int, batches: Batches
) -> Batches:
    rows = (
        row for batch in slices_by_size(batches, "text") for row in batch.to_pylist()
    )
    buffer, n_chars = [], 0
    for (conv_id, section), group in groupby(rows, itemgetter("conv_id", "section")):
        turns = (Turn(row["role"], row["text"]) for row in group)
        for part, (chunk, is_last) in enumerate(
            _chunk_turns(turns, max_turns, max_chars)
        ):
            rendering = template.render(chunk, with_begin=not section and not part)
            part_key = {"conv_id": conv_id, "section": section or 0, "part": part}
            buffer.append(
                {
                    **part_key,
                    "is_whole": section is None and not part and is_last,
                    **rendering._asdict(),
                }
            )
            if (n_chars := n_chars + len(rendering.text)) > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _FORMATTED_SCHEMA)
                buffer, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _FORMATTED_SCHEMA)


def _chunk_turns(
    turns: Iterable[Turn], max_turns: int, max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Split turns into chunks within the limits, yielding (chunk, is_last). An oversized turn gets its own chunk."""
    chunk, n_chars = [], 0
    for turn in turns:
        if chunk and (len(chunk) == max_turns or n_chars + len(turn.text) > max_chars):
            yield chunk, False
            chunk, n_chars = [], 0
        chunk.append(turn)
        n_chars += len(turn.text)
    yield chunk, True
