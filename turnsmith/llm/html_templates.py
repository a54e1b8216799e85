"""Infer the HTML template that generated each host's pages.

Tokens that a template emits together occur equally often on every page. Tokens with the same occurrence vector
form an equivalence class. A class is valid if its tokens always appear in the same order and it nests between two
tokens of another class instead of crossing it. The nested valid classes form the template, and the gaps between
their tokens are its slots (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003).

Occurrence vectors are never built explicitly. They are compared by the XOR of their (page, count) hashes, which
supports partial aggregation, so even a large host's pages are never shuffled into a single partition.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnsmith.llm.batches import Batches, slices_by_size
from turnsmith.llm.documents import to_valid_utf8
from turnsmith.llm.html_page import Page
from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize

NEARLY_ALL_RATIO = 0.9
"""Text belongs to the template if it appears on at least this fraction of the pages that contain its slot."""

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]{0,253})"
)
_TOKEN_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "token": pa.int64(),
        "positions": pa.list_(pa.int32()),
        "element": pa.int64(),
        "slot": pa.int64(),
        "chars": pa.int64(),
    }
)
_LAYOUT_SCHEMA = pa.schema(
    {"class_id": pa.int64(), "order": pa.int64(), "depth": pa.int64()}
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for including a token in a template."""

    min_pages: int = 4
    """Minimum pages per token. Independent of host size, so small sections with their own layout are learned too."""
    min_agreement: float = 0.9
    """Minimum fraction of a class's pages that must agree on order and nesting. Allows for some malformed pages."""


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname of a URL, or an empty string if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))


def infer_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Infer templates from (url, html) rows, returning host, token, class_id and statistics per template token.

    ``depth`` is the number of classes enclosing a valid class, or null for an invalid one. ``repeats`` is true if
    the class occurs more than once on any page. Start tags also have ``slot_chars``, the mean length of varying
    unlinked text in the element's slot, and ``novelty``, the fraction of the element's own text that remains after
    deduplicating blocks. Pages without a host are ignored, and pages with identical tokens are deduplicated.
    """
    with_host = pages.select(
        extract_host(F.col("url")).alias("host"), to_valid_utf8("html").alias("html")
    )
    tokenized = with_host.where("host != ''").mapInArrow(
        _tokenize, from_arrow_schema(_TOKEN_SCHEMA)
    )
    tokens = materialize(tokenized.distinct(), "tokens")

    count = F.size("positions")
    vectors = tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", count)).alias("class_id"),
        F.count("*").alias("n_pages"),
        F.sum(count).alias("n"),
        *[F.max(name).alias(name) for name in ("element", "slot", "chars")],
    )
    vectors = materialize(vectors, "vectors")
    frequent_tokens = materialize(
        vectors.where(F.col("n_pages") >= rules.min_pages), "frequent"
    )

    templates = (
        _without_repeated_content(frequent_tokens)
        .join(_valid_classes(tokens, frequent_tokens, rules), "class_id", "left")
        .join(_aggregate_varying_text(vectors), "token", "left")
        .withColumns(
            {
                "repeats": F.col("n") > F.col("n_pages"),
                "slot_chars": F.col("slot_chars") / F.col("n"),
            }
        )
        .select(
            "host",
            "token",
            "class_id",
            "n_pages",
            "depth",
            "repeats",
            "slot_chars",
            "novelty",
        )
    )
    return materialize(templates, "templates")


def _without_repeated_content(frequent_tokens: DataFrame) -> DataFrame:
    """Drop repeated content: text tokens that share a class with no tag and are often missing from their slot."""
    tags = frequent_tokens.where("slot IS NULL")
    tag_classes = tags.select("class_id", F.lit(True).alias("has_tags")).distinct()
    slots = tags.select(
        F.col("token").alias("slot"), F.col("n_pages").alias("slot_pages")
    )
    joined = join_keys(
        join_keys(frequent_tokens, tag_classes, ["class_id"], "left"),
        slots,
        ["slot"],
        "left",
    )
    return joined.where(
        F.col("has_tags") | (F.col("n_pages") >= NEARLY_ALL_RATIO * F.col("slot_pages"))
    )


def _valid_classes(
    tokens: DataFrame, frequent_tokens: DataFrame, rules: TemplateRules
) -> DataFrame:
    class_tokens = join_keys(
        tokens,
        frequent_tokens.select("token", "class_id", "n_pages"),
        ["token"],
        "inner",
    )
    by_page = class_tokens.select(
        "page", "token", "positions", "class_id", "n_pages"
    ).repartition("page")
    layouts = by_page.sortWithinPartitions("page").mapInArrow(
        _compute_layouts, from_arrow_schema(_LAYOUT_SCHEMA)
    )
    top_layout = F.max(
        F.when(F.col("depth").isNotNull(), F.struct("count", "depth"))
    ).alias("usual")
    stats = (
        layouts.groupBy(*layouts.columns)
        .count()
        .groupBy("class_id")
        .agg(top_layout, F.sum("count").alias("n_pages"))
    )
    return stats.where(
        F.col("usual.count") >= rules.min_agreement * F.col("n_pages")
    ).select("class_id", "usual.depth")


def _aggregate_varying_text(vectors: DataFrame) -> DataFrame:
    """Compute ``slot_chars`` per slot and ``novelty`` per element, counting each distinct text block once."""
    char_counts = vectors.where("chars > 0").selectExpr(
        "stack(2, slot, chars, 0L, 0L, element, 0L, chars, chars * n) AS (token, in_slot, once, in_all)"
    )
    novelty = F.try_divide(F.sum("once"), F.sum("in_all")).alias("novelty")
    return char_counts.groupBy("token").agg(
        F.sum("in_slot").alias("slot_chars"), novelty
    )


def _tokenize(batches: Batches) -> Batches:
    for batch in slices_by_size(batches, "html"):
        rows = []
        for host, markup in zip(*batch.to_pydict().values()):
            page, positions = Page(markup, host), defaultdict(list)
            for position, token in enumerate(page.tokens):
                positions[token].append(position)
            page_hash = hash(tuple(page.tokens))
            block_info = {
                b.token: (b.element.path, b.element.slot.path, b.unlinked_chars)
                for b in page.blocks
            }
            rows += [
                (
                    host,
                    page_hash,
                    token,
                    indices,
                    *block_info.get(token, (None, None, None)),
                )
                for token, indices in positions.items()
            ]
        yield _to_record_batch(rows, _TOKEN_SCHEMA)


def _compute_layouts(batches: Batches) -> Batches:
    token_rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    rows = []
    for _, page_rows in groupby(token_rows, itemgetter(0)):
        occurrences = [
            (pos, token, class_id, support)
            for _, token, positions, class_id, support in page_rows
            for pos in positions
        ]
        rows += _compute_nesting(sorted(occurrences))
        if len(rows) > 1 << 14:
            yield _to_record_batch(rows, _LAYOUT_SCHEMA)
            rows = []
    yield _to_record_batch(rows, _LAYOUT_SCHEMA)


def _compute_nesting(
    occurrences: list[tuple[int, int, int, int]],
) -> Iterator[tuple[int, int, int | None]]:
    """Return (class_id, token order hash, depth) for each class on a page. Depth is None for invalid classes.

    When two classes cross, the one with lower support is invalid. A class does not add to the depth of one with
    higher support; otherwise text shared by a few pages would make the enclosed layout's depth inconsistent.
    """
    sequences, support = defaultdict(list), {}
    for _, token, class_id, n_pages in occurrences:
        sequences[class_id].append(token)
        support[class_id] = n_pages
    orders = {
        class_id: list(dict.fromkeys(tokens)) for class_id, tokens in sequences.items()
    }
    invalid = {
        c
        for c, order in orders.items()
        if sequences[c] != order * (len(sequences[c]) // len(order))
    }
    priority = {
        class_id: (support[class_id], len(order), class_id)
        for class_id, order in orders.items()
    }

    stack, depths, n_seen = [], {}, Counter()
    for _, _, class_id, _ in occurrences:
        if class_id in invalid:
            continue
        if n_seen[class_id] % len(orders[class_id]) == 0:
            depths.setdefault(
                class_id, sum(support[outer] >= support[class_id] for outer in stack)
            )
            stack.append(class_id)
        while class_id not in invalid and stack[-1] != class_id:
            rejected_class = min(class_id, stack[-1], key=priority.get)
            invalid.add(rejected_class)
            stack.remove(rejected_class)
        n_seen[class_id] += 1
        if class_id not in invalid and n_seen[class_id] % len(orders[class_id]) == 0:
            stack.pop()
    return (
        (c, hash(tuple(order)), None if c in invalid else depths[c])
        for c, order in orders.items()
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
