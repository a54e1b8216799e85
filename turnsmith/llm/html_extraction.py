"""Extract article text from web pages using per-host templates (see ``html_templates``).

Template text is removed first. The main content slot is the one whose text varies most across the host's pages;
slots in nested classes, such as individual reader comments, are down-weighted. Elements that the markup labels
as menus, ads or comments are also excluded. If a host has too few pages to infer a template, slots are scored
from each page alone.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnsmith.llm.batches import Batches, slices_by_size
from turnsmith.llm.corpus_tables import most_used_condition
from turnsmith.llm.documents import to_valid_utf8
from turnsmith.llm.html_page import HEADINGS, PROSE, Block, Element, Page
from turnsmith.llm.html_templates import (
    NEARLY_ALL_RATIO,
    TemplateRules,
    infer_templates,
    extract_host,
)
from turnsmith.operators.joins import join_keys, join_sparse_keys
from turnsmith.scratch import materialize

# Headings that start a post-article section, such as comments or related posts.
POST_ARTICLE_HEADING = re.compile(
    r"(?i)[\W\d]*(?:(?:reader|user)s?'? )?(?:comments|replies|responses|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|kommentare|commentaires|comentarios)[\W\d]*"
)

MAX_BROADCAST_TOKENS = 500_000
"""Maximum total token count across all broadcast templates."""

COMMON_SHARE = 0.02
"""Roles on at least this fraction of a host's pages are joined by host, the rest by token. Does not affect results."""

_BOILERPLATE_WEIGHT = 0.02
_DECLARED_ARTICLE_BOOST = 2
_AFTER_HEADLINE_BOOST = 3
_PARAGRAPH_CHARS = 150
_LABEL_CHARS = 60
_NOVELTY_THRESHOLD = 0.25
_MIN_UNLINKED_RATIO = 0.35


class TokenRole(NamedTuple):
    """A token's equivalence class and statistics within a template."""

    class_id: int
    n_pages: int
    depth: int | None
    repeats: bool
    slot_chars: float | None
    novelty: float | None


Template = Mapping[int, TokenRole]


def extract_articles(
    pages: DataFrame,
    templates: DataFrame | None = None,
    rules: TemplateRules = TemplateRules(),
) -> DataFrame:
    """Return (page_id, url, text) for each (page_id, url, html) row, joining the article's blocks with spaces.

    ``templates`` may come from an earlier crawl; by default they are inferred from ``pages``. Null or empty HTML
    and pages without an article produce empty text. Pages are never truncated. IDs and URLs may be null,
    duplicate rows produce identical results, other columns are ignored, and empty input returns no rows.
    """
    templates = infer_templates(pages, rules) if templates is None else templates
    with_host = pages.select(
        "page_id",
        "url",
        to_valid_utf8("html").alias("html"),
        extract_host(F.col("url")).alias("host"),
    )
    schema = with_host.select("page_id", "url").schema.add("text", "string")
    return _with_templates(with_host, templates).mapInArrow(_extract_batches, schema)


def extract_article_text(page: Page, template: Template) -> str:
    """Extract the non-template text in and directly around the page's main slot."""
    template_blocks = _find_template_blocks(page, template)
    if _is_article_in_template(page, template_blocks):
        return extract_article_text(page, {})
    blocks = [block for block in page.blocks if block not in template_blocks]
    headline = _find_headline(page, blocks)
    boilerplate = _find_boilerplate(page, headline)
    if not (main := _find_main_slot(page, blocks, headline, template, boilerplate)):
        return ""
    article = _find_article_elements(
        page,
        main,
        headline,
        boilerplate | _find_comments_and_teasers(page, main, template),
    )
    post_article = _find_post_article_blocks(
        [block for block in page.blocks if block.element in article]
    )
    blocks = [
        b
        for b in blocks
        if b.element in article and b not in post_article and not _is_link_list(b)
    ]
    low_novelty = _find_low_novelty_blocks(blocks, main, template)
    return " ".join(block.text for block in blocks if block not in low_novelty)


def _find_template_blocks(page: Page, template: Template) -> set[Block]:
    """Return the text blocks that belong to the template.

    Blocks in a valid class qualify unless the class is mostly text, as with a duplicated article. All others are
    checked per token, and qualify if they share their element's occurrence vector or nearly always appear with
    their slot.
    """
    block_roles = {
        block: role for block in page.blocks if (role := template.get(block.token))
    }
    n_texts = Counter(role.class_id for role in block_roles.values())
    n_tokens = (
        Counter(role.class_id for role in map(template.get, page.tokens) if role)
        if block_roles
        else {}
    )
    return {
        block
        for block, role in block_roles.items()
        if (
            role.depth is not None
            and 2 * n_texts[role.class_id] <= n_tokens[role.class_id]
        )
        or role.class_id == template[block.element.path].class_id
        or role.n_pages >= NEARLY_ALL_RATIO * template[block.element.slot.path].n_pages
    }


def _is_article_in_template(page: Page, template_blocks: set[Block]) -> bool:
    """Return whether the only ``article`` is all template text, as when a host's pages differ only outside it."""
    articles = [
        element
        for element in page.elements
        if element.tag == "article" and element.blocks
    ]
    return len(articles) == 1 and all(
        page.blocks[index] in template_blocks for index in articles[0].blocks
    )


def _is_link_list(block: Block) -> bool:
    is_prose = block.element.tag == "p" or block.element.tag in HEADINGS
    return not is_prose and block.unlinked_chars < _MIN_UNLINKED_RATIO * len(block.text)


def _is_post_article_heading(block: Block) -> bool:
    return (
        block.element.tag in HEADINGS
        and block.element.tag != "h1"
        and bool(POST_ARTICLE_HEADING.fullmatch(block.text))
    )


def _find_post_article_blocks(blocks: list[Block]) -> set[Block]:
    return next(
        (
            set(blocks[i:])
            for i, block in enumerate(blocks)
            if _is_post_article_heading(block)
        ),
        set(),
    )


def _find_low_novelty_blocks(
    blocks: list[Block], main: Element, template: Template
) -> set[Block]:
    """Find likely ads and notices, which have their own markup and reuse a small set of texts across pages."""
    novelty = {
        block: role.novelty
        for block in blocks
        if (role := template.get(block.element.path)) and role.novelty
    }
    threshold = _NOVELTY_THRESHOLD * max(novelty.values(), default=0)
    candidates = (
        block
        for block in novelty
        if novelty[block] < threshold and block.element.tag not in {*HEADINGS, "td"}
    )
    return {
        b
        for b in candidates
        if b.element.slot.path != main.path
        or b.element.is_named
        or b.element.tag == "div"
    }


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _collect_subtrees(
    page: Page, roots: Iterable[Element], excluded: Iterable[Element] = ()
) -> set[Element]:
    roots = set(roots)
    excluded = set(excluded)
    collected = set()
    for element in page.elements:
        if (
            element in roots or element.parent in collected
        ) and element not in excluded:
            collected.add(element)
    return collected


def _find_headline(page: Page, blocks: list[Block]) -> Element | None:
    """Return the longest heading covering over a third of the title, else the only ``h1`` or the first in an article."""
    headings = [block for block in blocks if block.element.tag in HEADINGS]
    if in_title := [
        block
        for block in headings
        if block.text in page.title and 3 * len(block.text) > len(page.title)
    ]:
        return max(in_title, key=lambda block: len(block.text)).element
    h1_elements = [block.element for block in headings if block.element.tag == "h1"]
    if len(h1_elements) == 1:
        return h1_elements[0]
    in_article = _collect_subtrees(
        page, (element for element in page.elements if element.tag == "article")
    )
    return next((element for element in h1_elements if element in in_article), None)


def _find_boilerplate(page: Page, headline: Element | None) -> set[Element]:
    """Find elements marked as boilerplate by their name or heading, except containers of the main content."""
    nonempty_slots = (
        element
        for element in page.elements
        if element.slot is element and element.blocks
    )
    by_heading = {
        slot
        for slot in nonempty_slots
        if _is_post_article_heading(page.blocks[slot.blocks[0]])
    }
    by_name = {element for element in page.elements if element.is_furniture}
    headers = {element for element in page.elements if element.is_header}
    main_element = next(
        (element for element in page.elements if element.tag == "main"),
        page.elements[0],
    )
    return ((by_heading | by_name) - set(_iter_ancestors(headline)) | headers) - set(
        _iter_ancestors(main_element)
    )


def _find_main_slot(
    page: Page,
    blocks: list[Block],
    headline: Element | None,
    template: Template,
    boilerplate: set[Element],
) -> Element | None:
    """Find the slot with the most varying text, boosting those in ``article`` or ``main`` or after the headline."""
    weights = {None: 1.0}
    for element in page.elements:
        weights[element] = weights[element.parent] * (
            _BOILERPLATE_WEIGHT if element in boilerplate else 1
        )
    in_article = _collect_subtrees(
        page,
        (e for e in page.elements if e.tag in ("article", "main") and weights[e] == 1),
        boilerplate,
    )
    slot_chars, scores = Counter(), Counter()
    for block in blocks:
        slot_chars[block.element.slot] += block.unlinked_chars
    for slot in (
        element
        for element in page.elements
        if element.slot is element and not element.is_hidden
    ):
        if role := template.get(slot.path):
            base_score = (role.slot_chars or 0) / (1 + role.repeats * (role.depth or 1))
        else:
            base_score = slot_chars[slot] + _PARAGRAPH_CHARS * (slot in in_article)
        scores[slot] = (
            base_score
            * weights[slot]
            * (_DECLARED_ARTICLE_BOOST if slot in in_article else 1)
        )
    after_headline = (
        (block.element.slot for block in page.blocks[headline.blocks.stop :])
        if headline
        else ()
    )
    scores[
        next(
            (slot for slot in after_headline if scores[slot] >= _PARAGRAPH_CHARS), None
        )
    ] *= _AFTER_HEADLINE_BOOST
    ((best_slot, best_score),) = scores.most_common(1)
    return (
        best_slot
        if best_score and (best_slot not in boilerplate or best_slot.path in template)
        else None
    )


def _find_comments_and_teasers(
    page: Page, main: Element, template: Template
) -> set[Element]:
    """Find comments and teasers: repeating slots outside the main slot, and labelled containers after its text."""

    def starts_with_label(container: Element) -> bool:
        first, second = (page.blocks[index] for index in container.blocks[:2])
        is_label = len(first.text) < _LABEL_CHARS and first.element.tag not in PROSE | {
            "td"
        }
        return is_label and first.element.path != second.element.path

    main_slots = [element for element in page.elements if element.path == main.path]
    in_main = _collect_subtrees(page, main_slots)
    slots = {element.slot for element in page.elements} - {
        *main_slots,
        *_iter_ancestors(main),
    }
    repeating = {
        slot
        for slot in slots - in_main
        if slot.path in template and template[slot.path].repeats
    }
    main_end = max(
        (
            i
            for i, block in enumerate(page.blocks)
            if block.element.slot.path == main.path
        ),
        default=0,
    )
    containers = (slot for slot in slots if len(slot.blocks) > 1)
    return {
        slot
        for slot in containers
        if slot in repeating
        or (slot.blocks.start > main_end and starts_with_label(slot))
    }


def _find_article_elements(
    page: Page, main: Element, headline: Element | None, boilerplate: set[Element]
) -> set[Element]:
    """Return the elements that make up the article, excluding boilerplate.

    Use the main slot's container if it also holds the headline; otherwise add its same-path siblings and any
    preceding non-boilerplate headline.
    """
    ancestors = (element for element in _iter_ancestors(main) if element.parent)
    root = next(
        (
            e
            for e in ancestors
            if e.tag == "article" or (headline and e is headline.slot)
        ),
        main,
    )
    if root in _iter_ancestors(headline):
        return _collect_subtrees(
            page,
            [root],
            boilerplate - {*_iter_ancestors(main), *_iter_ancestors(headline)},
        )
    roots = [
        element
        for element in page.elements
        if element.parent is root.parent and element.path == root.path
    ]
    if (
        headline
        and boilerplate.isdisjoint(_iter_ancestors(headline))
        and headline.blocks.stop <= root.blocks.start
    ):
        roots.append(headline)
    return _collect_subtrees(page, roots, boilerplate - set(_iter_ancestors(main)))


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each page's token roles as the nullable array columns ``template`` and ``rare``.

    A host's full template grows with its page count, so it is never stored in a single row. Common roles are bounded
    by 1 / ``COMMON_SHARE`` times the average tokens per page, and rare roles are joined only to pages that use them.
    """
    host_sizes = materialize(
        templates.groupBy("host").agg(F.max("n_pages").alias("host_pages")), "hosts"
    )
    roles = join_keys(templates, host_sizes, ["host"], "inner")
    is_common = F.col("n_pages") >= COMMON_SHARE * F.col("host_pages")
    return _with_common_roles(
        _with_rare_roles(pages, roles.filter(~is_common)), roles.filter(is_common)
    )


def _with_rare_roles(pages: DataFrame, roles: DataFrame) -> DataFrame:
    """Add a ``rare`` column with the ``roles`` matching each page's tokens, or null if none match.

    Most unmatched pages avoid a shuffle. Page hash collisions are harmless: the extra roles are never looked up.
    """
    roles = materialize(roles, "roles")
    role = F.struct("token", *TokenRole._fields)
    if roles.isEmpty():
        return pages.withColumn(
            "rare", F.lit(None).cast(roles.select(F.array(role)).schema[0].dataType)
        )
    keyed = pages.withColumn("page", F.xxhash64("host", "html"))
    candidates = join_keys(
        keyed, roles.select("host").distinct(), ["host"], "left_semi"
    )
    tokenized = candidates.select("page", "host", "html").mapInArrow(
        _list_tokens, "page bigint, tokens array<bigint>"
    )
    tokens = tokenized.select("page", F.explode("tokens").alias("token"))
    matched = join_sparse_keys(
        tokens, roles.select("token", *TokenRole._fields), ["token"], "inner"
    )
    page_roles = materialize(
        matched.groupBy("page").agg(F.collect_set(role).alias("rare")), "own"
    )
    return join_sparse_keys(keyed, page_roles, ["page"], "left", max_broadcast=0).drop(
        "page"
    )


def _with_common_roles(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``template`` column with the template of each page's host, or null if it has none.

    Templates of the largest hosts are broadcast to avoid shuffling their pages. Pages without a template also
    skip the shuffle, so only pages from mid-sized hosts are shuffled.
    """
    roles = F.collect_list(F.struct("token", *TokenRole._fields)).alias("template")
    hosts = materialize(
        templates.groupBy("host").agg(roles, F.max("n_pages").alias("n_pages")), "hosts"
    )
    is_large = most_used_condition(
        hosts, F.col("n_pages"), F.size("template"), MAX_BROADCAST_TOKENS
    )
    smaller_hosts = hosts.filter(~is_large).select(
        "host", F.col("template").alias("joined")
    )
    return (
        join_sparse_keys(pages, smaller_hosts, ["host"], "left", max_broadcast=0)
        .join(
            F.broadcast(hosts.filter(is_large).select("host", "template")),
            "host",
            "left",
        )
        .select(*pages.columns, F.coalesce("template", "joined").alias("template"))
    )


def _list_tokens(batches: Batches) -> Batches:
    for batch in slices_by_size(batches, "html"):
        pages = map(Page, batch["html"].to_pylist(), batch["host"].to_pylist())
        tokens = pa.array(
            [list(set(page.tokens)) for page in pages], pa.list_(pa.int64())
        )
        yield batch.select(["page"]).append_column("tokens", tokens)


def _roles(role_list: pa.ListScalar) -> dict[int, TokenRole]:
    return {role.pop("token"): TokenRole(**role) for role in role_list.as_py() or []}


def _extract_batches(batches: Batches) -> Batches:
    for batch in slices_by_size(batches, "html"):
        templates, texts = {}, []
        for row, (host, markup) in enumerate(
            zip(batch["host"].to_pylist(), batch["html"].to_pylist())
        ):
            if host not in templates:
                templates[host] = _roles(batch["template"][row])
            texts.append(
                extract_article_text(
                    Page(markup, host), templates[host] | _roles(batch["rare"][row])
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
