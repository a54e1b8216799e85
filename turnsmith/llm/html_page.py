"""Parse an HTML page into a sequence of tokens and text blocks, tolerating malformed markup.

A token is a block element's start tag, its end tag, or a text block. Each token is hashed with its element path,
so the same tag or text at two different paths produces two different tokens.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Tag names, grouped by layout role.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var img input wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr th caption hgroup header".split()
)
NEVER_CONTENT = frozenset(
    "nav menu aside footer dialog button select template svg canvas object audio video".split()
)

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar masthead "
    "footer foot contentinfo copyright sidebar side aside complementary widget related recommended teaser "
    "notice alert cookie cookies consent gdpr disclaimer popup modal dialog banner "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "newsletter subscribe signup login search share sharing social "
    "comment comments reply replies discussion disqus".split()
)
HEADER_WORDS = frozenset({"header", "head"})

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1(?:\s[^>]*+)?>|\Z))
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_NAME = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]+\b|[0-9]{5,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element. ``slot`` is its nearest non-prose container, which may be the element itself."""

    tag: str
    path: int
    parent: Element | None
    is_named: bool = False
    is_hidden: bool = False
    is_furniture: bool = False
    is_header: bool = False
    children: Counter = field(default_factory=Counter)
    slot: Element | None = None
    blocks: range = range(0)
    """Indices into ``Page.blocks`` of the text blocks this element contains."""


@dataclass(eq=False)
class Block:
    """The text between two block element boundaries, with entities decoded and whitespace collapsed."""

    text: str
    token: int
    element: Element
    unlinked_chars: int


class Page:
    """A parsed page with its ``title`` and, in document order, its ``tokens``, ``elements`` and visible ``blocks``."""

    def __init__(self, markup: str, host: str = "") -> None:
        root = Element("body", _hash(host, 0), None)
        self.title = ""
        self.elements = [root]
        self.blocks = []
        self.tokens = [root.path]
        self._open: list[tuple[str, Element, bool]] = [
            ("", root, False)
        ]  # (tag, block element, skip_text)
        self._n_open: Counter = Counter()
        self._pending: list[str] = []
        self._linked_chars = 0

        offset = 0
        for match in _MARKUP.finditer(markup):
            self._add_text(markup[offset : match.start()])
            offset = match.end()
            if match[1] and match[1].lower() == "title" and not self.title:
                self.title = " ".join(
                    _decode_entities(
                        match[0].partition(">")[2].rpartition("<")[0]
                    ).split()
                )
            if not match[3] or (tag := match[3].lower()) in ("html", "head", "body"):
                continue
            if match[2]:
                self._end(tag)
            else:
                self._start(tag, match[4])
        self._add_text(markup[offset:])
        while self._open:
            self._pop()
        self._assign_slots()

    def _assign_slots(self) -> None:
        """Assign each element to its nearest non-prose container.

        Containers used as paragraphs also count as prose: unnamed leaves, and same-path siblings with one block each.
        """
        n_siblings, n_blocks = Counter(), Counter()
        for element in self.elements:
            n_siblings[element.parent, element.path] += len(element.blocks) > 0
            n_blocks[element.parent, element.path] += len(element.blocks)
        for element in self.elements:
            is_unnamed_leaf = (
                element.tag in ("div", "td")
                and not element.is_named
                and not element.children
            )
            is_paragraph_like = (
                1
                < n_siblings[element.parent, element.path]
                == n_blocks[element.parent, element.path]
            )
            is_prose = (
                element.tag in PROSE
                or is_unnamed_leaf
                or (is_paragraph_like and not element.is_furniture)
            )
            element.slot = element.parent.slot if is_prose else element

    def _add_text(self, text: str) -> None:
        _, element, skip_text = self._open[-1]
        if text and not skip_text and not element.is_hidden:
            self._pending.append(_decode_entities(text))
            self._linked_chars += (
                len(self._pending[-1].strip()) if self._n_open["a"] else 0
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in VOID or (tag in NEVER_CONTENT and attributes.endswith("/")):
            return
        name, keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", frozenset(), False)
        )
        is_boilerplate = tag == "form" or not BOILERPLATE_WORDS.isdisjoint(keywords)
        if tag in INLINE:
            _, element, skip_text = self._open[-1]
            in_code = self._n_open["pre"] or self._n_open["code"]
            self._open.append(
                (
                    tag,
                    element,
                    skip_text or is_hidden or (is_boilerplate and not in_code),
                )
            )
        else:
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in IMPLIED_ENDS.get(tag, ()):
                self._end(open_tag)
            _, parent, skip_text = self._open[-1]
            parent.children[tag] += 1
            # Unnamed containers can only be distinguished by their position among siblings.
            qualifier = (
                parent.children[tag]
                if tag in ("div", "table", "tr", "td") and not name
                else name
            )
            is_hidden = (
                is_hidden or skip_text or parent.is_hidden or tag in NEVER_CONTENT
            )
            is_header = tag == "header" or not HEADER_WORDS.isdisjoint(keywords)
            path = _hash(f"{tag} {qualifier}", parent.path)
            self.elements.append(
                Element(
                    tag, path, parent, bool(name), is_hidden, is_boilerplate, is_header
                )
            )
            self.elements[-1].blocks = range(len(self.blocks), len(self.blocks))
            self.tokens.append(path)
            self._open.append((tag, self.elements[-1], False))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        # An inline end tag only closes tags within its enclosing block.
        while self._n_open[tag] and (tag not in INLINE or self._open[-1][0] in INLINE):
            if self._pop() == tag:
                break

    def _pop(self) -> str:
        tag, element, _ = self._open[-1]
        if tag not in INLINE:
            self._end_block()
            self.tokens.append(~element.path)
            element.blocks = range(element.blocks.start, len(self.blocks))
        self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            element = self._open[-1][1]
            self.tokens.append(_hash(f"#{text}", element.path))
            self.blocks.append(
                Block(
                    text,
                    self.tokens[-1],
                    element,
                    max(0, len(text) - self._linked_chars),
                )
            )
        self._pending, self._linked_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's name with serial numbers stripped, its class/id/role keywords, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    semantic_names = (name for name in names if not _STATE_NAME.search(name))
    keywords = frozenset(
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return (
        _SERIAL_NUMBER.sub("", names[0]) if names else "",
        keywords,
        is_hidden or values.get("aria-hidden") == "true",
    )


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh64_intdigest(text.encode(errors="replace"), seed) >> 1
