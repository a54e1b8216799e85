"""Chat template grammar, with a turn renderer and a matching deterministic parser.

conversation = begin, { turn }
turn         = role opening marker, content, role closing marker | other[0], content, other[1], content, other[2]
content      = text without control strings, in which &#N; encodes code point N
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

_CHAR_REFERENCE = re.compile(r"&#([0-9]{1,6});")
_REFERENCE_CHARACTERS = set("&#;0123456789")

# The opening and closing control strings for each role.
INSTRUCT_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


class Turn(NamedTuple):
    role: str
    text: str


class Rendering(NamedTuple):
    """Rendered turns and the spans that contribute to the training loss (code point offsets, end exclusive)."""

    text: str
    loss_spans: list[tuple[int, int]]
    n_escaped: int


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format."""

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=INSTRUCT_MARKERS.copy
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    """Fallback markers for roles not in ``markers``: before the role name, before the text and after the text."""
    trained_roles: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self) -> None:
        openings = [
            self.begin,
            self.other[0],
            *(opening for opening, _ in self.markers.values()),
        ]
        if len(set(openings)) < len(openings) or not all(self.control_strings):
            raise ValueError(
                "Control strings cannot be empty, and each role needs an opening of its own"
            )
        if _REFERENCE_CHARACTERS & set("".join(self.control_strings)):
            raise ValueError(
                "Control strings cannot hold digits, '&', '#' or ';', which escapes are made of"
            )

    @cached_property
    def control_strings(self) -> list[str]:
        """All control strings in the order the parser tries them, longest first."""
        strings = {
            self.begin,
            *self.other,
            *(marker for pair in self.markers.values() for marker in pair),
        }
        return sorted(strings, key=lambda string: (-len(string), string))

    def render(self, turns: Sequence[Turn], with_begin: bool = True) -> Rendering:
        """Render ``turns`` as text that round-trips through ``parse``. Turns are escaped only when necessary."""
        blocks = [self.begin] if with_begin else []
        spans = []
        offset = sum(map(len, blocks))
        n_escaped = 0
        for turn in turns:
            prefix, content, suffix = self._settle(turn)
            if turn.role in self.trained_roles:
                spans.append(
                    (offset + len(prefix), offset + len(prefix) + len(content))
                )
            blocks.append(prefix + content + suffix)
            offset += len(blocks[-1])
            n_escaped += content != turn.text
        text = "".join(blocks)
        if self.parse(text) != list(turns):
            raise ValueError(
                "The template is ambiguous: its control strings run into one another"
            )
        return Rendering(text, spans, n_escaped)

    def parse(self, text: str) -> list[Turn] | None:
        """Parse a full or partial conversation into turns. Return None if the text does not match the grammar."""
        leading, *tokens = self._control.split(text)
        markers = tokens[::2]
        contents = [unescape(content) for content in tokens[1::2]]
        turns = []
        pos = int(tokens[:2] == [self.begin, ""])
        while pos < len(markers):
            if (role := self._roles.get(tuple(markers[pos : pos + 2]))) is not None:
                turns.append(Turn(role, contents[pos]))
                pos += 2
            elif tuple(markers[pos : pos + 3]) == self.other:
                turns.append(Turn(contents[pos], contents[pos + 1]))
                pos += 3
            else:
                return None
            if contents[pos - 1]:
                return None
        return None if leading else turns

    def _settle(self, turn: Turn) -> tuple[str, str, str]:
        """Return (prefix, content, suffix), using the lowest escaping level at which the turn round-trips."""
        for pattern in self._escalations:
            role, content = (
                pattern.sub(_to_char_reference, value) if pattern else value
                for value in turn
            )
            prefix, suffix = self.markers.get(turn.role) or (
                self.other[0] + role + self.other[1],
                self.other[2],
            )
            if self.parse(prefix + content + suffix) == [turn]:
                return prefix, content, suffix
        raise ValueError(f"The template cannot hold a turn of the role {turn.role!r}")

    @cached_property
    def _escalations(self) -> list[re.Pattern | None]:
        """Escape patterns, from least to most aggressive.

        The levels are: no escaping; the first character of each control string or character reference;
        and ``&`` plus every character used in a control string.
        """
        first_char_pattern = f"(?={self._control.pattern}|{_CHAR_REFERENCE.pattern})."
        all_chars_pattern = _alternation_pattern({"&", *"".join(self.control_strings)})
        return [
            None,
            re.compile(first_char_pattern, re.DOTALL),
            re.compile(all_chars_pattern),
        ]

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(_alternation_pattern(self.control_strings))

    @cached_property
    def _roles(self) -> dict[tuple[str, str], str]:
        return {tuple(pair): role for role, pair in self.markers.items()}


def unescape(content: str) -> str:
    """Decode the numeric character references in a turn's content."""
    return _CHAR_REFERENCE.sub(lambda match: chr(int(match[1])), content)


def _to_char_reference(match: re.Match) -> str:
    return f"&#{ord(match[0])};"


def _alternation_pattern(strings: Iterable[str]) -> str:
    return f"({'|'.join(map(re.escape, strings))})"
