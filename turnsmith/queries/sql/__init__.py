"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Statements refer to tables by name. A ``{{name}}`` placeholder expands to another statement in
this directory or to one of the constants below.
"""

import re
from importlib import resources

from turnsmith.functions import chat, wordlists

_CONSTANTS = {
    "bos": repr(chat.BOS),
    "eot": repr(chat.EOT),
    "system_header": repr(chat.SYSTEM_HEADER),
    "user_header": repr(chat.USER_HEADER),
    "assistant_header": repr(chat.ASSISTANT_HEADER),
    "any_marker": r"'<\|(?:begin_of_text|start_header_id|end_header_id|eot_id)\|>'",
    "word": r"'[^\p{Z}\t-\r\x1c-\x1f\x85]+'",
    "outer_white_space": r"'^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$'",
    "stop_words": repr(list(wordlists.STOP_WORDS)),
    "technical_terms": repr(list(wordlists.TECHNICAL_TERMS)),
    "resolution_phrases": repr(list(wordlists.RESOLUTION_PHRASES)),
    "filler_words": repr(list(wordlists.FILLER_WORDS)),
    "relevance_keywords": repr(list(wordlists.RELEVANCE_KEYWORDS)),
}


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders."""
    return expand_template(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_template(sql: str) -> str:
    """Replace each placeholder in ``sql`` with the constant or statement it references."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _CONSTANTS.get(match[1]) or load_statement(match[1]),
        sql,
    )
