"""Column expressions for rendering and parsing the chat template.

A chat is ``BOS``, a system block, then alternating user and assistant blocks. A block is a role
header, two newlines, the body and ``EOT``. Special tokens are never escaped, so one inside a message
is parsed as part of the template.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnsmith.functions.text import quote_pattern, replace_each, strip, words

# The special tokens of the chat template, in the order of their token ids.
BOS = "<|begin_of_text|>"
START_HEADER = "<|start_header_id|>"
END_HEADER = "<|end_header_id|>"
EOT = "<|eot_id|>"
MARKERS = (BOS, START_HEADER, END_HEADER, EOT)

ROLES = ("system", "user", "assistant")
SYSTEM_HEADER, USER_HEADER, ASSISTANT_HEADER = (
    START_HEADER + role + END_HEADER for role in ROLES
)
REPLY_PREFIX = ASSISTANT_HEADER + "\n\n"
MARKER_PATTERN = "|".join(map(quote_pattern, MARKERS))

SYSTEM_PROMPT = "You give Linux support. Answer with correct commands."

# End-of-utterance and end-of-turn tags that corpus tools leave in messages, with their replacements.
CONTEXT_TAGS = (("__eou__", " "), ("__eot__", " | "))
RESPONSE_TAGS = (("__eou__", " "), ("__eot__", " "))


def strip_corpus_markers(context: Column, response: Column) -> tuple[Column, Column]:
    """Replace corpus tags in the context and response, and trim surrounding whitespace."""
    return strip(replace_each(context, CONTEXT_TAGS)), strip(
        replace_each(response, RESPONSE_TAGS)
    )


def render_turn(context: Column, response: Column) -> Column:
    """Render a context-response pair as a user block followed by an assistant block."""
    question, answer = strip_corpus_markers(context, response)
    return F.concat(
        F.lit(USER_HEADER + "\n\n"),
        question,
        F.lit(EOT + REPLY_PREFIX),
        answer,
        F.lit(EOT),
    )


def render_chat(turns: Column, system_prompt: str = SYSTEM_PROMPT) -> Column:
    """Render the full text of a chat from an array of ``render_turn`` results."""
    prefix = f"{BOS}{SYSTEM_HEADER}\n\n{system_prompt}{EOT}"
    return F.concat(F.lit(prefix), F.array_join(turns, ""))


def count_user_turns(chat: Column) -> Column:
    """Count the user blocks in a chat."""
    return F.regexp_count(chat, F.lit(quote_pattern(USER_HEADER)))


def extract_replies(chat: Column) -> Column:
    """Extract the text after each assistant header, up to the next EOT or assistant header."""
    segments = F.split(chat, quote_pattern(ASSISTANT_HEADER))
    return F.transform(
        F.filter(segments, lambda _, index: index > 0),
        lambda segment: F.substring_index(segment, EOT, 1),
    )


def message_bodies(chat: Column) -> Column:
    """Extract the text after each user or assistant header, up to the next special token."""
    header_pattern = (
        f"(?:{quote_pattern(USER_HEADER)}|{quote_pattern(ASSISTANT_HEADER)})"
    )
    body_pattern = f"((?:[^<]++|(?!{MARKER_PATTERN})<)*+)"
    return F.regexp_extract_all(chat, F.lit(header_pattern + body_pattern), 1)


def _after_last_reply_header(chat: Column) -> Column:
    return F.substring_index(chat, ASSISTANT_HEADER, -1)


def last_reply(chat: Column) -> Column:
    """Return the trimmed body of the last assistant block or, if there is none, the text up to the first EOT."""
    return strip(F.substring_index(_after_last_reply_header(chat), EOT, 1))


def before_last_reply(chat: Column) -> Column:
    """Return the trimmed text before the last assistant header, or an empty string if there is none."""
    suffix_length = F.length(_after_last_reply_header(chat)) + len(ASSISTANT_HEADER)
    return strip(F.left(chat, F.length(chat) - suffix_length))


def generation_prompt(context: Column) -> Column:
    """Append an open assistant block to the context for a model to complete."""
    return F.concat(context, F.lit(REPLY_PREFIX))


def display_text(context: Column) -> Column:
    """Format the context as one line, replacing special tokens and role names (even inside words) with spaces."""
    plain_text = replace_each(context, ((token, " ") for token in MARKERS + ROLES))
    return F.array_join(words(plain_text), " ")
