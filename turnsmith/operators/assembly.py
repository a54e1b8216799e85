"""Assemble the context-response pairs of a dialogue into a single chat-formatted text."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.chat import SYSTEM_PROMPT, render_chat, render_turn
from turnsmith.operators.distributions import row_weight
from turnsmith.operators.ordered import first_n_per_group

CHAT_KEY = ("split", "dialogue_id")

TURN_ORDERS = {"gap": "time_gap_seconds", "time": "response_ts_epoch"}

TURN_ORDER = ("rank", "line_no", "is_echo")


@dataclass(frozen=True)
class AssemblyRules:
    """Settings for selecting the turns of a chat. A turn is one context-response pair."""

    order: str = "gap"
    """Ascending sort order of turns: ``gap`` sorts by response delay, ``time`` by response timestamp."""
    turn_cap: int | None = 5
    """Number of trailing turns to keep; ``None`` keeps all."""
    min_turns: int = 2
    max_turns: int = 15
    """Chats whose turn count after capping is outside [min_turns, max_turns] are dropped."""
    system_prompt: str = SYSTEM_PROMPT

    def __post_init__(self) -> None:
        if self.order not in TURN_ORDERS:
            raise ValueError(
                f"order must be one of {list(TURN_ORDERS)}, got {self.order!r}"
            )
        if self.turn_cap is not None and self.turn_cap < 1:
            raise ValueError(f"turn_cap must be positive or None, got {self.turn_cap}")

    @property
    def turns_needed(self) -> int:
        """Number of turns to collect per chat. ``max_turns + 1`` is enough to detect that a chat is too long."""
        return min(self.turn_cap or self.max_turns + 1, self.max_turns + 1)

    def allows(self, num_turns: Column) -> Column:
        """Return whether ``num_turns`` is within the allowed range."""
        return num_turns.between(self.min_turns, self.max_turns)


def collect_last_turns(
    pairs: DataFrame,
    rules: AssemblyRules = AssemblyRules(),
    group_cols: Sequence[str] = CHAT_KEY,
) -> DataFrame:
    """Return one row per group, with its last turns rendered and sorted in the ``turns`` array.

    Earlier pairs are filtered out before the shuffle, so large dialogues do not cause skew.
    """
    order_by = [*map(F.desc, TURN_ORDER), "context", "response"]
    last_pairs = first_n_per_group(
        with_turn_order(pairs, rules),
        group_cols,
        order_by,
        rules.turns_needed,
        "_place",
    )
    rendered = last_pairs.select(*group_cols, turn_struct().alias("_turn"))
    return rendered.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("_turn")).alias("turns")
    )


def with_turn_order(
    pairs: DataFrame, rules: AssemblyRules = AssemblyRules()
) -> DataFrame:
    """Add the derived sort columns used by ``TURN_ORDER``."""
    # A line logged twice is also paired with its own duplicate; sort that pair after the original one.
    is_echo = F.col("context") == F.col("response")
    return pairs.withColumns(
        {"rank": F.col(TURN_ORDERS[rules.order]), "is_echo": is_echo}
    )


def turn_struct() -> Column:
    """Build an element of the ``turns`` array from a row returned by ``with_turn_order``."""
    return F.struct(
        *TURN_ORDER, render_turn(F.col("context"), F.col("response")).alias("text")
    )


def tail(turns: Column, n: Column | int) -> Column:
    """Return the last ``n`` elements of an array, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(turns), 1, n))


def with_chat_text(
    groups: DataFrame, rules: AssemblyRules = AssemblyRules()
) -> DataFrame:
    """Add ``full_text``, ``num_turns`` and ``line_nos`` columns derived from the ``turns`` array."""
    return groups.withColumns(
        {
            "full_text": render_chat(F.col("turns.text"), rules.system_prompt),
            "num_turns": F.size("turns"),
            "line_nos": F.col("turns.line_no"),
        }
    )


def filter_turn_count(
    chats: DataFrame, rules: AssemblyRules = AssemblyRules()
) -> DataFrame:
    """Drop chats with too few or too many turns for training."""
    return chats.filter(rules.allows(F.col("num_turns")))


def assemble_chats(
    pairs: DataFrame,
    rules: AssemblyRules = AssemblyRules(),
    group_cols: Sequence[str] = CHAT_KEY,
) -> DataFrame:
    """Build one chat per group of pairs, with ``full_text``, ``num_turns`` and the turns' ``line_nos``."""
    chats = with_chat_text(collect_last_turns(pairs, rules, group_cols), rules)
    return filter_turn_count(chats, rules).drop("turns")


def count_pairs(pairs: DataFrame, group_cols: Sequence[str] = CHAT_KEY) -> DataFrame:
    """Count the pairs in each group as ``n_pairs``, before any turn cap is applied."""
    return pairs.groupBy(*group_cols).agg(F.sum(row_weight(pairs)).alias("n_pairs"))


def assemble_with_turn_caps(
    pairs: DataFrame, turn_caps: Sequence[int], rules: AssemblyRules = AssemblyRules()
) -> DataFrame:
    """Build the distinct chats for multiple turn caps in a single shuffle.

    The ``turn_caps`` column lists the caps that produce each chat, and ``truncated`` flags chats with dropped turns.
    """
    collected = collect_last_turns(pairs, replace(rules, turn_cap=max(turn_caps) + 1))
    caps = F.lit(list(turn_caps))
    n_turns = F.size("turns")
    lengths = F.array_distinct(F.transform(caps, lambda cap: F.least(cap, n_turns)))
    capped = collected.withColumn("num_turns", F.explode(lengths)).withColumns(
        {
            "turn_caps": F.filter(
                caps, lambda cap: F.least(cap, n_turns) == F.col("num_turns")
            ),
            "truncated": n_turns > F.col("num_turns"),
            "turns": tail(F.col("turns"), F.col("num_turns")),
        }
    )
    return filter_turn_count(with_chat_text(capped, rules), rules).drop("turns")
