"""Convert held-out chats into evaluation examples, each with a context and a reference answer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions import chat
from turnsmith.functions.text import word_count
from turnsmith.operators.ordered import take_ordered

MIN_ANSWER_WORDS = 3
MIN_GOOD_ANSWER_WORDS = 5


def split_last_reply(chats: DataFrame) -> DataFrame:
    """Split each chat into the model's input ``context`` and its last reply, ``reference_answer``."""
    text = F.col("full_text")
    return chats.withColumns(
        {
            "context": chat.before_last_reply(text),
            "reference_answer": chat.last_reply(text),
        }
    )


def is_usable(min_words: int = MIN_ANSWER_WORDS) -> Column:
    """Check that the reference answer is long enough to score against; false if it is null."""
    return F.coalesce(word_count(F.col("reference_answer")) >= min_words, F.lit(False))


def is_good_reference(min_words: int = MIN_GOOD_ANSWER_WORDS) -> Column:
    """Check that the reference answer is long enough, is not a question and contains no link."""
    answer = F.col("reference_answer")
    return (
        is_usable(min_words) & ~answer.endswith("?") & ~F.lower(answer).contains("http")
    )


def usable_examples(chats: DataFrame, min_words: int = MIN_ANSWER_WORDS) -> DataFrame:
    """Keep chats with a usable last reply and add ``context``, ``reference_answer`` and ``prompt``."""
    examples = split_last_reply(chats).filter(is_usable(min_words))
    return examples.withColumn("prompt", chat.generation_prompt(F.col("context")))


def take_through_nth_usable(chats: DataFrame, n: int) -> DataFrame:
    """Return chats up to and including the ``n``-th usable one by id, or all chats if fewer are usable."""
    first_ids = (
        usable_examples(chats).select("example_id").orderBy("example_id").limit(n)
    )
    cutoff_id = first_ids.agg(F.when(F.count("*") == n, F.max("example_id"))).scalar()
    return chats.filter(F.coalesce(F.col("example_id") <= cutoff_id, F.lit(True)))


def first_valid_examples(chats: DataFrame, n: int = 100) -> DataFrame:
    """Return the first ``n`` usable examples by id, numbered in ``pos``, for a quick evaluation.

    ``n_skipped`` counts the unusable chats skipped while selecting them.
    """
    skipped_count = split_last_reply(take_through_nth_usable(chats, n)).agg(
        F.count_if(~is_usable())
    )
    return take_ordered(usable_examples(chats), ["example_id"], n).withColumn(
        "n_skipped", skipped_count.scalar()
    )
