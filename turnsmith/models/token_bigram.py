"""A count-based bigram language model that Spark can fit on a corpus of any size.

The model is a (token, next_token, n) table. Adding the transition counts of training blocks to a
prior table is maximum a posteriori adaptation (Bacchiani and Roark, 2003). Counts are additive, so a
single pass over the blocks yields models for progressively larger portions of the training data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnsmith.functions.numbers import total, integer_divide
from turnsmith.schemas import TRAIN, VAL

PORTIONS = 10

DISCOUNT = 0.75
"""Absolute discount subtracted from each observed transition count to reserve mass for unseen transitions."""


def cumulative_counts(
    blocks: DataFrame, portions: int = PORTIONS, prior: DataFrame | None = None
) -> DataFrame:
    """Split the training tokens into equal portions and count transitions cumulatively for each ``n_portions``.

    ``n`` is the count in ``prior`` plus the first ``n_portions`` portions; ``held_out`` is the validation count.
    """
    if portions < 1:
        raise ValueError(f"There must be at least one portion, got {portions}")
    is_training = F.col("split") == TRAIN
    n_tokens, block_size = (
        blocks.filter(is_training).agg(F.sum("n_tokens"), F.max("n_tokens")).first()
    )
    position = F.col("block_no") * (block_size or 0) + F.col("_offset")
    next_tokens = F.slice("token_ids", 2, F.col("n_tokens"))
    transitions = (
        blocks.filter(F.col("split").isin(TRAIN, VAL))
        .select("*", F.posexplode(next_tokens).alias("_offset", "next_token"))
        .groupBy(
            F.when(
                is_training, integer_divide(position * portions, n_tokens or 1) + 1
            ).alias("portion"),
            F.get("token_ids", F.col("_offset")).alias("token"),
            "next_token",
        )
        .agg(F.count("*").alias("n"))
    )
    if prior is not None:
        transitions = transitions.unionByName(prior.withColumn("portion", F.lit(0)))

    def sum_counts_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("n")))

    return (
        transitions.withColumn(
            "n_portions", F.explode(F.sequence(F.lit(0), F.lit(portions)))
        )
        .groupBy("n_portions", "token", "next_token")
        .agg(
            sum_counts_where(F.col("portion") <= F.col("n_portions")).alias("n"),
            sum_counts_where(F.col("portion").isNull()).alias("held_out"),
        )
    )


def held_out_losses(
    counts: DataFrame, vocab_size: int, discount: float = DISCOUNT
) -> DataFrame:
    """Return the transition count and mean validation cross-entropy (nats) of each ``cumulative_counts`` model.

    Probabilities use Kneser-Ney smoothing (1995). Each window partition has at most ``vocab_size`` rows.
    """
    if not 0 < discount <= 1:
        raise ValueError(f"The discount must be above 0 and at most 1, got {discount}")
    is_seen = (F.col("n") > 0).cast("int")
    token_window, next_token_window = (
        Window.partitionBy("n_portions", name) for name in ("token", "next_token")
    )
    # One row per model, so it is safe to broadcast.
    distinct_bigram_counts = counts.groupBy("n_portions").agg(
        F.sum(is_seen).alias("_kinds")
    )
    continuation_prob = (F.sum(is_seen).over(next_token_window) + 1) / (
        F.col("_kinds") + vocab_size
    )
    count_adjustment = (
        F.sum(is_seen).over(token_window) * F.col("_fallback") - is_seen
    ) * discount
    smoothed_prob = F.coalesce(
        F.try_divide(F.col("n") + count_adjustment, F.sum("n").over(token_window)),
        "_fallback",
    )
    loss = F.try_divide(
        F.sum(F.col("held_out") * F.col("_surprise")), F.sum("held_out")
    )
    return (
        counts.join(F.broadcast(distinct_bigram_counts), "n_portions")
        .withColumn("_fallback", continuation_prob)
        .withColumn("_surprise", -F.log(smoothed_prob))
        .groupBy("n_portions")
        .agg(F.sum("n").alias("n_transitions"), loss.alias("held_out_loss"))
    )
