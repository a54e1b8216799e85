"""Build a training mixture that upsamples small sources by temperature sampling, using only Spark SQL.

A source's weight is its token share raised to an exponent, the inverse temperature: 1 preserves the corpus
distribution and 0 weights all sources equally. The weight determines the source's token budget. Its documents
are hashed into blocks, and each epoch reads the blocks in a new seeded permutation until the budget is
exhausted. A source with n documents has about sqrt(n) blocks, so no window partition sorts more rows than
that, and the texts themselves are not shuffled.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from turnsmith.llm.documents import WORD, document_key, text_or_empty
from turnsmith.operators.columns import unused_name
from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize

_BISECTION_STEPS_PER_PASS = 7
_BISECTION_PASSES = 3
_MAX_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixRules:
    """Sampling settings. The exponent is lowered from 1 until ``target_entropy`` or ``max_epochs`` is reached."""

    target_entropy: float = 0.999
    """Target entropy of the source weights, as a fraction of the entropy of uniform weights."""
    max_epochs: float = 2.0
    """Maximum number of passes over any source."""
    budget: float = 1.0
    """Number of tokens to sample, as a multiple of the corpus token count."""
    seed: int = 42
    token_column: str | None = None
    """Column of token counts; defaults to counting words. One end-of-document token is added in both cases."""

    def __post_init__(self) -> None:
        if not (0 <= self.target_entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "Need 0 <= target_entropy <= 1 and 0 < budget <= max_epochs"
            )


def mixture_schedule(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Return one row per sample: doc_id, source, epoch, block, block_order, n_tokens and the source's plan.

    Sorting by ``block_order`` gives a randomized training order. The plan columns are ``share``, ``exponent``,
    ``weight`` and ``budget_tokens``; the budget is met to within half a document. A null source is treated as a
    separate source, a null or empty text counts as one token, and ids may be null. Duplicate rows are sampled
    together as a single document. An empty table returns no rows.
    """
    sizes = _compute_document_sizes(docs, rules)
    sampled = _explode_epochs(
        sizes,
        _build_sampling_plans(sizes, rules),
        F.col("lot"),
        rules.seed,
        "plan",
        "epoch",
    )
    plan, sampling_key = F.col("plan"), F.col("lot")
    return sampled.select(
        "doc_id",
        "source",
        "epoch",
        F.pmod(sampling_key, plan["n_blocks"]).alias("block"),
        _block_order(plan, sampling_key, F.col("epoch"), rules.seed).alias(
            "block_order"
        ),
        "n_tokens",
        *[
            plan[name].alias(name)
            for name in ("share", "exponent", "weight", "budget_tokens")
        ],
    )


def mix_sources(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Return each row, with all its columns, as many times as ``mixture_schedule`` samples it."""
    plan_col = unused_name(docs, "plan")
    epoch_col = unused_name(docs, "epoch")
    plans = _build_sampling_plans(_compute_document_sizes(docs, rules), rules)
    return _explode_epochs(
        docs, plans, _sampling_key(rules.seed), rules.seed, plan_col, epoch_col
    ).drop(plan_col, epoch_col)


def _sampling_key(seed: int) -> Column:
    """Return a seeded hash that determines a document's block and its position within that block."""
    return F.xxhash64(F.lit(seed), document_key())


def _block_order(
    plan: Column, sampling_key: Column, epoch: Column, seed: int
) -> Column:
    return F.xxhash64(
        F.lit(seed), "source", epoch, F.pmod(sampling_key, plan["n_blocks"])
    )


def _compute_document_sizes(docs: DataFrame, rules: MixRules) -> DataFrame:
    raw_count = (
        F.col(rules.token_column)
        if rules.token_column
        else F.regexp_count(text_or_empty(), F.lit(WORD))
    )
    n_tokens = (F.greatest(raw_count.cast("long"), F.lit(0)) + 1).alias("n_tokens")
    return materialize(
        docs.select(
            "doc_id", "source", _sampling_key(rules.seed).alias("lot"), n_tokens
        ),
        "sizes",
    )


def _with_plan(df: DataFrame, plans: DataFrame, plan_col: str = "plan") -> DataFrame:
    """Join each row to its source's ``plan`` struct. Wrapping the join key in a struct makes the join null-safe."""
    key = unused_name(df, "source_key")
    keyed_plans = plans.select(
        F.struct("source").alias(key), F.col("plan").alias(plan_col)
    )
    return join_keys(
        df.withColumn(key, F.struct("source")),
        keyed_plans,
        [key],
        "inner",
        _MAX_BROADCAST_SOURCES,
    ).drop(key)


def _explode_epochs(
    df: DataFrame,
    plans: DataFrame,
    sampling_key: Column,
    seed: int,
    plan_col: str,
    epoch_col: str,
) -> DataFrame:
    plan = F.col(plan_col)
    order = _block_order(plan, sampling_key, plan["full_epochs"], seed)
    in_last_epoch = (order < plan["last_block"]) | (
        (order == plan["last_block"]) & (sampling_key <= plan["last_lot"])
    )
    n_epochs = plan["full_epochs"] + F.when(in_last_epoch, 1).otherwise(0)
    epochs = F.when(n_epochs > 0, F.sequence(F.lit(0).cast("long"), n_epochs - 1))
    return _with_plan(df, plans, plan_col).withColumn(epoch_col, F.explode(epochs))


def _build_sampling_plans(sizes: DataFrame, rules: MixRules) -> DataFrame:
    """Compute each source's budget and the cutoff (block and sampling key) for its final, partial epoch."""
    plan, n_tokens = F.col("plan"), F.col("n_tokens")
    order = _block_order(plan, F.col("lot"), plan["full_epochs"], rules.seed)

    def compute_remaining_budget(df: DataFrame, step: Column) -> DataFrame:
        step_totals = df.groupBy("source", "plan", step.alias("step")).agg(
            F.sum(n_tokens).alias("n_tokens")
        )
        preceding_tokens = (
            F.sum(n_tokens).over(Window.partitionBy("source").orderBy("step"))
            - n_tokens
        )
        return step_totals.withColumn("left", plan["left"] - preceding_tokens)

    blocks = compute_remaining_budget(
        _with_plan(sizes, _compute_budgets(sizes, rules)), order
    )
    block_plan = plan.withField("last_block", F.col("step")).withField(
        "left", F.col("left")
    )
    last_blocks = blocks.filter(F.col("left").between(0, n_tokens - 1)).select(
        "source", block_plan.alias("plan")
    )
    last_block_docs = _with_plan(sizes, materialize(last_blocks, "blocks")).filter(
        order == plan["last_block"]
    )
    cutoff_key = F.max(F.when(2 * F.col("left") >= n_tokens, F.col("step"))).alias(
        "last_lot"
    )
    cutoffs = (
        compute_remaining_budget(last_block_docs, F.col("lot"))
        .groupBy("source", "plan")
        .agg(cutoff_key)
    )
    return materialize(
        cutoffs.select(
            "source", plan.withField("last_lot", F.col("last_lot")).alias("plan")
        ),
        "plan",
    )


def _compute_budgets(sizes: DataFrame, rules: MixRules) -> DataFrame:
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    totals = materialize(totals, "sources")
    n_sources, n_tokens = totals.agg(
        F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(1))
    ).first()
    sources = totals.withColumn("share", F.col("n_tokens") / n_tokens)
    exponent, normaliser = (
        _bisect_exponent(sources, n_sources, rules) if n_sources > 1 else (1.0, 1.0)
    )
    weight = F.pow("share", exponent) / normaliser
    budgets = sources.withColumn(
        "budget_tokens", F.round(weight * (rules.budget * n_tokens)).cast("long")
    )
    plan = F.struct(
        "share",
        F.lit(exponent).alias("exponent"),
        weight.alias("weight"),
        "budget_tokens",
        F.ceil(F.sqrt("n_docs")).alias("n_blocks"),
        F.expr("budget_tokens DIV n_tokens").alias("full_epochs"),
        F.expr("budget_tokens % n_tokens").alias("left"),
    )
    return budgets.select("source", plan.alias("plan"))


def _bisect_exponent(
    sources: DataFrame, n_sources: int, rules: MixRules
) -> tuple[float, float]:
    """Find the exponent by bisection and return it with its normaliser, the sum of ``share ** exponent``.

    Entropy and epoch count both decrease as the exponent increases. Each Spark job evaluates every midpoint
    that the next few bisection steps can reach.
    """
    target_entropy = rules.target_entropy * math.log(n_sources)

    def can_lower_exponent(trial: Row) -> bool:
        return trial.entropy < target_entropy and trial.epochs <= rules.max_epochs

    start = 0.0
    step_size = 1.0
    n_steps = 1 << _BISECTION_STEPS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        step_size /= n_steps
        trials = _evaluate_exponents(sources, start, step_size, n_steps, rules.budget)
        high_index = min(
            n_steps, max(1, bisect_left(trials, True, key=can_lower_exponent))
        )
        low = trials[high_index - 1]
        high = trials[high_index]
        start = low.exponent
    chosen = (
        low if can_lower_exponent(high) and low.epochs <= rules.max_epochs else high
    )
    return chosen.exponent, chosen.normaliser


def _evaluate_exponents(
    sources: DataFrame, start: float, step_size: float, n_steps: int, budget: float
) -> list[Row]:
    grid = sources.select(
        "share", F.explode(F.sequence(F.lit(0), F.lit(n_steps))).alias("step")
    )
    weighted = grid.withColumn(
        "exponent", start + step_size * F.col("step")
    ).withColumn("mass", F.pow("share", "exponent"))
    mass, normaliser = F.col("mass"), F.sum("mass")
    trials = weighted.groupBy("exponent").agg(
        normaliser.alias("normaliser"),
        (F.ln(normaliser) - F.sum(mass * F.ln(mass)) / normaliser).alias("entropy"),
        (budget * F.max(mass / F.col("share")) / normaliser).alias("epochs"),
    )
    return sorted(trials.collect())
