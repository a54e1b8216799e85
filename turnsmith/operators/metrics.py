"""Per-model evaluation metrics over scored answers.

The classification metrics use the reference answer's relevance label as ground truth, so they measure
whether a model gives a technical answer when the human helper did. A zero denominator yields 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnsmith.functions.numbers import percent, ratio_or_zero
from turnsmith.operators.ordered import first_n_per_group, with_running_totals
from turnsmith.scratch import materialize

BASELINE_MODEL = "base"

SCORE_COLUMNS = ("rouge_l", "prediction_label", "reference_label")
METRIC_COMPONENTS = ("rouge_l_sum", "tp", "fp", "fn", "tn")
HEADLINE_METRICS = ("mean_rouge_l", "relevance_pct", "accuracy", "f1")


def metric_components(
    rouge_l: Column, predicted: Column, actual: Column
) -> dict[str, Column]:
    """Return a scored answer's contribution to ``METRIC_COMPONENTS``. All metrics derive from their sums.

    ROUGE-L is cast to decimal so that totals do not depend on summation order.
    """
    confusion_cells = [
        predicted * actual,
        predicted * (1 - actual),
        (1 - predicted) * actual,
    ]
    components = [
        rouge_l.cast("decimal(26,18)"),
        *confusion_cells,
        (1 - predicted) * (1 - actual),
    ]
    return dict(zip(METRIC_COMPONENTS, components))


def metrics_from_totals(prefix: str = "") -> dict[str, Column]:
    """Return all metrics by name from the summed ``METRIC_COMPONENTS``, whose columns may have a ``prefix``."""
    rouge_l_sum, tp, fp, fn, tn = (F.col(prefix + name) for name in METRIC_COMPONENTS)
    n_scored = tp + fp + fn + tn
    return {
        "n_scored": n_scored,
        "mean_rouge_l": F.try_divide(rouge_l_sum.cast("double"), n_scored),
        "relevance_pct": percent(tp + fp, n_scored),
        "accuracy": ratio_or_zero(tp + tn, n_scored),
        **_class_metrics(tp, fp, fn),
    }


def summarise(
    scored: DataFrame, group_cols: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute the confusion matrix counts, ``n_scored`` and all metrics for each group."""
    sums = _sum_components(metric_components(*map(F.col, SCORE_COLUMNS)))
    return (
        scored.groupBy(*group_cols)
        .agg(*sums)
        .withColumns(metrics_from_totals())
        .drop("rouge_l_sum")
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Return five rows per model: one per class, the accuracy, and the macro and weighted averages."""
    tp, fp, fn, tn, n_scored = map(F.col, ("tp", "fp", "fn", "tn", "n_scored"))
    negative = _class_metrics(tn, fn, fp)
    positive = _class_metrics(tp, fp, fn)
    null_metric = F.lit(None).cast("double")

    def average_metrics(
        negative_weight: Column | int, positive_weight: Column | int
    ) -> dict[str, Column]:
        total_weight = negative_weight + positive_weight
        return {
            name: (negative[name] * negative_weight + positive[name] * positive_weight)
            / total_weight
            for name in positive
        }

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [
            metrics.get(metric, null_metric).alias(metric) for metric in positive
        ]
        return F.struct(
            F.lit(name).alias("entry"), *metric_cols, support.alias("support")
        )

    entries = F.array(
        build_entry("not_relevant", negative, tn + fp),
        build_entry("relevant", positive, tp + fn),
        build_entry("accuracy", {"f1": F.col("accuracy")}, n_scored),
        build_entry("macro_avg", average_metrics(1, 1), n_scored),
        build_entry("weighted_avg", average_metrics(tn + fp, tp + fn), n_scored),
    )
    return summarise(scored).select("model_name", F.inline(entries))


def compare_models(scored: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """Compare each model's headline metrics with the baseline's on the examples that both answered.

    Uses a window over each example's few answers instead of a self-join, which would score them twice.
    """
    baseline_scores = F.when(F.col("model_name") == baseline, F.struct(*SCORE_COLUMNS))
    with_baseline = scored.withColumn(
        "_base", F.max(baseline_scores).over(Window.partitionBy("example_id"))
    )
    model_components = metric_components(*map(F.col, SCORE_COLUMNS))
    baseline_components = metric_components(
        *[F.col("_base")[name] for name in SCORE_COLUMNS]
    )
    model_metrics = metrics_from_totals()
    baseline_metrics = metrics_from_totals("base_")
    return (
        with_baseline.filter(F.col("_base").isNotNull())
        .groupBy("model_name")
        .agg(
            *_sum_components(model_components),
            *_sum_components(baseline_components, "base_"),
        )
        .select(
            "model_name",
            model_metrics["n_scored"].alias("n_examples"),
            *[model_metrics[name].alias(name) for name in HEADLINE_METRICS],
            *[
                baseline_metrics[name].alias(f"base_{name}")
                for name in HEADLINE_METRICS
            ],
        )
    )


def rank_checkpoints(scored: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """Return each model's headline metrics and rank (``place``) on the examples that all models answered.

    Checkpoints are ranked by mean ROUGE-L, then accuracy, then name, and ``is_selected`` flags the top one.
    The rank is null for the baseline, and for every model if there are no shared examples.
    """
    scores = materialize(
        scored.select("model_name", "example_id", *SCORE_COLUMNS), "scores"
    )
    n_models = scores.select("model_name").distinct().count()
    flagged = scores.withColumn(
        "_shared", F.count("*").over(Window.partitionBy("example_id")) == n_models
    )
    components = metric_components(*map(F.col, SCORE_COLUMNS))
    shared_sums = _sum_components(
        {name: F.when(F.col("_shared"), expr) for name, expr in components.items()}
    )
    totals = flagged.groupBy("model_name").agg(
        F.count("*").alias("n_answered"),
        F.count_if("_shared").alias("n_shared"),
        *shared_sums,
    )
    has_metrics = F.col("n_shared") > 0
    metrics = metrics_from_totals()
    with_metrics = totals.withColumns(
        {name: F.when(has_metrics, metrics[name]) for name in HEADLINE_METRICS}
    )
    eligible = has_metrics & (F.col("model_name") != baseline)
    window = Window.partitionBy(eligible).orderBy(
        F.round("mean_rouge_l", 9).desc(), F.desc("accuracy"), "model_name"
    )
    ranked = with_metrics.drop(*METRIC_COMPONENTS).withColumn(
        "place", F.when(eligible, F.row_number().over(window))
    )
    return ranked.withColumn("is_selected", F.col("place").eqNullSafe(1))


def example_previews(
    predictions: DataFrame, n: int = 3, max_chars: int = 250
) -> DataFrame:
    """Return each model's first ``n`` examples, with text columns truncated to ``max_chars``."""
    text_cols = ("context", "reference_answer", "prediction")
    examples = first_n_per_group(predictions, ["model_name"], ["example_id"], n, "pos")
    truncated_cols = [F.substring(name, 1, max_chars).alias(name) for name in text_cols]
    return examples.select("model_name", "pos", "example_id", *truncated_cols)


def evaluation_progress(scored: DataFrame, interval: int = 10) -> DataFrame:
    """Return each model's running mean ROUGE-L every ``interval`` examples, in ``example_id`` order."""
    scores = materialize(scored.select("model_name", "example_id", "rouge_l"), "scores")
    value_exprs = {"n_scored": F.lit(1), "_sum": F.col("rouge_l")}
    running_totals = with_running_totals(
        scores, "model_name", ["example_id"], value_exprs
    )
    running_mean = (F.col("_sum") / F.col("n_scored")).alias("running_rouge_l")
    return running_totals.filter(F.col("n_scored") % interval == 0).select(
        "model_name", "n_scored", "example_id", running_mean
    )


def _sum_components(components: dict[str, Column], prefix: str = "") -> list[Column]:
    return [F.sum(expr).alias(prefix + name) for name, expr in components.items()]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
