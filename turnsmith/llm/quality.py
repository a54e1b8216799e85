"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules reject documents that are too short or too repetitive. The rest are converted to feature vectors
and rejected if they are far from their stratum's robust estimate (see ``robust``). Everything runs as Spark SQL.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.llm import robust
from turnsmith.llm.documents import (
    KEY,
    WHITE_SPACE,
    WORD,
    document_key,
    text_or_empty,
    anti_join_documents,
)
from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Maps each feature expression to its tolerance: the variation seen in ordinary prose with no loss of quality.
# The square root stabilizes the variance of a proportion across small and large values.
# A proportion adds at most 1 / tolerance to the distance. No fixed rule limits duplicate lines, so their tolerance
# must be small enough for that feature alone to reject a document.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.125,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

_STRATA = ("lang", "source")
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and for outlier detection."""

    min_words: int = 50
    max_repeat_pct: int = 50
    support: float = 0.6
    """Fraction of a stratum assumed to be inliers, so duplicated junk is detected even if it makes up a third."""
    false_alarm_rate: float = 1e-9
    """Fraction of normally distributed points that would be rejected."""
    min_stratum: int = 60
    """Minimum documents per stratum. Smaller strata fall back to the language level, then to the whole corpus."""

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and 0 < self.false_alarm_rate < 1):
            raise ValueError("Need 0.5 <= support < 1 and 0 < false_alarm_rate < 1")


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``text_statistics``, base_failed, the Mahalanobis distance and kept for each input row.

    A null or empty text has no words and fails the fixed rules. A null language or source forms its own
    stratum, and ids do not affect the result. Duplicate rows each count and get the same result. The distance is
    null if a document fails the fixed rules, or if the corpus is too small for any estimate, in which case only
    the fixed rules apply. An empty table returns no rows.
    """
    is_too_short = F.col("n_words") < max(1, rules.min_words)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col(
        "n_words"
    )
    feature_vector = F.array(
        *[F.expr(feature) / tolerance for feature, tolerance in FEATURES.items()]
    )
    doc_features = (
        materialize(text_statistics(docs), "statistics")
        .withColumn("base_failed", is_too_short | is_repetitive)
        .withColumns(
            {
                "point": F.when(~F.col("base_failed"), feature_vector),
                "origin": F.struct(*_STRATA),
            }
        )
    )
    estimates = _estimates_by_lang_and_source(
        doc_features.filter("NOT base_failed"), rules
    )
    max_distance = (
        robust.chi_square_quantile(1 - rules.false_alarm_rate, len(FEATURES)) ** 0.5
    )
    return (
        join_keys(
            doc_features, estimates, ["origin"], "left", robust.MAX_BROADCAST_ESTIMATES
        )
        .withColumn("distance", F.sqrt(F.abs(robust.squared_distance(len(FEATURES)))))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & F.coalesce(F.col("distance") <= max_distance, F.lit(True)),
        )
        .drop("origin", "point", "center", "precision")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns."""
    return anti_join_documents(
        docs, assess_quality(docs, rules).filter("NOT kept"), *_STRATA
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, lang, source, doc_key and counts per row, without a shuffle and in O(n log n) for n words.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    id_cols = ["doc_id", *_STRATA]
    tokenized = docs.select(
        *id_cols, document_key(*_STRATA).alias(KEY), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": F.array_remove(F.split(text, f"{WHITE_SPACE}+"), ""),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
    }
    stats = tokenized.select(
        *id_cols,
        KEY,
        *[count.cast("long").alias(name) for name, count in counts.items()],
        "words",
        _sorted_ngram_hashes(words).alias("hashes"),
    )
    return (
        stats.withColumn("windows", _candidate_duplicate_ngrams(words, F.col("hashes")))
        .withColumn(
            "n_repeat_words", _count_repeated_words(F.col("windows")).cast("long")
        )
        .drop("words", "hashes", "windows")
    )


def _ngram_at(words: Column, start: Column) -> Column:
    return F.concat_ws(" ", *[words[start + i] for i in range(REPEAT_WINDOW)])


def _sorted_ngram_hashes(words: Column) -> Column:
    """Pack each n-gram's hash (high bits) and start (low bits) and sort. Longs sort much faster than strings."""

    def hash_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(_ngram_at(words, start)), _START_BITS).bitwiseOR(
            start
        )

    last_start = F.size(words) - REPEAT_WINDOW
    return F.when(
        last_start > 0,
        F.sort_array(F.transform(F.sequence(F.lit(0), last_start), hash_ngram)),
    )


def _candidate_duplicate_ngrams(words: Column, hashes: Column) -> Column:
    """Return the words and start of each n-gram with a non-unique hash, sorted so that duplicates are adjacent."""

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(_ngram_at(words, start).alias("words"), start.alias("start"))

    candidates = _filter_adjacent_duplicates(
        hashes, lambda packed: F.shiftright(packed, _START_BITS)
    )
    return F.sort_array(F.transform(candidates, unpack_ngram))


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, i: Column) -> Column:
        return (key(item) == key(F.get(items, i - 1))) | (
            key(item) == key(F.get(items, i + 1))
        )

    return F.filter(items, has_adjacent_duplicate)


def _count_repeated_words(ngrams: Column) -> Column:
    starts = _filter_adjacent_duplicates(ngrams, lambda ngram: ngram["words"])["start"]
    word_indices = F.flatten(
        F.transform(
            starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
        )
    )
    return F.coalesce(F.array_size(F.array_distinct(word_indices)), F.lit(0))


def _estimates_by_lang_and_source(
    valid_docs: DataFrame, rules: QualityRules
) -> DataFrame:
    """For each language and source, return the estimate of the most specific stratum with enough documents."""
    levels = [
        F.struct(
            F.lit(level).alias("level"),
            *[
                F.when(F.lit(i < level), F.col("origin")[name]).alias(name)
                for i, name in enumerate(_STRATA)
            ],
        )
        for level in range(len(_STRATA) + 1)
    ]
    stratum = F.explode(F.array(*levels)).alias("stratum")
    estimates = robust.robust_estimates(
        valid_docs.select(stratum, "point"),
        len(FEATURES),
        rules.support,
        rules.min_stratum,
    )
    origin_strata = materialize(
        valid_docs.select("origin").distinct().select("origin", stratum), "origins"
    )
    candidates = join_keys(
        origin_strata, estimates, ["stratum"], "inner", robust.MAX_BROADCAST_ESTIMATES
    )
    most_specific = F.max_by(F.struct("center", "precision"), "stratum.level").alias(
        "estimate"
    )
    return materialize(
        candidates.groupBy("origin").agg(most_specific).select("origin", "estimate.*"),
        "estimates",
    )
