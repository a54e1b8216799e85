"""Count corpus features, such as words or byte n-grams, and look up per-feature statistics.

The full feature table grows with the corpus, so it stays distributed. A bounded number of its most frequent
rows are broadcast to serve most lookups locally. The remaining features are joined with the table; they are
rare, so they create no hot keys. Each occurrence is resolved by exactly one of the two paths, so sums are exact.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.llm.batches import Batches, slices_by_size
from turnsmith.llm.documents import KEY, document_key, text_or_empty

MAX_BROADCAST_FEATURES = 250_000
MAX_BROADCAST_FEATURE_BYTES = 64

_MAX_HELD_BYTES = 12 << 20
_LEVELS_PER_DOUBLING = 16


@dataclass(frozen=True)
class FeatureExtractor:
    """Defines how features are extracted from text."""

    sql_type: str
    extract: Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]
    """Yields chunks of features from a batch of texts, with the source row index of each feature."""


def count_features(
    docs: DataFrame, extractor: FeatureExtractor, is_training: Column
) -> DataFrame:
    """Count the occurrences of each distinct ``feature`` in training rows (``n``) and in all rows (``n_all``)."""

    def count_partition(batches: Batches) -> Batches:
        buffer: list[pa.Table] = []
        for batch in slices_by_size(batches, "text"):
            train_mask = batch["trains"].to_numpy(zero_copy_only=False)
            for features, doc_idx in extractor.extract(batch["text"]):
                encoded = features.dictionary_encode()
                codes = encoded.indices.to_numpy()
                n, n_all = (
                    np.bincount(c, minlength=len(encoded.dictionary))
                    for c in (codes[train_mask[doc_idx]], codes)
                )
                buffer.append(
                    pa.table({"feature": encoded.dictionary, "n": n, "n_all": n_all})
                )
                if sum(table.nbytes for table in buffer) > _MAX_HELD_BYTES:
                    buffer = [_merge_counts(buffer)]
                    if buffer[0].nbytes > _MAX_HELD_BYTES // 2:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    texts = docs.select(
        text_or_empty().alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("trains"),
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"feature {extractor.sql_type}, n bigint, n_all bigint"
    )
    return partial_counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("n_all").alias("n_all")
    )


def sum_by_document(
    docs: DataFrame,
    extractor: FeatureExtractor,
    table: DataFrame,
    values: Mapping[str, Column],
) -> DataFrame:
    """Return one row per ``doc_key`` with ``n_features`` and the sum of each value over the document's features.

    ``table`` must be materialized and contain ``feature`` and ``n_all`` for every feature in ``docs``.
    """
    names = list(values)
    table = table.select(
        "feature",
        "n_all",
        *[value.cast("double").alias(name) for name, value in values.items()],
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _most_frequent(table).toArrow().combine_chunks()
    )

    def sum_frequent_features(batches: Batches) -> Batches:
        for batch in slices_by_size(batches, "text"):
            n_rows, lookup = batch.num_rows, broadcast_lookup.value
            n_features = np.zeros(n_rows, np.int64)
            sums = {name: np.zeros(n_rows) for name in names}
            rare_chunks = [lookup["feature"].slice(0, 0).combine_chunks()]
            n_rare = np.zeros(n_rows + 1, np.int32)
            for features, doc_idx in extractor.extract(batch["text"]):
                encoded = features.dictionary_encode()
                lookup_idx = _lookup_indices(encoded.dictionary, lookup["feature"])[
                    encoded.indices.to_numpy()
                ]
                is_rare = lookup_idx < 0
                n_features += np.bincount(doc_idx, minlength=n_rows)
                n_rare[1:] += np.bincount(doc_idx[is_rare], minlength=n_rows).astype(
                    np.int32
                )
                rare_chunks.append(features.filter(is_rare))
                for name in names:
                    sums[name] += np.bincount(
                        doc_idx,
                        np.append(lookup[name].to_numpy(), 0)[lookup_idx],
                        n_rows,
                    )
            rare_features = pa.ListArray.from_arrays(
                np.cumsum(n_rare, dtype=np.int32), pa.concat_arrays(rare_chunks)
            )
            yield pa.record_batch(
                {
                    KEY: batch[KEY],
                    "rare": rare_features,
                    "n_features": n_features,
                    **sums,
                }
            )

    texts = docs.select(document_key().alias(KEY), text_or_empty().alias("text"))
    schema = f"{KEY} struct<id: bigint, content: bigint>, rare array<{extractor.sql_type}>, n_features bigint"
    partial_sums = texts.mapInArrow(
        sum_frequent_features,
        ", ".join([schema, *[f"{name} double" for name in names]]),
    )

    # Attach each document's partial sums to its first exploded row only. Documents without rare features get a
    # synthetic join key, whose match is ignored, so that they do not skew the join.
    is_first = F.coalesce("pos", F.lit(0)) == 0
    exploded = partial_sums.select("*", F.posexplode_outer("rare")).select(
        KEY,
        F.coalesce("col", F.xxhash64(KEY).cast(extractor.sql_type)).alias("feature"),
        F.col("col").isNotNull().alias("is_rare"),
        F.when(is_first, F.struct("n_features", *names)).alias("own"),
    )
    n_copies = F.count("own")
    totals = [
        (
            (
                F.sum(f"own.{name}")
                + F.sum(F.when(F.col("is_rare"), F.col(name)).otherwise(0))
            )
            / n_copies
        ).alias(name)
        for name in names
    ]
    joined = exploded.join(table.drop("n_all"), "feature", "left")
    return joined.groupBy(KEY).agg(F.max("own.n_features").alias("n_features"), *totals)


def most_used_condition(
    table: DataFrame, frequency: Column, size: Column, budget: int
) -> Column:
    """Return a predicate selecting the rows with the highest ``frequency`` whose total ``size`` fits in ``budget``.

    The threshold comes from a log-scale histogram of ``frequency``, which has at most about a thousand buckets.
    """
    bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2(frequency))
    for bucket_id, bucket_size in sorted(
        table.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
    ):
        if (budget := budget - bucket_size) < 0:
            return bucket > bucket_id
    return F.lit(True)


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by("feature", use_threads=False)
        .aggregate([("n", "sum"), ("n_all", "sum")])
    )
    pa.default_memory_pool().release_unused()
    return pa.table(
        {"feature": sums["feature"], "n": sums["n_sum"], "n_all": sums["n_all_sum"]}
    )


def _lookup_indices(distinct: pa.Array, lookup_keys: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each value in ``lookup_keys``, or -1 if it is missing.

    The hash table is built on the smaller side, ``distinct``.
    """
    positions = (
        pc.index_in(lookup_keys, value_set=distinct).fill_null(len(distinct)).to_numpy()
    )
    indices = np.full(len(distinct) + 1, -1)
    indices[positions] = np.arange(len(lookup_keys))
    return indices


def _most_frequent(table: DataFrame) -> DataFrame:
    """Return up to ``MAX_BROADCAST_FEATURES`` of the most frequent features that are short enough to broadcast."""
    eligible = table.filter(
        F.octet_length(F.col("feature").cast("string")) <= MAX_BROADCAST_FEATURE_BYTES
    )
    return eligible.filter(
        most_used_condition(eligible, F.col("n_all"), F.lit(1), MAX_BROADCAST_FEATURES)
    ).drop("n_all")
