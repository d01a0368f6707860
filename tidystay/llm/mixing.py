"""Weighted source mixing using hash-based sampling, implemented with built-in Spark functions only.

Each document has a deterministic pseudo-random hash, ``draw``. A source is repeated for as many full epochs as its
target allows, and documents whose draw is below a threshold get one extra copy. The threshold is found with histograms
of word counts by hash bucket, each refining only the bucket where the previous one reached the target. Documents are
never sorted, and a skewed source only requires sum aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidystay.llm.words import word_count
from tidystay.operators.reshape import union_all
from tidystay.operators.running import RunningAggregate, with_running_aggregates
from tidystay.operators.skew import join_with_size_check
from tidystay.sources.scratch import materialize

# Weights by source name (unlisted sources get 0), or a sequence assigned round-robin to the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

DRAW_BITS = 60
HISTOGRAM_BITS = 12

_TARGET_KEY = ["source_key", "budget"]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``budget``, ``size``, ``source_size``, ``target`` and ``copies`` per row and budget.

    Sizes and targets are word counts, and a budget is a fraction of the total, allocated to sources by weight. Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources. Each
    source's sampled word count is within half a document of its target. Samples are nested: a larger budget selects
    a superset of a smaller one. A sequence of weights is assigned round-robin in code point order, null source last.

    Null is treated as a regular source. Null or empty texts have size 0, and long texts are never split. Every row
    appears in the result regardless of its id; rows with the same id and text are sampled together as one document.
    Results are deterministic regardless of row order or partitioning. Empty input returns no rows.
    """
    sizes = _compute_document_sizes(documents, seed)
    plan = join_with_size_check(
        sizes,
        _compute_sampling_thresholds(sizes, weights, budgets, max_epochs),
        ["source_key"],
    )
    return plan.select(
        "doc_id",
        "source",
        "budget",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by the number of copies that ``plan_mix`` assigns it, preserving all columns."""
    thresholds = _compute_sampling_thresholds(
        _compute_document_sizes(documents, seed), weights, [budget], max_epochs
    )
    rows = join_with_size_check(
        documents.select(F.struct("*").alias("row"), *_keys(seed)),
        thresholds,
        ["source_key"],
    )
    return rows.select(F.inline(F.array_repeat("row", _copy_count())))


def _keys(seed: int) -> list[Column]:
    """Return a non-null ``source_key`` that sorts the null source last, and the sampling hash ``draw``."""
    source_key = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS
    )
    return [source_key.alias("source_key"), sampling_hash.alias("draw")]


def _copy_count() -> Column:
    return (F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    source = F.col("source").cast("string")
    return materialize(
        documents.select(
            "doc_id", source, word_count("text").alias("size"), *_keys(seed)
        )
    )


def _compute_sampling_thresholds(
    sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the ``target``, full ``epochs`` and partial-epoch sampling ``threshold`` per source and budget."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_epochs) < 0
    ):
        raise ValueError(
            "give at least one weight and one budget, and nothing negative"
        )
    totals = materialize(
        sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(_with_weights(totals, weights))
    targets = union_all(
        _allocate_word_targets(sources, budget, max_epochs)
        for budget in sorted(set(budgets))
    )

    target_words = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    remainders = targets.select(
        *_TARGET_KEY, (target_words % source_size).alias("wanted")
    ).filter("wanted > 0")
    return targets.join(
        _search_thresholds(sizes.filter("size > 0"), remainders), _TARGET_KEY, "left"
    ).select(
        *_TARGET_KEY,
        "source_size",
        "target",
        F.call_function("div", target_words, source_size).alias("epochs"),
        F.zeroifnull("threshold").alias("threshold"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    with_constant_key = sources.withColumn("line", F.lit(0))
    ranked = with_running_aggregates(
        with_constant_key,
        ["line"],
        ["source_key"],
        rank=RunningAggregate("sum", F.lit(1)),
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[F.col("rank") % len(weights)])


def _allocate_word_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by increasing the words per unit weight until uncapped sources use the remaining budget."""
    max_words = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        aggregates = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (budget * total_words - capped_words) / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumns(
                {
                    "budget": F.lit(float(budget)),
                    "target": F.least(max_words, words_per_weight * weight),
                }
            )
        words_per_weight = next_estimate


def _search_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` per source and budget whose sampled word count is closest to ``wanted``."""
    bucket_window = Window.partitionBy(*_TARGET_KEY).orderBy("bucket")
    remaining_words = F.col("wanted")
    bucket_words = F.col("words")
    boundaries = []
    pending = remainders.withColumn("bucket", F.lit(0).cast("long"))
    for shift in range(DRAW_BITS, 0, -HISTOGRAM_BITS):
        bucketed = sizes.withColumn("bucket", F.shiftright("draw", shift))
        histogram = (
            join_with_size_check(bucketed, pending, ["source_key", "bucket"])
            .groupBy(
                *_TARGET_KEY,
                "wanted",
                F.shiftright("draw", shift - HISTOGRAM_BITS).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        residuals = histogram.withColumn(
            "wanted",
            remaining_words - F.sum(bucket_words).over(bucket_window) + bucket_words,
        )
        boundaries.append(
            materialize(
                residuals.filter(
                    (remaining_words >= 0) & (remaining_words < bucket_words)
                )
            )
        )
        pending = (
            boundaries[-1].filter("low < high").select(*_TARGET_KEY, "wanted", "bucket")
        )
        if pending.isEmpty():
            break
    threshold = F.col("low") + (2 * remaining_words >= bucket_words).cast("long")
    return (
        union_all(boundaries)
        .filter("low = high")
        .select(*_TARGET_KEY, threshold.alias("threshold"))
    )
