"""Rank listings by how anomalous their calendars are.

Each calendar is aggregated into a few features. The score is the Mahalanobis distance from the inlier listings,
so it also detects feature values that are common individually but unusual in combination.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystay.functions.parsing import amount, natural_number
from tidystay.operators.nights import with_night_bit
from tidystay.operators.reshape import alias_columns, with_computed
from tidystay.operators.skew import join_summary
from tidystay.profiles import CALENDAR, LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw
from tidystay.sources.literals import create_literal_df
from tidystay.sources.scratch import materialize

# Features bounded between 0 and 1. All others are on a log scale.
RATIO_FEATURES = (
    "unpriced_share",
    "blocked_share",
    "impossible_stay_share",
    "availability_switches",
)

# Fraction of listings, those nearest the centre, used to estimate the final covariance.
INLIER_FRACTION = 0.9
# Feature differences below this are treated as noise, even when the variance across listings is near zero.
MIN_SPREAD = 0.05
# Listings scoring above this are flagged. Scores are measured in standard deviations.
ANOMALY_THRESHOLD = 8.0
# The approximate medians and inlier cutoff have a relative rank error of 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_calendar_features(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Build one row of features per ``listing_id``. A feature is null when the data to compute it is missing."""
    parsed_df = with_computed(
        with_night_bit(calendar),
        log_price=F.log(amount("price")),
        log_adjusted=F.log(amount("adjusted_price")),
        shortest=F.log1p(natural_number("minimum_nights")),
        longest=F.log1p(natural_number("maximum_nights")),
    )
    log_price = F.col("log_price")
    mean_features = {
        "price_level": log_price,
        "price_squared": log_price * log_price,
        "discount": log_price - F.col("log_adjusted"),
        "unpriced_share": log_price.isNull().cast("int"),
        "blocked_share": (F.col("available") == "f").cast("int"),
        "minimum_stay": F.col("shortest"),
        "maximum_stay": F.col("longest"),
        "impossible_stay_share": (F.col("shortest") > F.col("longest")).cast("int"),
    }
    observed_mask = F.bit_or("bit")
    available_mask = F.zeroifnull(
        F.bit_or(F.when(F.col("available") == "t", F.col("bit")))
    )
    consecutive_mask = observed_mask.bitwiseAND(F.shiftleft(observed_mask, 1))
    block_stats = parsed_df.groupBy("listing_id", "block").agg(
        *(F.sum(value).alias(f"{name}_sum") for name, value in mean_features.items()),
        *(
            F.count(value).alias(f"{name}_count")
            for name, value in mean_features.items()
        ),
        F.count("*").alias("rows"),
        F.bit_count(observed_mask).alias("nights"),
        F.bit_count(
            available_mask.bitwiseXOR(F.shiftleft(available_mask, 1)).bitwiseAND(
                consecutive_mask
            )
        ).alias("switches"),
        F.min(log_price).alias("cheapest"),
        F.max(log_price).alias("dearest"),
    )
    features = block_stats.groupBy("listing_id").agg(
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in mean_features
        ),
        F.log(F.sum("rows") / F.greatest(F.sum("nights"), F.lit(1))).alias(
            "rows_per_night"
        ),
        F.try_divide(F.sum("switches"), F.sum("nights")).alias("availability_switches"),
        (F.max("dearest") - F.min("cheapest")).alias("price_range"),
    )
    advertised_df = listings.groupBy(F.col("id").alias("listing_id")).agg(
        F.log(F.max(natural_number("price"))).alias("advertised_price"),
        F.log1p(F.max(natural_number("minimum_nights"))).alias("advertised_stay"),
    )
    derived_features = {
        "price_spread": F.sqrt(
            F.abs(F.col("price_squared") - F.col("price_level") ** 2)
        ),
        "price_against_advert": F.col("price_level") - F.col("advertised_price"),
        "stay_against_advert": F.col("minimum_stay") - F.col("advertised_stay"),
    }
    return (
        features.join(advertised_df, "listing_id", "left")
        .select(*features.columns, *alias_columns(derived_features))
        .drop("price_squared")
    )


def _covariance(listings: DataFrame, deviation_cols: Sequence[str]) -> np.ndarray:
    """Compute the covariance matrix as the mean product of each pair of ``deviation_cols``."""
    upper_indices = np.triu_indices(len(deviation_cols))
    sum_exprs = (
        f"sum({deviation_cols[row]} * {deviation_cols[column]})"
        for row, column in zip(*upper_indices, strict=True)
    )
    count, *totals = listings.selectExpr("count(*)", *sum_exprs).first()
    covariance = np.zeros((len(deviation_cols), len(deviation_cols)))
    if count:
        covariance[upper_indices] = covariance.T[upper_indices] = (
            np.array(totals) / count
        )
    return covariance


def _score_against_inliers(
    listings: DataFrame, inliers: DataFrame, deviation_cols: Sequence[str]
) -> DataFrame:
    """Add ``score``, the Mahalanobis distance from the inliers, and ``part``, each deviation's contribution."""
    precision = np.linalg.inv(
        _covariance(inliers, deviation_cols)
        + MIN_SPREAD**2 * np.eye(len(deviation_cols))
    )
    contributions = [
        F.col(column)
        * F.expr(
            " + ".join(
                f"{weight}D * {name}"
                for name, weight in zip(deviation_cols, weights, strict=True)
            )
        )
        for column, weights in zip(deviation_cols, precision.tolist(), strict=True)
    ]
    squared_distance = sum(F.get("part", index) for index in range(len(contributions)))
    return with_computed(listings, part=F.array(*contributions)).withColumn(
        "score", F.round(F.sqrt(F.abs(squared_distance)), 4)
    )


def _compute_deviations(
    features: DataFrame, feature_cols: Sequence[str]
) -> dict[str, Column]:
    """Return an expression for each feature's deviation from its median.

    Deviations beyond the interdecile range grow only logarithmically, so that one extreme value does not outrank
    a calendar that is anomalous in several features. Ratio features are bounded, so they are not compressed.
    """
    deciles = features.agg(
        *(
            F.percentile_approx(name, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
            for name in feature_cols
        )
    ).first()
    deviations = {}
    for name, quantiles in zip(feature_cols, deciles, strict=True):
        p10, median, p90 = quantiles or (0.0, 0.0, 0.0)
        deviation = F.zeroifnull(F.col(name) - median)
        scale = max(p90 - p10, 3 * MIN_SPREAD)
        deviations[f"{name}_deviation"] = (
            deviation if name in RATIO_FEATURES else scale * F.asinh(deviation / scale)
        )
    return deviations


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Add ``score`` and ``main_reason``, the feature that contributes most to it.

    Outliers inflate the covariance used to score them, so it is re-estimated without them.
    """
    feature_cols = [name for name in features.columns if name != "listing_id"]
    deviations = _compute_deviations(features, feature_cols)
    listings = features.withColumns(deviations)

    initial_scores = _score_against_inliers(listings, listings, list(deviations))
    cutoff = initial_scores.agg(
        F.percentile_approx("score", INLIER_FRACTION, QUANTILE_ACCURACY)
    ).first()[0]
    scored_df = _score_against_inliers(
        listings, initial_scores.filter(F.col("score") <= cutoff), list(deviations)
    )
    main_reason = F.array_max(F.arrays_zip("part", F.lit(feature_cols).alias("trait")))[
        "trait"
    ]
    return scored_df.select(
        "listing_id", "score", main_reason.alias("main_reason"), *feature_cols
    )


def _with_rank(scored_df: DataFrame) -> DataFrame:
    """Add a global ``rank`` (1 for the highest score) by ranking within narrow score buckets and adding offsets.

    The buckets are logarithmic, so there are at most a few thousand regardless of the number of listings.
    """
    score_counts = (
        scored_df.groupBy("score")
        .count()
        .withColumn("band", F.floor(F.log1p("score") * 200))
    )
    bucket_sizes = sorted(
        score_counts.groupBy("band").sum("count").collect(), reverse=True
    )
    start_ranks = zip(
        (bucket for bucket, _ in bucket_sizes),
        accumulate((size for _, size in bucket_sizes), initial=1),
        strict=False,
    )
    preceding_window = (
        Window.partitionBy("band")
        .orderBy(F.desc("score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = score_counts.join(
        create_literal_df(
            scored_df.sparkSession, start_ranks, "band bigint, start bigint"
        ),
        "band",
    ).select(
        "score",
        (F.col("start") + F.zeroifnull(F.sum("count").over(preceding_window))).alias(
            "rank"
        ),
    )
    return join_summary(scored_df, ranks, ["score"]).select("rank", *scored_df.columns)


@job
def calendar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all listings by a multivariate anomaly score over their prices, availability and stay limits.

    Each row has the listing's features and the ``main_reason`` for its score; ``unusual`` flags listings for review.
    """
    features = materialize(
        build_calendar_features(
            read_raw(spark, data_dir, CALENDAR), read_raw(spark, data_dir, LISTINGS)
        )
    )
    return _with_rank(materialize(compute_anomaly_scores(features))).withColumn(
        "unusual", F.col("score") > ANOMALY_THRESHOLD
    )
