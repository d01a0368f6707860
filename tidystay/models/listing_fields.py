"""Impute missing listing prices and room types.

Both models represent a listing as a set of terms: the unigrams and bigrams of its full title, and its other
fields as ``field=value``. A quarter of the labelled listings, chosen by a hash of their id, is held out as
``test``, so that each model can be evaluated from its output.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import natural_number, positive_or_null
from tidystay.functions.text import as_text, clean_text
from tidystay.models.store import TableModel, saved_model
from tidystay.operators.reshape import with_computed
from tidystay.operators.skew import join_summary
from tidystay.operators.stages import identified
from tidystay.operators.upsert import greatest_per_key
from tidystay.profiles import LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw
from tidystay.sources.literals import create_literal_df
from tidystay.sources.scratch import materialize
from tidystay.sources.warehouse import Warehouse

# Hash buckets per input column of the price model. ``facts`` is hashed separately to avoid collisions with titles.
HASHED_FEATURE_SIZES = {"title_terms": 2**13, "facts": 2**13}
# L2 penalty, equivalent to observing each term in this many extra listings with no effect on price.
RIDGE_PENALTY = 3.0

# Additive smoothing for the room type model: the pseudo-count per term, distributed according to the class priors.
SMOOTHING = 10.0
# Term added to every listing. Its weights are the log class priors.
BIAS_TERM = "*"

# Price predicted when there are no known prices to train on.
FALLBACK_PRICE = 100.0


def _log_bucket(col_name: str, buckets_per_doubling: int = 1) -> Column:
    return F.floor(F.log2(natural_number(col_name) + 1) * buckets_per_doubling)


def _build_examples(
    raw_df: DataFrame, label_col: str, label: Column, **extra_features: Column
) -> DataFrame:
    """Build one row per ``id`` with ``split``, ``title_terms``, ``facts``, and ``label`` aliased as ``label_col``."""
    listings = greatest_per_key(identified(raw_df, "id"), ["id"], LISTINGS.columns)
    split = (
        F.when(label.isNull(), "missing")
        .when(F.sha2("id", 256) < "4", "test")
        .otherwise("train")
    )

    words = F.col("words")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat_ws(" ", left, right),
    )
    features = {
        "area": clean_text("neighbourhood_group"),
        "neighbourhood": clean_text("neighbourhood"),
        "stay": _log_bucket("minimum_nights"),
        **extra_features,
    }
    field_terms = F.array(
        *(
            F.concat(F.lit(f"{name}="), as_text(value))
            for name, value in features.items()
        )
    ).alias("facts")
    return materialize(
        with_computed(
            listings, words=F.array_remove(F.split(clean_text("name"), " "), "")
        ).select(
            "id",
            split.alias("split"),
            label.alias(label_col),
            F.concat(words, bigrams).alias("title_terms"),
            field_terms,
        )
    )


def fit_price_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of log price on all terms, excluding outliers far outside the interquartile range."""
    examples = train_df.withColumn("label", F.log("known_price"))
    n_rows, quartiles = examples.agg(
        F.count("*"), F.percentile_approx("label", [0.25, 0.75])
    ).first()
    if n_rows:
        margin = max(3 * (quartiles[1] - quartiles[0]), math.log(10))
        examples = examples.filter(
            F.col("label").between(quartiles[0] - margin, quartiles[1] + margin)
        )
    else:
        schema = "title_terms array<string>, facts array<string>, label double"
        examples = create_literal_df(
            train_df.sparkSession, [([], [], math.log(FALLBACK_PRICE))], schema
        )
    hashers = [
        HashingTF(
            inputCol=name,
            outputCol=f"hashed_{name}",
            numFeatures=n_features,
            binary=True,
        )
        for name, n_features in HASHED_FEATURE_SIZES.items()
    ]
    stages = [
        *hashers,
        VectorAssembler(
            inputCols=[hasher.getOutputCol() for hasher in hashers],
            outputCol="features",
        ),
    ]
    # Shrink the weights of rare terms. Spark's regParam is per row and relative to the label's standard deviation.
    penalty = (
        RIDGE_PENALTY
        * (examples.agg(F.stddev_pop("label")).first()[0] or 1)
        / max(n_rows, 1)
    )
    # maxIter is effectively unlimited, so only the convergence tolerance stops training.
    regression = LinearRegression(
        regParam=penalty, standardization=False, tol=1e-2, maxIter=2**31 - 1
    )
    return PipelineModel(
        [*stages, regression.fit(PipelineModel(stages).transform(examples))]
    )


@job
def impute_listing_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict every listing's price from its title, area and room type, to impute missing values.

    Rows whose ``split`` is ``missing`` hold the imputed values. If ``refit`` is false, the model saved in
    ``output_dir`` is applied without retraining.
    """
    raw_df = read_raw(spark, data_dir, LISTINGS)
    listings = _build_examples(
        raw_df,
        "known_price",
        positive_or_null(natural_number("price")),
        room=clean_text("room_type"),
    )
    train_df = listings.filter(F.col("split") == "train")
    model = saved_model(
        Warehouse(spark, output_dir),
        "listing_price",
        PipelineModel,
        lambda: fit_price_model(train_df),
        refit,
    )
    return model.transform(listings).select(
        "id", "split", "known_price", F.exp("prediction").alias("predicted_price")
    )


def _explode_terms(listings: DataFrame, key_col: str) -> DataFrame:
    terms = F.array_union("title_terms", F.array_append("facts", BIAS_TERM))
    return listings.select(key_col, F.explode(terms).alias("term"))


class RoomTypeModel(TableModel):
    """Naive Bayes classifier. ``learned`` holds a ``weight`` for each observed ``term`` and ``type`` pair.

    The weights are stored in a table, so there is no limit on the number of terms or types.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        term_weights = join_summary(
            _explode_terms(dataset, "id"), self.learned, ["term"]
        )
        scores = term_weights.groupBy("id", "type").agg(F.sum("weight").alias("score"))
        predictions = scores.groupBy("id").agg(
            F.max_by("type", F.struct("score", "type")).alias("predicted_type")
        )
        return dataset.join(predictions, "id", "left")


def fit_room_type_model(train_df: DataFrame) -> RoomTypeModel:
    """Fit Naive Bayes from term counts per room type. Weights are decimals so that sums are order-independent."""
    terms = _explode_terms(train_df.withColumnRenamed("known_type", "type"), "type")
    counts = materialize(terms.groupBy("type", "term").count())
    is_prior = F.col("term") == BIAS_TERM
    priors = counts.filter(is_prior).select(
        "type", (F.col("count") / max(train_df.count(), 1)).alias("share")
    )
    weight = F.when(is_prior, F.log("share")).otherwise(
        F.log1p(F.col("count") / (SMOOTHING * F.col("share")))
    )
    counts_with_priors = join_summary(counts, priors, ["type"])
    return RoomTypeModel(
        counts_with_priors.select(
            "term", "type", weight.cast("decimal(8,5)").alias("weight")
        )
    )


@job
def impute_room_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict every listing's room type from its title, price and area, to impute missing values.

    Rows whose ``split`` is ``missing`` hold the imputed values. If ``refit`` is false, the model saved in
    ``output_dir`` is applied without retraining.
    """
    raw_df = read_raw(spark, data_dir, LISTINGS)
    listings = _build_examples(
        raw_df,
        "known_type",
        F.nullif(clean_text("room_type"), F.lit("")),
        price=_log_bucket("price", 2),
    )
    train_df = listings.filter(F.col("split") == "train")
    model = saved_model(
        Warehouse(spark, output_dir),
        "room_type",
        RoomTypeModel,
        lambda: fit_room_type_model(train_df),
        refit,
    )
    return model.transform(listings).select(
        "id", "split", "known_type", "predicted_type"
    )
