"""Estimate nightly prices from each listing's price level and weekly and yearly seasonality.

    log price = level + weekly strength * weekly(day of week) + seasonal strength * seasonal(day of year)

The weekly and seasonal components are shared by all listings. The level and the two strengths are fitted per
listing; for listings with few observed prices, regularisation keeps the strengths near 1.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystay.functions.parsing import amount, valid_date
from tidystay.models.listing_fields import FALLBACK_PRICE
from tidystay.models.store import TableModel, saved_model
from tidystay.operators.reshape import with_computed
from tidystay.profiles import CALENDAR
from tidystay.registry import job
from tidystay.sources.inputs import read_raw
from tidystay.sources.scratch import materialize
from tidystay.sources.warehouse import Warehouse

# Prices that differ from the listing's yearly geometric mean by at least this factor are excluded from training.
PRICE_OUTLIER_FACTOR = 3
# Ridge penalties that shrink each listing's strengths towards 1 and the Fourier coefficients towards 0.
STRENGTH_PENALTY = 0.003
SEASONALITY_PENALTY = 1e-4


def _fourier_terms() -> list[Column]:
    """Return the sine and cosine terms of the date for yearly and half-yearly periods."""
    angle = F.unix_date("date") * (2 * math.pi / 365.2425)
    return [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (F.sin, F.cos)
    ]


def _with_seasonality(nights: DataFrame, shared_params: dict) -> DataFrame:
    seasonal = sum(
        term * weight
        for term, weight in zip(_fourier_terms(), shared_params["waves"], strict=True)
    )
    return nights.withColumns(
        {
            "weekly": F.get(F.lit(shared_params["weekdays"]), F.weekday("date")),
            "seasonal": seasonal,
        }
    )


class NightlyPriceModel(TableModel):
    """Adds ``predicted_price`` to rows of ``listing_id`` and ``date``, including listings unseen in training."""

    shared = Param(
        Params._dummy(),
        "shared",
        "the typical level and the patterns that all listings share",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared_params = self.getOrDefault(self.shared)
        weekly = F.col("weekly")
        seasonal = F.col("seasonal")
        listing_log_price = (
            F.col("level")
            + F.col("weekly_strength") * weekly
            + F.col("seasonal_strength") * seasonal
        )
        log_price = F.coalesce(
            listing_log_price, shared_params["level"] + weekly + seasonal
        )
        joined_df = _with_seasonality(dataset, shared_params).join(
            self.learned, "listing_id", "left"
        )
        return joined_df.select(
            *dataset.columns, F.exp(log_price).alias("predicted_price")
        )


class NightlyPrice(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a ``NightlyPriceModel`` on one row per ``listing_id`` and ``date`` with a positive ``known_price``."""

    def _fit(self, dataset: DataFrame) -> NightlyPriceModel:
        nights = dataset.select("listing_id", "date", F.log("known_price").alias("y"))
        # This window (at most 366 rows per partition) also co-locates a listing's nights in the materialized files,
        # so partial aggregation shrinks the wide aggregates that follow before their shuffles.
        mean_log_price = F.avg("y").over(
            Window.partitionBy("listing_id", F.year("date"))
        )
        is_outlier = F.abs(F.col("y") - mean_log_price) >= math.log(
            PRICE_OUTLIER_FACTOR
        )
        inliers = materialize(
            nights.withColumn("slip", is_outlier).filter("NOT slip").drop("slip")
        )
        shared_params = _fit_seasonality(inliers)
        model = NightlyPriceModel(
            _fit_listing_coefficients(_with_seasonality(inliers, shared_params))
        )
        model.set(model.shared, shared_params)
        return model


def _fit_seasonality(nights: DataFrame) -> dict:
    """Fit seasonality on within-listing variation only, so that listing price levels do not confound it."""
    fourier_terms = {
        f"wave_{index}": term for index, term in enumerate(_fourier_terms())
    }
    weekday_effects = [
        F.avg(F.when(F.weekday("date") == day, F.col("y"))) - F.avg("y")
        for day in range(7)
    ]
    covariances = [
        F.covar_pop(left, right)
        for left in fourier_terms
        for right in (*fourier_terms, "y")
    ]
    stat_exprs = [F.avg("y"), *weekday_effects, *covariances]
    listing_stats = (
        nights.withColumns(fourier_terms)
        .groupBy("listing_id")
        .agg(F.count("*").alias("n"), F.array(*stat_exprs).alias("own"))
    )
    weighted_means = (
        F.try_divide(F.sum(F.col("own")[index] * F.col("n")), F.sum("n"))
        for index in range(len(stat_exprs))
    )
    level, *pooled_stats = listing_stats.agg(*weighted_means).first()

    pooled_stats = [stat or 0.0 for stat in pooled_stats]
    normal_equations = np.reshape(
        pooled_stats[len(weekday_effects) :], (len(fourier_terms), -1)
    )
    weights = np.linalg.solve(
        normal_equations[:, :-1] + SEASONALITY_PENALTY * np.eye(len(fourier_terms)),
        normal_equations[:, -1],
    )
    level = math.log(FALLBACK_PRICE) if level is None else level
    return {
        "level": level,
        "weekdays": pooled_stats[: len(weekday_effects)],
        "waves": weights.tolist(),
    }


def _fit_listing_coefficients(nights: DataFrame) -> DataFrame:
    """Fit a closed-form ridge regression per listing on the residuals of the shared seasonality."""
    weekly = F.col("weekly")
    seasonal = F.col("seasonal")
    residual = F.col("y") - weekly - seasonal
    penalty = STRENGTH_PENALTY / F.count("*")
    weekly_var = F.var_pop(weekly) + penalty
    seasonal_var = F.var_pop(seasonal) + penalty
    weekly_cov = F.covar_pop(weekly, residual)
    seasonal_cov = F.covar_pop(seasonal, residual)
    cross_cov = F.covar_pop(weekly, seasonal)
    determinant = weekly_var * seasonal_var - cross_cov * cross_cov

    weekly_strength = (
        1 + (weekly_cov * seasonal_var - seasonal_cov * cross_cov) / determinant
    )
    seasonal_strength = (
        1 + (seasonal_cov * weekly_var - weekly_cov * cross_cov) / determinant
    )
    level = (
        F.avg("y")
        - weekly_strength * F.avg(weekly)
        - seasonal_strength * F.avg(seasonal)
    )
    return nights.groupBy("listing_id").agg(
        level.alias("level"),
        weekly_strength.alias("weekly_strength"),
        seasonal_strength.alias("seasonal_strength"),
    )


@job
def impute_calendar_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict the price of every night in the raw calendar. Every fifth day of the month is held out for testing.

    Rows whose ``split`` is ``missing`` hold the imputed values. If ``refit`` is false, the model saved in
    ``output_dir`` is applied without retraining.
    """
    raw_df = read_raw(spark, data_dir, CALENDAR).filter(F.col("listing_id") != "")
    split = (
        F.when(F.col("known_price").isNull(), "missing")
        .when(F.day("date") % 5 == 0, "test")
        .otherwise("train")
    )
    nights = materialize(
        with_computed(raw_df, night=valid_date("date"), amount=amount("price"))
        .filter(F.col("night").isNotNull())
        .groupBy("listing_id", F.col("night").alias("date"))
        .agg(F.min(F.when(F.col("amount") > 0, F.col("amount"))).alias("known_price"))
        .select("listing_id", "date", split.alias("split"), "known_price")
    )
    train_df = nights.filter(F.col("split") == "train")
    model = saved_model(
        Warehouse(spark, output_dir),
        "nightly_price",
        NightlyPriceModel,
        lambda: NightlyPrice().fit(train_df),
        refit,
    )
    return model.transform(nights)
