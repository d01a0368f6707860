"""Price validation and repair: drift detection, outlier detection, sigma clipping and imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystay.functions.parsing import (
    amount,
    is_valid_amount,
    natural_number,
    valid_date,
)
from tidystay.operators.clipping import clip_outliers
from tidystay.operators.nights import (
    bit_at,
    explode_nights,
    last_night,
    night_at,
    build_night_masks,
    clear_bits,
)
from tidystay.operators.reshape import alias_columns, union_all, with_computed
from tidystay.operators.running import RunningAggregate, with_running_aggregates
from tidystay.operators.skew import filter_by_keys, join_summary
from tidystay.operators.stages import DropInvalidRows, FormatColumns, identified
from tidystay.profiles import CALENDAR, LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_stored
from tidystay.sources.literals import create_literal_df
from tidystay.sources.scratch import materialize

# Prices are binned into bands of this width. The top band is open-ended, and band -1 holds missing or invalid prices.
BAND_WIDTH = 50
BANDS = range(-1, 21)


def _price_band(price: Column) -> Column:
    return (
        F.when(price >= 0, F.least(F.floor(price / BAND_WIDTH), F.lit(BANDS[-1])))
        .otherwise(BANDS[0])
        .cast("int")
    )


@job
def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between raw and stored nightly prices with the population stability index (PSI).

    Returns one row per price band. ``psi`` is the sum of the per-band terms: by convention, below 0.1 is stable and
    above 0.25 is a significant shift.
    """
    stored_counts = (
        read_stored(spark, data_dir, CALENDAR)
        .groupBy("price")
        .agg(F.count("*").alias("stored_rows"))
    )
    raw_counts = (
        read_raw(spark, data_dir, CALENDAR)
        .groupBy("price")
        .agg(F.count("*").alias("raw_rows"))
    )
    count_dfs = [
        create_literal_df(
            spark,
            [(band, 0, 0) for band in BANDS],
            "band int, stored_rows bigint, raw_rows bigint",
        ),
        stored_counts.select(_price_band(F.col("price")).alias("band"), "stored_rows"),
        raw_counts.select(_price_band(amount("price")).alias("band"), "raw_rows"),
    ]
    totals = [F.sum(name).alias(name) for name in ("stored_rows", "raw_rows")]
    band_counts = union_all(count_dfs, fill_missing=True).groupBy("band").agg(*totals)

    def with_psi_term(band: Column) -> Column:
        # Add-one smoothing keeps the logarithm finite for empty bands.
        stored_share, raw_share = (
            (band[name] + 1) / (F.col(name) + len(BANDS))
            for name in ("stored_rows", "raw_rows")
        )
        psi_term = (raw_share - stored_share) * F.log(raw_share / stored_share)
        return (
            band.withField("stored_share", stored_share)
            .withField("raw_share", raw_share)
            .withField("psi_term", psi_term)
        )

    psi = F.aggregate("bands", F.lit(0.0), lambda acc, band: acc + band["psi_term"])
    return (
        band_counts.agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("bands"), *totals
        )
        .select(F.transform("bands", with_psi_term).alias("bands"))
        .select(F.inline("bands"), psi.alias("psi"))
    )


def compute_lower_medians(
    df: DataFrame, key_column: str, value_column: str
) -> DataFrame:
    """Compute the exact lower ``median`` per key from cumulative counts of the distinct values."""
    cumulative_counts = with_running_aggregates(
        df.groupBy(key_column, value_column).count(),
        [key_column],
        [value_column],
        below=RunningAggregate("sum", "count"),
        above=RunningAggregate("sum", "count", ahead=True),
    )
    n_below = F.col("below")
    n_equal = F.col("count")
    n_above = F.col("above")
    return cumulative_counts.filter(
        (n_below < n_equal + n_above) & (n_below + n_equal >= n_above)
    ).select(key_column, F.col(value_column).alias("median"))


@job
def calendar_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5
) -> DataFrame:
    """Return nightly prices more than ``factor`` times above or below their listing's median.

    Most are caused by misplaced decimal points. Prices are deduplicated per listing and night, so duplicate rows
    cannot bias the median, which is computed exactly.
    """
    raw = identified(read_raw(spark, data_dir, CALENDAR), "listing_id")

    def select_positive_prices(df: DataFrame) -> DataFrame:
        parsed = with_computed(df, amount=amount("price")).filter(F.col("amount") > 0)
        return parsed.select("listing_id", "date", F.col("amount").alias("price"))

    # A listing whose max/min price ratio is within the factor has no outliers, so skip computing its median.
    spread_flags = (
        select_positive_prices(raw)
        .groupBy("listing_id")
        .agg((F.max("price") > F.min("price") * factor).alias("wide"))
    )
    prices = materialize(
        select_positive_prices(
            filter_by_keys(raw, spread_flags.filter("wide").drop("wide"), "left_semi")
        ).distinct()
    )
    price, median = F.col("price"), F.col("median")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_summary(
            prices, compute_lower_medians(prices, "listing_id", "price"), ["listing_id"]
        )
        .filter(direction.isNotNull())
        .select(
            "listing_id",
            "date",
            price,
            *alias_columns({"median_price": median, "direction": direction}),
        )
    )


def find_unpriced_nights(calendar: DataFrame) -> DataFrame:
    """Return the nights without a valid price, with the listing's previous priced night as ``source_date``."""
    priced_mask = F.col("priced")
    offset = F.col("offset")
    preceding_blocks = (
        Window.partitionBy("listing_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    masks = build_night_masks(
        calendar, known=F.lit(True), priced=is_valid_amount("price")
    ).withColumn("before_block", F.max(last_night(priced_mask)).over(preceding_blocks))
    source_date_in_block = last_night(priced_mask.bitwiseAND(bit_at(offset) - 1))
    return explode_nights(masks, clear_bits(F.col("known"), priced_mask)).select(
        "listing_id",
        night_at(offset).alias("date"),
        F.coalesce(source_date_in_block, "before_block").alias("source_date"),
    )


@job
def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nights without a valid price, forward-filled from each listing's previous priced night.

    The nights are identified with bitmasks, and only the required source prices are then looked up.
    """
    raw = read_raw(spark, data_dir, CALENDAR)
    unpriced_nights = materialize(find_unpriced_nights(raw))
    lookup_keys = unpriced_nights.select(
        "listing_id", F.col("source_date").cast("string").alias("date")
    ).distinct()
    source_prices = (
        filter_by_keys(raw, lookup_keys, "left_semi")
        .groupBy("listing_id", valid_date("date").alias("source_date"))
        .agg(F.max(amount("price")).alias("filled_price"))
    )
    filled = unpriced_nights.join(source_prices, ["listing_id", "source_date"], "left")
    return filled.select("listing_id", "date", "filled_price", "source_date")


@job
def clipped_price_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plausible price limits per neighbourhood group and room type by iterative three-sigma clipping.

    A single pass is not enough, because one extreme price can widen the limits and mask other outliers.
    """
    group_columns = ["neighbourhood_group", "room_type"]
    listings = FormatColumns(textCols=group_columns).transform(
        DropInvalidRows("id").transform(read_raw(spark, data_dir, LISTINGS))
    )
    priced_listings = listings.withColumn("price", natural_number("price")).filter(
        F.col("price") > 0
    )
    return clip_outliers(priced_listings, group_columns, "price").toDF(
        *group_columns,
        "rounds",
        "kept_rows",
        "dropped_rows",
        "low_price",
        "high_price",
        "mean_price",
    )
