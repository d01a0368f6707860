"""Internal consistency checks on raw data: contradictory values and data quality issues in reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import amount, natural_number, valid_date
from tidystay.functions.text import as_text, is_blank
from tidystay.operators.checks import measure
from tidystay.operators.nights import build_night_masks
from tidystay.operators.reshape import explode_rows
from tidystay.profiles import CALENDAR, REVIEWS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw

# An HTML tag such as <br/> or an entity such as &amp;.
MARKUP_PATTERN = "</?[a-zA-Z][^<>]*>|&(?:[a-zA-Z]+|#[0-9]+);"


@job
def calendar_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nights per listing whose values are individually valid but contradict each other.

    A night is contradictory if it is both available and blocked, its minimum stay exceeds its maximum, or its
    adjusted price exceeds its base price. Listings with no contradictions are excluded.
    """
    price = F.col("price")
    adjusted_price = F.col("adjusted_price")
    masks_df = build_night_masks(
        read_raw(spark, data_dir, CALENDAR),
        known=F.lit(True),
        free=F.col("available") == "t",
        blocked=F.col("available") == "f",
        stay=natural_number("minimum_nights") > natural_number("maximum_nights"),
        markup=(adjusted_price != price) & (amount(adjusted_price) > amount(price)),
    )
    violation_masks = {
        "free_and_blocked": F.col("free").bitwiseAND(F.col("blocked")),
        "minimum_above_maximum": "stay",
        "adjusted_above_price": "markup",
    }
    count_exprs = (
        F.sum(F.bit_count(mask)).alias(name)
        for name, mask in {"nights": "known", **violation_masks}.items()
    )
    return (
        masks_df.groupBy("listing_id")
        .agg(*count_exprs)
        .filter(F.greatest(*violation_masks) > 0)
    )


@job
def quality_report_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the issues that the reviews load does not filter out: blanks, invalid dates, HTML and duplicate ids."""
    conditions = {
        **{f"blank_{name}": is_blank(name) for name in REVIEWS.columns},
        "invalid_date": ~is_blank("date") & valid_date("date").isNull(),
        "markup": F.col("comments").rlike(MARKUP_PATTERN),
        "identified": ~is_blank("id"),
    }
    violation_counts = [
        *(("blank", name, F.col(f"blank_{name}")) for name in REVIEWS.columns),
        ("invalid_date", "date", F.col("invalid_date")),
        ("markup", "comments", F.col("markup")),
        ("repeated", "id", F.col("identified") - F.col("identified_keys")),
    ]
    report_rows = (
        {"rule": rule, "column_name": column, "offending_rows": count}
        for rule, column, count in violation_counts
    )
    return (
        measure(read_raw(spark, data_dir, REVIEWS), conditions, [as_text("id")])
        .select(explode_rows(report_rows), "rows")
        .withColumn("row_share", F.try_divide("offending_rows", "rows"))
        .drop("rows")
    )
