"""Parse the all-string deliveries into typed columns and quarantine rows that fail to parse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import (
    amount,
    parse_coordinate,
    flag,
    natural_number,
    cast_if_matches,
    valid_date,
)
from tidystay.functions.text import default_if_blank
from tidystay.operators.reshape import with_computed
from tidystay.operators.stages import DropInvalidRows
from tidystay.operators.upsert import greatest_per_key
from tidystay.profiles import CALENDAR, LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw
from tidystay.sources.scratch import materialize
from tidystay.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FieldSpec:
    """Parsing rule for a column. A blank value is an error only if the column is ``required``."""

    parse: Callable[[str], Column]
    required: bool = False


def _parse_day_count(text: str) -> Column:
    days = natural_number(text)
    return F.when(days <= 365, days)


LISTING_FIELDS = {
    "id": FieldSpec(F.col),
    "host_id": FieldSpec(lambda text: cast_if_matches(text, "[0-9]{1,18}", "bigint")),
    "latitude": FieldSpec(lambda text: parse_coordinate(text, 90)),
    "longitude": FieldSpec(lambda text: parse_coordinate(text, 180)),
    "price": FieldSpec(amount),
    "minimum_nights": FieldSpec(natural_number),
    "number_of_reviews": FieldSpec(natural_number),
    "last_review": FieldSpec(valid_date),
    "availability_365": FieldSpec(_parse_day_count),
}

CALENDAR_FIELDS = {
    "listing_id": FieldSpec(lambda text: F.nullif(text, F.lit("")), required=True),
    "date": FieldSpec(valid_date, required=True),
    "available": FieldSpec(flag, required=True),
    "price": FieldSpec(amount),
    "adjusted_price": FieldSpec(amount),
    "minimum_nights": FieldSpec(
        lambda text: natural_number(default_if_blank(text, CALENDAR.defaults[text]))
    ),
    "maximum_nights": FieldSpec(natural_number),
}


def with_types(df: DataFrame, fields: Mapping[str, FieldSpec]) -> DataFrame:
    """Parse non-null string columns into a new ``typed`` struct and list those that fail in ``bad_columns``."""
    typed_struct = F.struct(
        *(field.parse(name).alias(name) for name, field in fields.items())
    )
    parse_errors = (
        F.when(
            F.col(f"typed.{name}").isNull()
            & ((F.col(name) != "") | F.lit(field.required)),
            name,
        )
        for name, field in fields.items()
    )
    return with_computed(df, typed=typed_struct).withColumn(
        "bad_columns", F.concat_ws(",", *parse_errors)
    )


def _get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("bad_columns") == "").select("typed.*")


def _get_invalid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("bad_columns") != "").drop("typed")


@job
def typed_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the listings with typed columns, quarantine rows that fail to parse, and return both sets of rows.

    Blank values become null and are not errors. Other unparseable values become null and their columns are listed
    in ``bad_columns``.
    """
    warehouse = Warehouse(spark, output_dir)
    parsed_df = with_types(
        DropInvalidRows("id").transform(read_raw(spark, data_dir, LISTINGS)),
        LISTING_FIELDS,
    )
    valid_df, invalid_df = warehouse.write_all(
        {
            "listings_typed": _get_valid_rows(parsed_df),
            "listings_quarantine": _get_invalid_rows(parsed_df),
        }
    )
    partially_typed_df = with_types(invalid_df, LISTING_FIELDS).select(
        "typed.*", "bad_columns"
    )
    return valid_df.withColumn("bad_columns", F.lit("")).unionByName(partially_typed_df)


@job
def typed_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per listing and date with date, boolean and decimal types, and quarantine invalid rows.

    Unlike the treated table, this preserves cents and prices over a thousand. Validation runs before deduplication,
    so an invalid row never replaces a valid one.
    """
    parsed_df = with_types(
        read_raw(spark, data_dir, CALENDAR).na.fill(""), CALENDAR_FIELDS
    )
    # Materializing is cheaper than parsing again. Only quarantined rows also need their raw strings.
    quarantine_columns = {
        name: F.when(F.col("bad_columns") != "", F.col(name))
        for name in CALENDAR.columns
    }
    materialized_df = materialize(parsed_df.withColumns(quarantine_columns))
    value_columns = [name for name in CALENDAR_FIELDS if name not in CALENDAR.identity]
    deduplicated_df = greatest_per_key(
        _get_valid_rows(materialized_df), CALENDAR.identity, value_columns
    )
    written_df, _ = Warehouse(spark, output_dir).write_all(
        {
            "calendar_typed": deduplicated_df,
            "calendar_quarantine": _get_invalid_rows(materialized_df),
        }
    )
    return written_df
