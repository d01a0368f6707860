"""Validate listing locations against the official neighbourhood reference table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import parse_coordinate
from tidystay.functions.text import clean_text
from tidystay.operators.nearest import find_nearest_centre
from tidystay.operators.reshape import explode_rows, with_computed
from tidystay.operators.similar_text import MAX_EDITS, extract_blocking_substrings
from tidystay.operators.skew import join_summary
from tidystay.operators.upsert import first_per_key
from tidystay.profiles import LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_neighbourhoods, read_raw
from tidystay.sources.scratch import materialize

POSITION_COLUMNS = ["id", "latitude", "longitude"]
# The region is everything within this distance of a neighbourhood's centre.
REGION_KM = 5.0


def fuzzy_match_neighbourhoods(
    spellings: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Match distinct, cleaned ``spelling`` values to the closest official name within ``MAX_EDITS``, or to nulls.

    Only pairs that share a blocking substring are compared, as no other pair can be within the edit distance.
    """
    official = neighbourhoods.withColumn("target", clean_text("neighbourhood"))
    candidates = join_summary(
        spellings.withColumn(
            "piece", F.explode(extract_blocking_substrings("spelling"))
        ),
        official.withColumn("piece", F.explode(extract_blocking_substrings("target"))),
        ["piece"],
        "left",
    ).withColumn(
        "distance", F.nullif(F.levenshtein("spelling", "target", MAX_EDITS), F.lit(-1))
    )
    is_match = F.col("distance").isNotNull()
    return first_per_key(
        candidates, ["spelling"], [F.asc_nulls_last("distance"), "neighbourhood"]
    ).select(
        *spellings.columns,
        F.when(is_match, F.col("neighbourhood")).alias("official_name"),
        F.when(is_match, F.col("neighbourhood_group")).alias("official_group"),
        "distance",
    )


@job
def neighbourhood_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each raw neighbourhood spelling to the closest official name within an edit distance of two.

    This corrects misspellings that remain after cleaning. Ties go to the first name in code point order.
    """
    spellings = (
        with_computed(
            read_raw(spark, data_dir, LISTINGS), spelling=clean_text("neighbourhood")
        )
        .filter(F.col("spelling") != "")
        .groupBy("spelling")
        .agg(F.count("*").alias("row_count"))
    )
    return fuzzy_match_neighbourhoods(spellings, read_neighbourhoods(spark, data_dir))


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_raw(spark, data_dir, LISTINGS)
        .filter(F.col("id") != "")
        .select(*POSITION_COLUMNS)
    )


def _assign_nearest_neighbourhood(
    positions: DataFrame, centres: DataFrame
) -> DataFrame:
    points = with_computed(
        positions,
        lat=parse_coordinate("latitude", 90),
        lon=parse_coordinate("longitude", 180),
    ).dropna()
    return find_nearest_centre(
        points, POSITION_COLUMNS, centres, tie_break="nearest_neighbourhood"
    )


def _read_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    column_names = (
        "nearest_neighbourhood",
        "nearest_group",
        "centre_lat",
        "centre_lon",
    )
    return read_neighbourhoods(spark, data_dir).toDF(*column_names)


@job
def locate_listings(
    spark: SparkSession, data_dir: str, region_km: float = REGION_KM
) -> DataFrame:
    """Assign each listing position its nearest neighbourhood centre, and flag positions outside the region.

    Uses great-circle distance. Malformed positions are excluded; ``repair_coordinates`` handles those.
    """
    return (
        _assign_nearest_neighbourhood(
            _read_positions(spark, data_dir), _read_centres(spark, data_dir)
        )
        .select(
            *POSITION_COLUMNS, "nearest_neighbourhood", "nearest_group", "distance_km"
        )
        .withColumn("outside_region", F.col("distance_km") > region_km)
    )


def _restore_decimal_point(column: str) -> Column:
    """Insert a missing decimal point. Raw coordinates have five decimals, so ``3116238`` becomes ``31.16238``."""
    return F.regexp_replace(column, r"\A(-?[0-9]{1,3})([0-9]{5})\z", "$1.$2")


@job
def repair_coordinates(
    spark: SparkSession, data_dir: str, region_km: float = REGION_KM
) -> DataFrame:
    """Repair listing positions that are malformed or outside the region by correcting a single common error.

    A repair is accepted only if the result is inside the region. If none qualifies, the repaired columns are null.
    """
    positions = _read_positions(spark, data_dir).na.fill("")
    centres = _read_centres(spark, data_dir)
    valid_df = _assign_nearest_neighbourhood(positions, centres).filter(
        F.col("distance_km") <= region_km
    )
    invalid_df = materialize(
        positions.distinct().join(valid_df, POSITION_COLUMNS, "left_anti")
    )

    lat, lon = (
        parse_coordinate(F.translate(name, ",", "."), 180)
        for name in ("latitude", "longitude")
    )
    repairs = {
        "decimal_comma": (lat, lon),
        "lost_point": tuple(
            parse_coordinate(_restore_decimal_point(name), 180)
            for name in ("latitude", "longitude")
        ),
        "swapped": (lon, lat),
        "latitude_sign": (-lat, lon),
        "longitude_sign": (lat, -lon),
    }
    candidates = invalid_df.select(
        "*",
        explode_rows(
            {"repair": name, "lat": y, "lon": x} for name, (y, x) in repairs.items()
        ),
    )
    valid_candidates = candidates.dropna().filter(F.abs("lat") <= 90)
    scored_candidates = find_nearest_centre(
        valid_candidates,
        [*POSITION_COLUMNS, "repair"],
        centres,
        tie_break="nearest_neighbourhood",
    )
    best_repairs = first_per_key(
        scored_candidates.filter(F.col("distance_km") <= region_km),
        POSITION_COLUMNS,
        ["distance_km", "repair"],
    )
    return invalid_df.join(best_repairs, POSITION_COLUMNS, "left").select(
        *POSITION_COLUMNS,
        "repair",
        F.col("lat").alias("repaired_latitude"),
        F.col("lon").alias("repaired_longitude"),
        "nearest_neighbourhood",
    )
