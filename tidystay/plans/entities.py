"""Entity resolution jobs that link related records with different ids."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystay.functions.parsing import cast_if_matches, integer_divide
from tidystay.functions.text import clean_text, digest, matches
from tidystay.operators.components import component_roots, with_group_id
from tidystay.operators.proximity import find_proximity_links
from tidystay.operators.reshape import union_all, with_computed
from tidystay.operators.similar_text import (
    generate_edit_patterns,
    extract_blocking_substrings,
    text_id,
)
from tidystay.operators.skew import join_summary, repartition_for_fanout
from tidystay.profiles import LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_feed, read_raw, read_stored
from tidystay.sources.scratch import materialize

# Coordinates use fixed-point integers for exact comparison. Listings of one property lie within 0.001 degrees.
UNITS_PER_DEGREE = 10**15
PROXIMITY_THRESHOLD = UNITS_PER_DEGREE // 1000


def _to_fixed_point(column_name: str) -> Column:
    degrees = cast_if_matches(
        column_name, r"-?[0-9]{1,3}(?:\.[0-9]{1,15})?", "decimal(18,15)"
    )
    return (degrees * UNITS_PER_DEGREE).cast("bigint")


def _filter_match_candidates(listings_df: DataFrame) -> DataFrame:
    """Keep the ids that share a blocking key (host, grid cell and title substring) with another listing.

    This filters out most ids. Four grids are offset by half a cell, with cells twice as wide as
    ``PROXIMITY_THRESHOLD``, so any two nearby points share a cell in at least one grid. A hash collision only adds
    a candidate for the exact comparison.
    """
    grid_x, grid_y = (
        integer_divide(F.col(axis), F.lit(PROXIMITY_THRESHOLD)) for axis in "xy"
    )
    cell_hashes = (
        F.xxhash64(
            "host_id",
            F.lit(grid_id),
            F.shiftright(grid_x + dx, 1),
            F.shiftright(grid_y + dy, 1),
        )
        for grid_id, (dx, dy) in enumerate(product((0, 1), repeat=2))
    )
    blocking_keys_df = (
        repartition_for_fanout(listings_df)
        .withColumn("piece", F.explode(extract_blocking_substrings("title")))
        .withColumn("cell", F.explode(F.array(*cell_hashes)))
        .select("id", F.xxhash64("cell", "piece").alias("mark"))
    )
    shared_keys_df = blocking_keys_df.groupBy("mark").count().filter(F.col("count") > 1)
    candidate_ids_df = (
        join_summary(blocking_keys_df, shared_keys_df, ["mark"], "left_semi")
        .select("id")
        .distinct()
    )
    return join_summary(listings_df, candidate_ids_df, ["id"], "left_semi")


def _build_title_classes(titles_df: DataFrame) -> DataFrame:
    """Assign each host's distinct titles to similarity classes, returning ``class`` and ``text_id``.

    Two titles share a class if and only if their edit distance is at most 2. A pattern has two wildcards over the
    37-character alphabet of cleaned text, so it matches at most 38 * 38 titles. Patterns that match the same set of
    titles form one class.
    """
    similar_titles_df = (
        generate_edit_patterns(titles_df, "title", ["host_id"])
        .distinct()
        # Most patterns match only one title. Filtering them with a window is faster than collecting their titles.
        .withColumn("fits", F.count("*").over(Window.partitionBy("pattern")))
        .filter(F.col("fits") > 1)
        .groupBy("pattern")
        .agg(F.sort_array(F.collect_list("text_id")).alias("members"))
        .select("members")
        .distinct()
    )
    return (
        similar_titles_df.unionByName(
            titles_df.select(F.array("text_id").alias("members"))
        )
        .withColumn("class", digest(F.array_join(F.transform("members", F.hex), "")))
        .select("class", F.explode("members").alias("text_id"))
    )


def find_relisting_links(listings_df: DataFrame) -> DataFrame:
    """Return id pairs that link listings with the same host, similar titles and nearby coordinates.

    Titles are first grouped into similarity classes, then listings in each class are linked by proximity.
    No step compares all pairs of listings for a host, location or title, regardless of group size.
    """
    parsed_df = with_computed(
        listings_df.filter((F.col("id") != "") & (F.col("host_id") != "")),
        title=F.nullif(clean_text("name"), F.lit("")),
        x=_to_fixed_point("longitude"),
        y=_to_fixed_point("latitude"),
    )
    valid_df = parsed_df.select("id", "host_id", "title", "x", "y").dropna()
    candidates_df = _filter_match_candidates(valid_df).distinct()
    keyed_candidates_df = materialize(
        candidates_df.withColumn("text_id", text_id(F.col("title"), ["host_id"]))
    )
    classes_df = _build_title_classes(
        keyed_candidates_df.select("host_id", "title", "text_id").distinct()
    )
    members_df = materialize(
        join_summary(keyed_candidates_df, classes_df, ["text_id"]).select(
            "id", "class", "x", "y"
        )
    )
    return find_proximity_links(members_df, ["class"], PROXIMITY_THRESHOLD)


@job
def relisted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the listing ids of properties that were relisted with a slightly different title or location.

    Two listings of the same host are linked if their cleaned titles have an edit distance of at most 2 and each
    coordinate differs by at most 0.001 degrees. Each connected component is a group, identified by its minimum id.
    """
    listings_df = read_raw(spark, data_dir, LISTINGS)
    roots_df = component_roots(find_relisting_links(listings_df))
    grouped_df = with_group_id(
        listings_df.filter(F.col("id") != "").select("id").distinct(), "id", roots_df
    )
    group_sizes_df = roots_df.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        join_summary(grouped_df, group_sizes_df, ["group_id"], "left")
        .na.fill(1)
        .select("id", "group_id", "group_size")
    )


@job
def linked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts that share listings across the raw data, the stored table and the update feed.

    Two hosts are linked if they ever had the same listing. Each connected component is a group, identified by its
    minimum host id. Such accounts often belong to the same operator.
    """
    combined_df = union_all(
        reader(spark, data_dir, LISTINGS).select("id", "host_id")
        for reader in (read_raw, read_stored, read_feed)
    )
    listing_hosts_df = materialize(
        combined_df.filter(
            matches("id", "[0-9]+") & matches("host_id", "[0-9]+")
        ).distinct()
    )
    # Linking each host of a listing to its minimum host id connects them without generating all pairs.
    min_hosts_df = listing_hosts_df.groupBy("id").agg(
        F.min("host_id").alias("first_host")
    )
    roots_df = component_roots(
        join_summary(listing_hosts_df, min_hosts_df, ["id"]).select(
            "host_id", "first_host"
        )
    )

    grouped_df = with_group_id(listing_hosts_df, "host_id", roots_df)
    group_sizes_df = grouped_df.groupBy("group_id").agg(
        F.count_distinct("host_id").alias("group_hosts"),
        F.count_distinct("id").alias("group_listings"),
    )
    return join_summary(
        grouped_df.select("host_id", "group_id").distinct(),
        group_sizes_df,
        ["group_id"],
    ).select("host_id", "group_id", "group_hosts", "group_listings")
