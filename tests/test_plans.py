"""Tests for the query plan properties that determine how the jobs scale."""

import re

import pytest

from tests.support import compare_with_sql, plan_of
from tidystay.operators import running, skew
from tidystay.operators.stages import prepare_for_merge
from tidystay.operators.upsert import upsert
from tidystay.plans import availability, history, prices, quality, sampling
from tidystay.profiles import CALENDAR
from tidystay.sources.inputs import read_raw, read_stored
from tidystay.streaming import alerts


def scanned_columns(plan):
    return sorted(
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    )


def test_upsert_partially_reduces_hot_keys_before_its_only_shuffle(spark, small_data):
    incoming_df = prepare_for_merge(read_raw(spark, small_data, CALENDAR), CALENDAR)
    plan = plan_of(
        upsert(read_stored(spark, small_data, CALENDAR), incoming_df, CALENDAR)
    )
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert before_shuffle.count("PushedFilters: [IsNotNull(listing_id)") == 2


@pytest.mark.parametrize(
    "job", [quality.quality_report_listings, quality.quality_report_calendar]
)
def test_quality_report_scans_each_input_once(spark, small_data, job):
    plan = plan_of(job(spark, small_data))
    assert len(scanned_columns(plan)) == 2
    assert "Join" not in plan
    assert "_hoodie" not in plan


def test_calendar_gaps_scans_only_key_columns(spark, small_data):
    assert scanned_columns(plan_of(availability.calendar_gaps(spark, small_data))) == [
        "listing_id,date"
    ]


def test_preview_avoids_global_sort(spark, small_data):
    plan = plan_of(sampling.preview_calendar(spark, small_data))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_join_summary_splits_skewed_partition(spark):
    session = spark.newSession()
    # Lower the thresholds so that this small dataset is treated as a large table.
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(120_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        skew.join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("value", "count")
    )
    assert joined_df.toArrow().num_rows == 80_001
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "job",
    [
        history.listing_history,
        history.feed_lateness,
        prices.calendar_price_outliers,
        prices.fill_missing_prices,
        alerts.stream_price_jumps,
    ],
)
def test_hot_key_and_non_broadcast_plans_match_sql(
    spark, awkward_data, monkeypatch, job
):
    monkeypatch.setattr(running, "has_hot_key", lambda df, keys: True)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    compare_with_sql(spark, job, awkward_data)
