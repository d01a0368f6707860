"""Tests for the quality job on tables with one injected defect each, and after a real load."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    make_listing,
    night,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.operators.stages import prepare_for_merge
from tidystay.plans import declared_rules, declared_rules_sql, legacy, load, quality
from tidystay.profiles import CALENDAR, KEYED_TABLES, LISTINGS, METADATA_COLUMNS
from tidystay.sources.inputs import read_raw
from tidystay.sources.warehouse import Warehouse

DELIVERY = {
    "raw_listings": [make_listing("1"), make_listing("2"), make_listing("")],
    "raw_calendar": [night("1"), night("2", minimum_nights="")],
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("delivery"), **DELIVERY)


def make_first_row_mutator(column, value):
    return lambda df: df.withColumn(
        column, F.when(df[0] == "1", value).otherwise(F.col(column))
    )


DEFECTS = [
    (LISTINGS, make_first_row_mutator("id", None), ("blank_key", "id", "cleaning")),
    (
        LISTINGS,
        make_first_row_mutator("host_name", "a|b"),
        ("special", "host_name", "cleaning"),
    ),
    (
        LISTINGS,
        make_first_row_mutator("room_type", "Room"),
        ("upper", "room_type", None),
    ),
    (LISTINGS, make_first_row_mutator("id", "2"), ("duplicate_keys", "id", "quality")),
    (LISTINGS, lambda df: df.drop("host_name"), ("schema", "*", "quality")),
    (
        LISTINGS,
        lambda df: df.withColumn("name", F.lit("other")),
        ("missing_values", "name", "spot"),
    ),
    (
        CALENDAR,
        make_first_row_mutator("minimum_nights", ""),
        ("blank_value", "minimum_nights", None),
    ),
    (CALENDAR, lambda df: df.filter("listing_id = '1'"), ("row_count", "*", "quality")),
    (
        CALENDAR,
        lambda df: df.withColumn("price", F.lit("80")),
        ("schema", "*", "quality"),
    ),
    (
        CALENDAR,
        lambda df: df.withColumn("price", F.lit(8000)),
        ("missing_values", "price", "spot"),
    ),
]


@pytest.mark.parametrize(
    ("profile", "spoil", "alert"),
    DEFECTS,
    ids=[f"{p.name}-{a[0]}" for p, _, a in DEFECTS],
)
def test_each_defect_triggers_only_its_expected_alert(
    spark, delivery, profile, spoil, alert
):
    raw_df = read_raw(spark, delivery, profile)
    checks = quality.run_table_checks(
        raw_df, spoil(prepare_for_merge(raw_df, profile)), profile
    ).collect()
    assert [
        (row.rule, row.column_name, row.verdict)
        for row in checks
        if row.status == "alert"
    ] == [alert]


def test_fresh_load_passes_all_verdicts_and_persists_metrics(spark, delivery, out):
    load.load_all_tables(spark, delivery, out)
    assert [
        row.passed for row in quality.quality_verdicts(spark, delivery, out).collect()
    ] == [True] * 6
    metrics_df = (
        Warehouse(spark, out)
        .table("quality_checks")
        .read()
        .filter("rule = 'blank_value'")
    )
    assert collect_sorted_tuples(metrics_df) == [
        ("calendar", "blank_value", "minimum_nights", 1, 0, "ok", None)
    ]


def test_legacy_verdicts_pass_with_metadata_columns_and_non_data_files(
    spark, delivery, tmp_path
):
    for profile in KEYED_TABLES:
        raw_df = read_raw(spark, delivery, profile)
        raw_df.write.parquet(f"{tmp_path}/raw_{profile.dataset}.parquet")
        stored_df = prepare_for_merge(raw_df, profile).select(
            *(F.lit("").alias(name) for name in METADATA_COLUMNS), "*"
        )
        stored_df.repartition(2).write.parquet(f"{tmp_path}/{profile.treated_name}")
        (tmp_path / profile.treated_name / "a.parquet.marker").write_text("not data")
    assert [
        row.passed
        for row in legacy.quality_verdicts_legacy(spark, str(tmp_path)).collect()
    ] == [True] * 6


def test_table_without_checks_is_rejected(spark, delivery):
    with pytest.raises(ValueError, match="unknown table reviews"):
        quality.quality_verdicts(spark, delivery, tables=["reviews"])


def test_rules_report_matches_sql_when_rules_exceed_single_scan_limit(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(declared_rules, "MAX_COMPILED_RULES", 3)
    expected = run_sql(declared_rules_sql.DECLARED_RULES_REPORT, awkward_data)
    assert_results_equal(
        declared_rules.declared_rules_report(spark, awkward_data), expected
    )
