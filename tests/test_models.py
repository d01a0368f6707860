"""Tests for the ML jobs: accuracy on held-out rows, edge-case input and reuse of saved models.

The anomalous listings and malformed records are synthetic.
"""

import csv
import hashlib
import io
import json
import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random
from statistics import fmean, median, mode

import pytest

from tests import plain
from tests.support import (
    collect_dicts,
    sort_rows,
    read_input_rows,
    make_listing,
    night,
    stored,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.models.anomalies import calendar_anomaly_scores
from tidystay.models.listing_fields import impute_listing_price, impute_room_type
from tidystay.models.nightly_price import impute_calendar_price
from tidystay.models.record_recovery import recover_malformed_records
from tidystay.models.rule_discovery import suggest_quality_rules
from tidystay.operators.snapshots import get_current_rows
from tidystay.plans.declared_rules import build_rules_report
from tidystay.profiles import KEYED_TABLES, LISTINGS
from tidystay.sources.inputs import RULES_SCHEMA, read_stored
from tidystay.sources.literals import create_literal_df
from tidystay.sources.warehouse import Warehouse


def collect_train_test_rows(df):
    rows = collect_dicts(df)
    return (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )


def mean_absolute_log_error(rows, predict):
    return fmean(
        abs(math.log(predict(row)) - math.log(row["known_price"])) for row in rows
    )


def is_held_out(listing_id):
    return hashlib.sha256(listing_id.encode()).hexdigest()[0] in "0123"


def test_listing_price_model_beats_median_baseline_and_saved_model_scores_new_listings(
    spark, medium_data, tmp_path, out
):
    train, test = collect_train_test_rows(impute_listing_price(spark, medium_data, out))
    median_price = median(row["known_price"] for row in train)
    assert mean_absolute_log_error(
        test, lambda row: row["predicted_price"]
    ) <= 0.6 * mean_absolute_log_error(test, lambda _: median_price)

    new_listings = [
        make_listing(room_type, room_type=room_type, price="")
        for room_type in ("Whole home/flat", "Private room")
    ]
    predictions_df = impute_listing_price(
        spark, write_inputs(tmp_path, raw_listings=new_listings), out, refit=False
    )
    prices = dict(predictions_df.select("id", "predicted_price").collect())
    assert prices["Whole home/flat"] > prices["Private room"]


def test_room_type_model_beats_majority_baseline_and_saved_model_scores_new_listings(
    spark, medium_data, tmp_path, out
):
    train, test = collect_train_test_rows(impute_room_type(spark, medium_data, out))
    majority_class = mode(row["known_type"] for row in train)
    error_count = sum(row["predicted_type"] != row["known_type"] for row in test)
    assert error_count <= 0.3 * sum(row["known_type"] != majority_class for row in test)

    predictions_df = impute_room_type(
        spark, write_inputs(tmp_path, raw_listings=[{"id": "1"}]), out, refit=False
    )
    assert predictions_df.first().predicted_type in {row["known_type"] for row in train}


def test_room_type_model_learns_all_thirty_classes(spark, tmp_path):
    rng = Random(1)
    labels = rng.choices(range(30), range(10, 40), k=3000)
    rows = [
        make_listing(
            str(listing_id),
            name=f"{rng.choice(['cosy', 'bright', 'quiet'])} sort{label}",
            room_type=f"Type {label}",
        )
        for listing_id, label in enumerate(labels)
    ]
    _, test = collect_train_test_rows(
        impute_room_type(spark, write_inputs(tmp_path, raw_listings=rows))
    )
    assert len({row["predicted_type"] for row in test}) == 30
    assert all(row["predicted_type"] == row["known_type"] for row in test)


def test_listing_price_model_learns_rare_area_despite_many_more_frequent_title_terms(
    spark, tmp_path
):
    rows = []
    for listing_id in range(6000):
        area, price = ("Rare", "400") if listing_id < 24 else ("Usual", "100")
        title = " ".join(
            f"word{listing_id % 150}x{word_index}" for word_index in range(8)
        )
        rows.append(
            make_listing(
                str(listing_id), name=title, neighbourhood_group=area, price=price
            )
        )
    _, test = collect_train_test_rows(
        impute_listing_price(spark, write_inputs(tmp_path, raw_listings=rows))
    )
    assert {row["known_price"] for row in test} == {100, 400}
    assert all(
        row["predicted_price"] == pytest.approx(row["known_price"], rel=0.3)
        for row in test
    )


def test_nightly_price_model_beats_per_listing_median_baseline(spark, medium_data):
    train, test = collect_train_test_rows(impute_calendar_price(spark, medium_data))
    prices_by_listing = defaultdict(list)
    for row in train:
        prices_by_listing[row["listing_id"]].append(row["known_price"])
    median_prices = {
        listing_id: median(prices) for listing_id, prices in prices_by_listing.items()
    }
    test = [row for row in test if row["listing_id"] in median_prices]
    baseline_error = mean_absolute_log_error(
        test, lambda row: median_prices[row["listing_id"]]
    )
    assert (
        mean_absolute_log_error(test, lambda row: row["predicted_price"])
        <= 0.5 * baseline_error
    )


def test_predicts_price_and_room_type_for_every_edge_case_listing(spark, awkward_data):
    ids = sorted(
        {
            row["id"]
            for row in read_input_rows(awkward_data, "raw_listings")
            if row["id"]
        }
    )
    prices, room_types = (
        job(spark, awkward_data).collect()
        for job in (impute_listing_price, impute_room_type)
    )
    for result in (prices, room_types):
        assert sorted(row.id for row in result) == ids
        for listing_id, split, label, _ in result:
            assert split == (
                "missing"
                if label is None
                else "test" if is_held_out(listing_id) else "train"
            )
    assert all(0 < row.predicted_price < math.inf for row in prices)
    assert {row.predicted_type for row in room_types} <= {
        row.known_type for row in room_types if row.split == "train"
    }


def test_predicts_price_for_every_edge_case_night(spark, awkward_data):
    prices_by_night = defaultdict(list)
    for row in read_input_rows(awkward_data, "raw_calendar"):
        if row["listing_id"] and (day := plain.parse_date(row["date"])):
            prices_by_night[row["listing_id"], day] += filter(
                None, [plain.amount(row["price"])]
            )
    expected = [
        (
            *key,
            "missing" if not prices else "train" if key[1].day % 5 else "test",
            min(prices, default=None),
        )
        for key, prices in prices_by_night.items()
    ]
    result = collect_sorted_tuples(impute_calendar_price(spark, awkward_data))
    assert [row[:-1] for row in result] == sort_rows(expected)
    assert all(0 < row[-1] < math.inf for row in result)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels_by_holdout = {
        False: {"price": "50", "room_type": "Loft"},
        True: {"price": "60", "room_type": "Tent"},
    }
    data_dir = write_inputs(
        tmp_path,
        raw_listings=[
            make_listing(
                str(listing_id), **labels_by_holdout[is_held_out(str(listing_id))]
            )
            for listing_id in range(40)
        ],
        raw_calendar=[
            night("1", f"2025-03-{day}", price="$50" if day % 5 else "$60")
            for day in range(10, 31)
        ],
    )
    assert {
        row.predicted_type for row in impute_room_type(spark, data_dir).collect()
    } == {"loft"}
    for job in (impute_listing_price, impute_calendar_price):
        assert {
            round(row.predicted_price, 6) for row in job(spark, data_dir).collect()
        } == {50}


def test_predicts_prices_but_no_room_type_without_training_data(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, raw_listings=[{"id": "1"}], raw_calendar=[night("1", price=None)]
    )
    assert impute_listing_price(spark, data_dir).first().predicted_price > 0
    assert impute_calendar_price(spark, data_dir).first().predicted_price > 0
    assert collect_sorted_tuples(impute_room_type(spark, data_dir)) == [
        ("1", "missing", None, None)
    ]


@pytest.mark.parametrize(
    "job", [calendar_anomaly_scores, suggest_quality_rules, recover_malformed_records]
)
def test_reports_handle_edge_case_and_empty_input(spark, awkward_data, empty_data, job):
    report_df = job(spark, awkward_data)
    empty_report_df = job(spark, empty_data)
    assert collect_sorted_tuples(report_df)
    assert collect_sorted_tuples(empty_report_df) == []
    assert empty_report_df.dtypes == report_df.dtypes


def make_calendar_rows(
    listing_id, price, minimum_nights, is_available=lambda day: day < 20
):
    return [
        night(
            listing_id,
            str(date(2025, 3, 1) + timedelta(day)),
            available="t" if is_available(day) else "f",
            price=f"${price}.00",
            adjusted_price=f"${price}.00",
            minimum_nights=str(minimum_nights),
        )
        for day in range(40)
    ]


def test_univariate_and_multivariate_calendar_anomalies_rank_first(spark, tmp_path):
    # For normal listings, the minimum stay increases with the price.
    normal_calendars = [
        make_calendar_rows(str(i), 20 * (2 + i % 20), 1 + i % 20) for i in range(200)
    ]
    anomalous_calendars = [
        make_calendar_rows("cheap but long", 60, 18),
        make_calendar_rows("flickering", 200, 9, lambda day: day % 2),
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_calendar=[
            row
            for calendar in normal_calendars + anomalous_calendars
            for row in calendar
        ],
    )

    result = {
        row.listing_id: row
        for row in calendar_anomaly_scores(spark, data_dir).collect()
    }
    assert {listing_id for listing_id, row in result.items() if row.unusual} == {
        "cheap but long",
        "flickering",
    }
    assert result["flickering"].main_reason == "availability_switches"
    for row in result.values():
        assert row.rank == 1 + sum(other.score > row.score for other in result.values())


def test_suggested_rules_identify_keys_and_values_and_work_as_declared_rules(
    spark, medium_data
):
    rules = {
        (r.table_name, r.column_name, r.kind): r
        for r in suggest_quality_rules(spark, medium_data).collect()
    }
    keys = {
        rule_key[:2]: rule.holds
        for rule_key, rule in rules.items()
        if rule.kind == "repeated_key"
    }
    assert keys == {
        ("listings_edit", "id"): False,
        ("calendar", "listing_id,date"): False,
    }
    assert rules["calendar", "available", "not_in"].argument == "f|t"
    assert rules["calendar", "date", "shape_not_in"].argument == "9-9-9"
    low, high = map(
        int, rules["listings_edit", "latitude", "out_of_range"].argument.split("|")
    )
    assert 0 < high - low <= 2
    assert [
        kind for *column, kind in rules if column == ["calendar", "listing_id"]
    ] == ["not_digits"]

    declarable_rules = [rule for rule in rules.values() if rule.declarable]
    rule_rows = [
        (n, r.table_name, r.column_name, r.kind, r.argument, True)
        for n, r in enumerate(declarable_rules)
    ]
    tables = {
        profile.name: get_current_rows(read_stored(spark, medium_data, profile))
        for profile in KEYED_TABLES
    }
    report_df = build_rules_report(
        create_literal_df(spark, rule_rows, RULES_SCHEMA), tables, tables
    )
    assert [row.treated_value for row in sorted(report_df.collect())] == [
        rule.stored_offences for rule in declarable_rules
    ]


def test_suggests_long_value_lists_and_composite_key_for_nearly_unique_column(
    spark, tmp_path
):
    areas = [f"area {letter}" for letter in "abcdefghijklmnopqrst"]
    rows = [
        stored(make_listing(str(i % 190), neighbourhood=areas[i % 20]))
        for i in range(200)
    ]
    suggestions = suggest_quality_rules(
        spark, write_inputs(tmp_path, stored_listings=rows)
    ).collect()
    rules = {(rule.column_name, rule.kind): rule.argument for rule in suggestions}
    assert rules["neighbourhood", "not_in"] == "|".join(areas)
    assert [column for column, kind in rules if kind == "repeated_key"] == [
        "id,neighbourhood"
    ]


def to_csv_text(*records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def test_malformed_records_are_realigned_to_original_columns(
    spark, medium_data, tmp_path, out
):
    rng = Random(11)
    records = [
        [value or "" for value in row.values()]
        for row in read_input_rows(medium_data, "raw_listings")
    ]
    malformed_records, expected_records = [], []
    for i, record in enumerate(records[:120]):
        drop_index = rng.choice([1, 2, 6, 8])
        title_parts = [record[1], " newly painted"]
        malformed, expected = [
            (record[:9], record[:9] + [None] * 8),
            (
                record[:drop_index] + record[drop_index + 1 :],
                [*record[:drop_index], None, *record[drop_index + 1 :]],
            ),
            ([*record, "x"], record),
            (
                [record[0], *title_parts, *record[2:]],
                [record[0], ",".join(title_parts), *record[2:]],
            ),
        ][i % 4]
        malformed_records.append(malformed)
        expected_records.append(expected)
    csv_text = to_csv_text(LISTINGS.columns, *malformed_records, *records[120:])
    upload = {
        "upload_id": 1,
        "folder": LISTINGS.name,
        "uploaded_at": datetime(2025, 3, 5),
        "csv_text": csv_text,
    }
    data_dir = write_inputs(tmp_path, csv_uploads=[upload])

    result = recover_malformed_records(spark, data_dir, out).collect()
    recovered = {
        row.record_no: list(json.loads(row.fields).values())
        for row in result
        if row.recovered
    }
    assert len(result) == len(malformed_records)
    assert len(recovered) >= 0.9 * len(malformed_records)
    assert (
        fmean(
            fields == expected_records[record_no - 1]
            for record_no, fields in recovered.items()
        )
        >= 0.95
    )
    recovered_df = Warehouse(spark, out).table("listings_edit_recovered").read()
    assert collect_sorted_tuples(recovered_df) == sort_rows(
        (1, record_no, *fields) for record_no, fields in recovered.items()
    )


def test_recovers_record_with_unquoted_commas_in_two_fields(
    spark, medium_data, tmp_path
):
    records = [
        [value or "" for value in row.values()]
        for row in read_input_rows(medium_data, "raw_listings")
    ]
    expected = next(
        list(record) for record in records if all(record) and "," not in "".join(record)
    )
    expected[1], expected[3] = "Loft, sunny, quiet, near the quay", "Kim, Lee"
    csv_text = to_csv_text(LISTINGS.columns, ",".join(expected).split(","), *records)
    upload = {
        "upload_id": 1,
        "folder": LISTINGS.name,
        "uploaded_at": datetime(2025, 3, 5),
        "csv_text": csv_text,
    }
    (result,) = recover_malformed_records(
        spark, write_inputs(tmp_path, csv_uploads=[upload])
    ).collect()
    assert result.recovered and list(json.loads(result.fields).values()) == expected
