"""Test the reports on small synthetic inputs against hand-calculated results."""

import hashlib
import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    SCHEMAS,
    append_parquet_file,
    sort_rows,
    make_listing,
    night,
    stored,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.plans import (
    availability,
    cleaning,
    consistency,
    dry_runs,
    duplicates,
    history,
    key_repairs,
    legacy,
    prices,
    profiling,
    quality,
    reconciliation,
    sampling,
    spot_checks,
    storage,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables; all others are empty."""
    return lambda job, **tables: job(
        spark, write_inputs(tmp_path / job.__name__, **tables)
    )


def assert_rows_equal(result, *expected):
    assert collect_sorted_tuples(result) == sort_rows(expected)


def march(day):
    return date(2025, 3, day)


def on(day, listing_id="1", **values):
    return night(listing_id, str(march(day)), **values)


def timestamp_at_hour(hour):
    return datetime(2025, 3, 6, hour)


def with_arrival_metadata(
    row, arrival_id, scraped_hour, received_hour=None, batch_no=1
):
    timestamps = {
        "scraped_at": timestamp_at_hour(scraped_hour),
        "received_at": timestamp_at_hour(
            scraped_hour if received_hour is None else received_hour
        ),
    }
    return row | timestamps | {"arrival_id": arrival_id, "batch_no": batch_no}


def data_file_path(file_group, commit):
    return f"calendar_transfo/{file_group}_0_{commit:017d}.parquet"


def test_schema_reconciliation(spark, tmp_path):
    for name in ("raw_listings", "raw_calendar"):
        append_parquet_file(tmp_path, name, [])
    listings_schema = SCHEMAS["stored_listings"]
    calendar_schema = SCHEMAS["stored_calendar"]
    calendar_schema = calendar_schema.set(
        calendar_schema.get_field_index("price"), pa.field("price", pa.string())
    )
    pq.write_table(
        listings_schema.remove(len(listings_schema) - 1).empty_table(),
        tmp_path / "stored_listings.parquet",
    )
    pq.write_table(calendar_schema.empty_table(), tmp_path / "stored_calendar.parquet")
    result = quality.schema_reconciliation(spark, str(tmp_path))
    assert result.count() == 17 + 8
    assert_rows_equal(
        result.filter("status != 'ok' OR raw_name = 'adjusted_price'"),
        ("listings_edit", 17, "number_of_reviews_ltm", "string", None, None, "alert"),
        ("calendar", 4, "price", "string", "price", "string", "alert"),
        ("calendar", 5, "adjusted_price", "string", "adjusted_price", "int", "ok"),
        ("calendar", 8, None, None, "key", "string", "extra"),
    )


def test_quality_report_legacy(run):
    raw = [{"id": "1", "name": "A"}, {"id": "1", "name": "b|"}, {"id": None}]
    stored_rows = [
        stored({"id": None, "name": "a|b"}),
        stored({"id": "2", "host_name": "Kim"}),
    ]
    result = run(
        legacy.quality_report_legacy,
        raw_listings=raw,
        stored_listings=stored_rows,
        raw_calendar=[on(1)],
    )
    assert_rows_equal(
        result.filter("column_name IN ('id', 'name', 'host_name', 'price', '*')"),
        ("listings_edit", "blank_key", "id", 1, 0, 0),
        ("listings_edit", "special", "name", 1, 1, 1),
        ("listings_edit", "special", "host_name", 0, 1, 1),
        ("listings_edit", "upper", "name", 2, 1, 1),
        ("listings_edit", "upper", "host_name", 0, 2, 1),
        ("listings_edit", "duplicate_keys", "*", 1, 1, 1),
        ("listings_edit", "row_count", "*", 3, 2, 0),
        ("calendar", "currency", "price", 1, 0, 0),
        ("calendar", "duplicate_keys", "*", 0, 0, 0),
        ("calendar", "row_count", "*", 1, 0, 1),
    )


def test_quality_report_reviews(run):
    valid_review = dict.fromkeys(SCHEMAS["raw_reviews"].names, "1") | {
        "date": "2025-01-01",
        "comments": "3 < 4 & 5 > 4",
    }
    reviews = [
        valid_review,
        valid_review | {"date": "2025-02-30"},
        valid_review | {"id": "", "comments": "a<br/>b"},
        valid_review | {"id": None},
    ]
    assert_rows_equal(
        run(consistency.quality_report_reviews, raw_reviews=reviews).filter(
            "offending_rows > 0"
        ),
        ("blank", "id", 2, 0.5),
        ("invalid_date", "date", 1, 0.25),
        ("markup", "comments", 1, 0.25),
        ("repeated", "id", 1, 0.25),
    )


def test_calendar_contradictions(run):
    nights = [
        on(1),
        on(1, available="f"),
        on(2, minimum_nights="31"),
        on(3, minimum_nights="30"),
        on(1, "sound"),
    ]
    nights += [on(4, adjusted_price="$80.01")] * 2 + [on(5, adjusted_price="$9.00")]
    assert_rows_equal(
        run(consistency.calendar_contradictions, raw_calendar=nights), ("1", 5, 1, 1, 1)
    )


def test_spot_check_names(run):
    raw = [
        make_listing("1", name="Sea-View"),
        make_listing("2", name="Sea-View"),
        make_listing("3", name=None),
        make_listing(""),
    ]
    stored_rows = [
        stored(make_listing("9", name="sea view")),
        stored(make_listing("8", name=None)),
        stored(make_listing("7", name="caf")),
    ]
    assert_rows_equal(
        run(
            spot_checks.spot_check_names,
            raw_listings=[*raw, make_listing("4", name="CAFÉ")],
            stored_listings=stored_rows,
        ),
        ("Sea-View", 2, "seaview", "sea view", False, True),
        ("", 1, "", "", False, False),
        ("CAFÉ", 1, "caf", "caf", True, True),
    )


def test_spot_check_prices(run):
    raw = [
        on(1, price=price) for price in ("$1,250.00", "$1,250.00", "140", "N/A", None)
    ] + [on(1, "")]
    assert_rows_equal(
        run(
            spot_checks.spot_check_prices,
            raw_calendar=raw,
            stored_calendar=[stored(on(9, "9", price=1250))],
        ),
        ("$1,250.00", 2, 1250, True),
        ("140", 1, 1, False),
        ("N/A", 1, None, None),
        ("", 1, None, None),
    )


def test_cleaning_impact(run):
    raw = [{"name": name} for name in ("Loft", "Loft", "loft", "東京", None, "barn")]
    assert_rows_equal(
        run(cleaning.cleaning_impact, raw_listings=raw).filter(
            "column_name IN ('name', 'room_type')"
        ),
        ("name", 3, 1, 1, 5, 3, 2),
        ("room_type", 0, 0, 0, 1, 1, 0),
    )


def test_price_loss_audit(run):
    raw = [on(1, price="$1,250.50")] * 2 + [
        on(2, price="$80.99"),
        on(3),
        on(4, price="ask"),
        on(1, "2"),
    ]
    assert_rows_equal(
        run(cleaning.price_loss_audit, raw_calendar=raw),
        ("1", "price", 3, 1, 1, Decimal("1251.49")),
    )


def test_duplicate_listing_ids(run):
    raw = [
        make_listing("1"),
        make_listing("1"),
        make_listing("1", name="x", price="2"),
        make_listing(""),
        make_listing(None),
        make_listing("1 "),
    ]
    assert_rows_equal(
        run(duplicates.duplicate_listing_ids, raw_listings=raw),
        ("1", 3, 2, "name,price"),
        ("", 2, 1, ""),
    )


def test_duplicate_calendar_keys(run):
    raw = [
        on(1),
        on(1),
        on(2),
        on(2, price=None),
        on(3, "12"),
        night("1", "22025-03-03"),
        on(4),
        on(5, ""),
        on(5, ""),
    ]
    assert_rows_equal(
        run(duplicates.duplicate_calendar_keys, raw_calendar=raw),
        ("12025-03-01", 2, 1, 1, 1, "repeat"),
        ("12025-03-02", 2, 2, 1, 2, "conflict"),
        ("122025-03-03", 2, 2, 2, 1, "collision"),
    )


def test_listing_field_changes(run):
    blank_row = dict.fromkeys(SCHEMAS["raw_listings"].names, "")
    stored_rows = [
        stored(blank_row | {"id": "1", "name": "older"}),
        stored(blank_row | {"id": "1", "name": "loft", "price": None}, 2),
    ]
    raw = [{"id": "1", "name": "LOFT!", "host_id": "5"}, {"id": "2", "name": "new"}]
    assert_rows_equal(
        run(
            dry_runs.listing_field_changes,
            raw_listings=raw,
            stored_listings=stored_rows,
        ),
        ("1", "host_id", "", "5"),
        ("1", "price", None, ""),
    )


def test_infer_bookings(run):
    stored_rows = [
        stored(on(day, price=price))
        for day, price in [(1, 100), (2, 0), (3, 50), (4, 70), (5, 60)]
    ]
    stored_rows += [
        stored(on(6, available="f", price=1)),
        stored(on(7, available="F")),
        stored(night("1", "2025-02-30")),
    ]
    raw = [
        *(on(day, available="f") for day in (1, 2, 3, 5)),
        on(4),
        on(4, available="f"),
        on(6),
        on(7),
    ]
    raw.append(night("1", "2025-02-30", available="f"))
    assert_rows_equal(
        run(dry_runs.infer_bookings, raw_calendar=raw, stored_calendar=stored_rows),
        ("1", march(1), march(3), "booked", 3, 2, 150),
        ("1", march(5), march(5), "booked", 1, 1, 60),
        ("1", march(6), march(6), "released", 1, 1, 80),
    )


def test_file_inventory_and_missing_data_files(run):
    sizes = {
        data_file_path("a", 1): 5,
        data_file_path("a", 2): 6,
        data_file_path("a", 3): 0,
        data_file_path("c", 1): 7,
    }
    sizes |= {
        f"{data_file_path('a', 2)}.crc": 1,
        "calendar_transfo/notes.txt": 1,
        "logs/x.parquet": 1,
    }
    tables = {
        "bucket_objects": [
            {"object_key": key, "size_bytes": size} for key, size in sizes.items()
        ],
        "stored_calendar": [
            stored(on(1), int(commit), file_group)
            for file_group, commit in ("a1", "a2", "a2", "b1", "b2")
        ],
    }
    assert_rows_equal(
        run(storage.file_inventory, **tables).drop("table_name"),
        (data_file_path("a", 1), 5, "superseded", 1),
        (data_file_path("a", 2), 6, "current", 2),
        (data_file_path("a", 3), 0, "other", None),
        (data_file_path("c", 1), 7, "current", 0),
        (f"{data_file_path('a', 2)}.crc", 1, "other", None),
    )
    assert_rows_equal(
        run(storage.missing_data_files, **tables),
        ("calendar", data_file_path("b", 1), 1, False),
        ("calendar", data_file_path("b", 2), 1, True),
    )


def test_defects_by_commit(run):
    nights = [
        stored(on(1, price=5)),
        stored(on(2), 1, "b"),
        stored(on(1, price=6), 2),
        stored(on(3, "", price=1), 2),
    ]
    listings = [
        stored({"id": None, "name": "Loft"}),
        stored({"id": "", "name": "loft"}),
    ]
    assert_rows_equal(
        run(
            storage.defects_by_commit, stored_calendar=nights, stored_listings=listings
        ),
        ("calendar", f"{1:017d}", 2, 2, 0, 1, 1),
        ("calendar", f"{2:017d}", 2, 1, 1, 0, 1),
        ("listings_edit", f"{1:017d}", 2, 1, 2, 1, 2),
    )


def test_listing_history(run):
    snapshots = [
        (1, "Room", "50"),
        (2, "ROOM!", "50"),
        (3, "Room", "99"),
        (3, "Room", "60"),
        (4, "Room", "50"),
    ]
    feed = [
        with_arrival_metadata(
            make_listing("1", room_type=room_type, price=price), arrival_id, hour
        )
        for arrival_id, (hour, room_type, price) in enumerate(snapshots)
    ]
    assert_rows_equal(
        run(history.listing_history, listing_feed=feed),
        ("1", 1, "1", "room", "50", timestamp_at_hour(1), timestamp_at_hour(3)),
        ("1", 2, "1", "room", "60", timestamp_at_hour(3), timestamp_at_hour(4)),
        ("1", 3, "1", "room", "50", timestamp_at_hour(4), None),
    )


def test_feed_lateness(run):
    feed = [
        with_arrival_metadata(on(1), 1, 5, 6),
        with_arrival_metadata(on(1), 2, 4, 6),
        with_arrival_metadata(on(1), 3, 1, 9, 2),
        with_arrival_metadata(on(2), 4, 1, 9, 2),
    ]
    blank_id_feed = [
        with_arrival_metadata(make_listing(""), 1, 5, 2),
        with_arrival_metadata(make_listing(""), 2, 4, 3),
    ]
    assert_rows_equal(
        run(history.feed_lateness, calendar_feed=feed, listing_feed=blank_id_feed),
        ("calendar", 1, 2, 1, 7200, 0),
        ("calendar", 2, 2, 2, 28800, 1),
        ("listings_edit", 1, 2, 0, -3600, 0),
    )


def test_audit_sample(run):
    ids = [str(i) for i in range(12)]
    raw = [
        {"id": listing_id, "name": name, "neighbourhood_group": "North!"}
        for listing_id in ids
        for name in ("A", "B?")
    ]
    sampled_ids = sorted(
        ids, key=lambda listing_id: hashlib.sha256(listing_id.encode()).digest()
    )[:10]
    assert_rows_equal(
        run(
            sampling.audit_sample,
            raw_listings=[*raw, {"id": "0", "room_type": "Tent"}, {"id": ""}],
        ),
        *(
            ("north", "", listing_id, rank, "B?", "b", 12)
            for rank, listing_id in enumerate(sampled_ids, start=1)
        ),
        ("", "tent", "0", 1, "", "", 1),
    )


def test_column_profile(run):
    reviews = [
        {"comments": text} for text in (None, "", " ", "😀😀", "😀😀", "bcd", "bcd")
    ]
    result = run(profiling.column_profile, raw_reviews=reviews)
    assert result.count() == 30
    assert_rows_equal(
        result.filter("column_name IN ('comments', 'reviewer_id', 'available')"),
        ("reviews", "comments", 7, 1, 1, 3, 1, 3, "bcd", 2),
        ("reviews", "reviewer_id", 7, 7, 0, 0, None, None, None, 0),
        ("calendar", "available", 0, 0, 0, 0, None, None, None, 0),
    )


def test_value_shapes(run):
    raw = [
        on(1, price=price) for price in ("$1,250.00", "$10,000.5", "on Request", None)
    ]
    assert_rows_equal(
        run(profiling.value_shapes, raw_calendar=raw).filter("column_name = 'price'"),
        ("price", "$9,9.9", 2, 0.5, "$1,250.00"),
        ("price", "a a", 1, 0.25, "on Request"),
        ("price", "", 1, 0.25, ""),
    )


def test_column_dependencies(run):
    hosts = [
        *[("1", "7", "Kim")] * 2,
        ("2", "7", "Kim"),
        ("3", "7", "kim"),
        ("4", "8", None),
        ("", "8", "x"),
    ]
    raw = [
        {"id": listing_id, "host_id": host_id, "host_name": name}
        for listing_id, host_id, name in hosts
    ]
    result = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            run(profiling.column_dependencies, raw_listings=raw)
        )
    }
    assert len(result) == 42
    assert (result["host_id", "host_name"], result["host_name", "host_id"]) == (
        (2, 1, 1, 0.75),
        (3, 0, 0, 1.0),
    )


def test_orphan_references(run):
    assert_rows_equal(
        run(
            reconciliation.orphan_references,
            raw_listings=[
                make_listing("1"),
                make_listing(" 2"),
                make_listing(None),
                make_listing("  "),
            ],
            stored_listings=[stored(make_listing("2")), stored(make_listing("3"))],
            raw_calendar=[
                on(1, listing_id) for listing_id in ("1", "2", "3", "3", "", " ")
            ],
            raw_reviews=[{"listing_id": "1 "}],
        ),
        ("calendar", "2", 1, "padding"),
        ("calendar", "3", 2, "delisted"),
        ("calendar", " ", 1, "unknown"),
        ("reviews", "1 ", 1, "padding"),
    )


def test_availability_reconciliation(run):
    declared_availability = [
        ("1", "0"),
        ("1", "1"),
        ("2", "5"),
        ("3", "many"),
        ("4", "0"),
    ]
    nights = [
        on(1),
        on(1, available="f"),
        on(2, available="T"),
        night("1", "soon"),
        on(1, "2"),
        on(1, "3"),
    ]
    listings = [
        make_listing(listing_id, availability_365=available_days)
        for listing_id, available_days in declared_availability
    ]
    assert_rows_equal(
        run(
            reconciliation.availability_reconciliation,
            raw_listings=listings,
            raw_calendar=nights,
        ),
        ("1", 1, 2, 1, "ok"),
        ("2", 5, 1, 1, "mismatch"),
        ("3", None, 1, 1, "undeclared"),
        ("4", 0, 0, 0, "no_calendar"),
    )


def test_review_reconciliation(run):
    listings = [
        make_listing("1", number_of_reviews="3"),
        make_listing("1"),
        {"id": "2"},
    ]
    reviews = [
        {"listing_id": "1", "date": day}
        for day in ("2025-03-01", "2025-03-01", "2025-13-01")
    ]
    assert_rows_equal(
        run(
            reconciliation.review_reconciliation,
            raw_listings=listings,
            raw_reviews=reviews,
        ),
        ("1", 3, date(2025, 1, 1), 3, march(1), True, False),
        ("2", None, None, 0, None, False, True),
    )


def test_host_reconciliation(run):
    hosts = [
        ("1", "7", "Kim!", "2"),
        ("2", "7", "KIM", "2"),
        *[("3", "8", "Zoe", "9")] * 2,
        ("4", "8", "Al", "2"),
    ]
    raw = [
        {
            "id": listing_id,
            "host_id": host_id,
            "host_name": name,
            "calculated_host_listings_count": count,
        }
        for listing_id, host_id, name, count in [
            *hosts,
            ("5", "9", "東", "x"),
            ("6", "", "Lee", "1"),
        ]
    ]
    assert_rows_equal(
        run(reconciliation.host_reconciliation, raw_listings=raw),
        ("7", "kim", 1, 2, 2, 2, True),
        ("8", "al", 2, 2, 2, 9, False),
        ("9", None, 0, 1, None, None, False),
    )


def test_calendar_gaps(run):
    days = (
        "2024-02-28",
        "2024-03-01",
        "2024-03-02",
        "2024-03-02",
        "2024-3-4",
        "2025-03-01",
    )
    assert_rows_equal(
        run(
            availability.calendar_gaps,
            raw_calendar=[*(night("1", day) for day in days), on(1, ""), on(9, "")],
        ),
        ("1", date(2024, 2, 29), date(2024, 2, 29), 1),
        ("1", date(2024, 3, 3), date(2025, 2, 28), 363),
    )


def test_availability_ranges(run):
    daily_flags = [(1, "t"), (2, "f"), (2, "t"), (3, "f"), (4, "yes"), (5, "f")]
    assert_rows_equal(
        run(
            availability.availability_ranges,
            raw_calendar=[on(day, available=flag) for day, flag in daily_flags],
        ),
        ("1", march(1), march(2), 2, True),
        ("1", march(3), march(3), 1, False),
        ("1", march(5), march(5), 1, False),
    )


def test_occupancy_rollup(run):
    listings = [
        stored(
            {"id": listing_id, "neighbourhood_group": "north", "room_type": room_type}
        )
        for listing_id, room_type in ("1a", "2b")
    ]
    nights = [
        stored(on(1, price=999)),
        stored(on(1, available="f", price=10), 2),
        stored(on(2, price=30)),
    ]
    nights += [
        stored(on(1, "2")),
        stored(on(2, "2")),
        stored(on(1, "unknown", price=5)),
    ]
    assert_rows_equal(
        run(
            availability.occupancy_rollup,
            stored_listings=listings,
            stored_calendar=nights,
        ),
        (3, "north", "a", "2025-03", 2, 1, 0.5, 20.0),
        (3, "north", "b", "2025-03", 2, 1, 0.0, None),
        (2, "north", "a", "*", 2, 1, 0.5, 20.0),
        (2, "north", "b", "*", 2, 1, 0.0, None),
        (1, "north", "*", "*", 4, 2, 0.25, 20.0),
        (0, "*", "*", "*", 4, 2, 0.25, 20.0),
    )


def test_price_drift(run):
    raw = [on(1, price=price) for price in ("$49.99", "$50.00", "$5,000.00")]
    result = run(
        prices.price_drift,
        raw_calendar=raw,
        stored_calendar=[stored(on(1, price=p)) for p in (-1, 49, 50)],
    )
    bands = {row[0]: row[1:] for row in collect_sorted_tuples(result)}
    psi_term = math.log(2) / 25
    assert sorted(bands) == list(range(-1, 21))
    assert bands[-1] == pytest.approx((1, 0, 0.08, 0.04, psi_term, 2 * psi_term))
    assert bands[0] == bands[1] == pytest.approx((1, 1, 0.08, 0.08, 0, 2 * psi_term))
    assert bands[20] == pytest.approx((0, 1, 0.04, 0.08, psi_term, 2 * psi_term))


def test_calendar_price_outliers(run):
    amounts = ("$19.99", "$20", "$100", "$200", "$500", "$500.01", "$0")
    raw = [on(day, price=price) for day, price in enumerate(amounts, start=1)] + [
        on(6, price="500.01")
    ] * 9
    assert_rows_equal(
        run(prices.calendar_price_outliers, raw_calendar=raw),
        ("1", "2025-03-01", Decimal("19.99"), Decimal("100.00"), "low"),
        ("1", "2025-03-06", Decimal("500.01"), Decimal("100.00"), "high"),
    )


def test_fill_missing_prices(run):
    raw = [
        on(1, price=""),
        on(2, price="$70"),
        on(2, price="$90"),
        on(2, price=""),
        on(3, price="ask"),
    ]
    assert_rows_equal(
        run(
            prices.fill_missing_prices,
            raw_calendar=[*raw, night("1", "2026-03-01", price=None)],
        ),
        ("1", march(1), None, None),
        ("1", march(3), Decimal("90.00"), march(2)),
        ("1", date(2026, 3, 1), Decimal("90.00"), march(2)),
    )


def test_repair_calendar_keys(run):
    raw = [
        on(1, "12"),
        on(1, " 12"),
        night("1", "22025-03-02"),
        night("12", "03/03/2025"),
        night("12", "soon"),
    ]
    assert_rows_equal(
        run(
            key_repairs.repair_calendar_keys,
            raw_calendar=[*raw, on(1, "99.0")],
            raw_listings=[make_listing("12")],
        ),
        (" 12", "2025-03-01", 1, "12", march(1), "already_delivered"),
        ("1", "22025-03-02", 1, "12", march(2), "fills_gap"),
        ("12", "03/03/2025", 1, "12", march(3), "fills_gap"),
        ("12", "soon", 1, "12", None, "unreadable"),
        ("99.0", "2025-03-01", 1, "99", march(1), "unknown_listing"),
    )
