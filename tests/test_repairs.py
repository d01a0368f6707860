"""Tests that repair jobs recover the original values from synthetically corrupted data."""

from collections import Counter

from tests.support import (
    append_parquet_file,
    sort_rows,
    read_input_rows,
    make_listing,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.plans.geography import repair_coordinates
from tidystay.plans.key_repairs import recover_listing_ids

COORDINATE_ERRORS = {
    "decimal_comma": lambda lat, lon: (str(lat).replace(".", ","), str(lon)),
    "lost_point": lambda lat, lon: (f"{lat:.5f}".replace(".", ""), str(lon)),
    "swapped": lambda lat, lon: (str(lon), str(lat)),
    "latitude_sign": lambda lat, lon: (str(-lat), str(lon)),
    "longitude_sign": lambda lat, lon: (str(lat), str(-lon)),
}


def test_repairs_each_coordinate_error_and_skips_valid_coordinates(
    spark, small_data, tmp_path
):
    centroids = read_input_rows(small_data, "neighbourhoods")
    unrepairable = [("0", "0"), ("", ""), ("north", "181")]
    rows = [
        make_listing("hopeless", latitude=lat or None, longitude=lon)
        for lat, lon in unrepairable * 2
    ]
    expected = [
        ("hopeless", *coordinates, None, None, None, None)
        for coordinates in unrepairable
    ]
    for centroid in centroids:
        lat, lon = round(centroid["latitude"], 5), round(centroid["longitude"], 5)
        rows.append(make_listing("sound", latitude=str(lat), longitude=str(lon)))
        for error_type, corrupt in COORDINATE_ERRORS.items():
            latitude, longitude = corrupt(lat, lon)
            rows.append(
                make_listing(error_type, latitude=latitude, longitude=longitude)
            )
            expected.append(
                (
                    error_type,
                    latitude,
                    longitude,
                    error_type,
                    lat,
                    lon,
                    centroid["neighbourhood"],
                )
            )
    data_dir = write_inputs(tmp_path, raw_listings=rows, neighbourhoods=centroids)
    assert collect_sorted_tuples(repair_coordinates(spark, data_dir)) == sort_rows(
        expected
    )


def test_recovers_id_only_when_exactly_one_missing_id_of_same_host_matches(
    spark, tmp_path
):
    host_by_listing_id = {
        "600068123456789012": "a",
        "600068123456789999": "b",
        "600068123456780000": "b",
        "123456": "a",
        "777": "a",
        "888": "a",
    }
    expected = [
        ("6.00068E+17", "a", 2, 1, "600068123456789012"),
        ("6.00068E+17", "b", 1, 2, None),
        ("123456.0", "a", 1, 1, "123456"),
        (" 777 ", "a", 1, 1, "777"),
        ("777 ", "other host", 1, 0, None),
        ("888 ", "a", 1, 0, None),
    ]
    corrupted_rows = [
        make_listing(raw_id, host_id=host)
        for raw_id, host, copies, *_ in expected
        for _ in range(copies)
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_listings=[
            *corrupted_rows,
            make_listing("888", host_id="a"),
            make_listing(None),
        ],
    )
    for table in ("stored_listings", "listing_feed"):
        append_parquet_file(
            data_dir,
            table,
            [
                make_listing(true_id, host_id=host)
                for true_id, host in host_by_listing_id.items()
            ],
        )
    assert collect_sorted_tuples(recover_listing_ids(spark, data_dir)) == sort_rows(
        expected
    )


def test_reports_each_malformed_listing_once(spark, awkward_data):
    for job, key_length in ((repair_coordinates, 3), (recover_listing_ids, 2)):
        assert set(
            Counter(
                row[:key_length]
                for row in collect_sorted_tuples(job(spark, awkward_data))
            ).values()
        ) == {1}
