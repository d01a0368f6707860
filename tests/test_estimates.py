"""Test approximate aggregates and sampled estimates against exact values computed in pure Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.plain import amount, parse_date
from tests.support import collect_dicts, read_input_rows
from tidystay.plans import estimates, sampling
from tidystay.profiles import ALL_TABLES, KEYED_TABLES


def is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, 2)


def test_approx_distinct_counts_are_within_five_percent(spark, any_data):
    result = collect_dicts(estimates.approx_distinct_values(spark, any_data))
    stats_by_column = {(row["table_name"], row["column_name"]): row for row in result}
    assert len(result) == sum(len(profile.columns) for profile in ALL_TABLES)
    for profile in ALL_TABLES:
        rows = read_input_rows(any_data, f"raw_{profile.dataset}")
        for name in profile.columns:
            values = [row[name] for row in rows if row[name]]
            stats = stats_by_column[profile.name, name]
            assert stats["filled_rows"] == len(values)
            assert is_within_tolerance(
                stats["distinct_estimate"], len(set(values)), 0.05
            )
            assert values or stats["distinct_estimate"] == 0


def test_approx_quantiles_are_input_prices_within_rank_tolerance(spark, any_data):
    prices_by_month = defaultdict(list)
    for row in read_input_rows(any_data, "raw_calendar"):
        if parse_date(row["date"]) and amount(row["price"]) is not None:
            prices_by_month[row["date"][:7]].append(amount(row["price"]))

    result = sorted(estimates.approx_price_quantiles(spark, any_data).collect())
    assert [row[:2] for row in result] == [
        (month, pct)
        for month in sorted(prices_by_month)
        for pct in estimates.PERCENTILES
    ]
    assert result == sorted(result, key=lambda row: (row.night_month, row.price))
    for month, pct, row_count, price in result:
        prices = sorted(prices_by_month[month])
        assert row_count == len(prices)
        assert price in prices
        assert bisect_left(prices, price) <= (pct / 100 + 0.005) * row_count + 1
        assert bisect_right(prices, price) >= (pct / 100 - 0.005) * row_count - 1


def test_hot_listings_include_all_frequent_keys_and_no_rare_keys(spark, any_data):
    row_counts = Counter(
        row["listing_id"]
        for row in read_input_rows(any_data, "raw_calendar")
        if row["listing_id"]
    )
    total = row_counts.total()
    result = estimates.approx_hot_listings(spark, any_data).collect()
    assert {row.listing_id for row in result} >= {
        key for key, count in row_counts.items() if count >= 0.004 * total
    }
    for listing_id, rows_estimate, total_rows in result:
        assert row_counts[listing_id] >= 0.002 * total
        assert abs(rows_estimate - row_counts[listing_id]) <= 0.002 * total
        assert total_rows == total


def test_approx_key_overlap_is_within_tolerance(spark, any_data):
    result = {
        row.table_name: row
        for row in estimates.approx_key_overlap(spark, any_data).collect()
    }
    for profile in KEYED_TABLES:
        raw_rows, stored_rows = (
            read_input_rows(any_data, f"{layer}_{profile.dataset}")
            for layer in ("raw", "stored")
        )
        delivered_keys = {
            "".join(row[name] or "" for name in profile.identity)
            for row in raw_rows
            if row[profile.id_column]
        }
        stored_keys = {
            row[profile.key]
            for row in stored_rows
            if row[profile.id_column] and row[profile.key]
        }
        stats = result[profile.name]
        assert is_within_tolerance(stats.delivered_keys, len(delivered_keys), 0.03)
        assert is_within_tolerance(stats.stored_keys, len(stored_keys), 0.03)
        assert abs(stats.shared_keys - len(delivered_keys & stored_keys)) <= max(
            0.05 * len(delivered_keys | stored_keys), 2
        )
        assert 0 <= stats.shared_keys <= min(stats.delivered_keys, stats.stored_keys)
        assert stats.new_keys == stats.delivered_keys - stats.shared_keys


def test_sampled_rates_are_within_five_standard_errors(spark, any_data):
    rows = read_input_rows(any_data, "raw_calendar")
    exact_counts = {
        "blank_key": sum(not row["listing_id"] for row in rows),
        "currency": sum("$" in (row["price"] or "") for row in rows),
        "thousands_separator": sum("," in (row["price"] or "") for row in rows),
        "blank_price": sum(not row["price"] for row in rows),
        "blank_minimum_nights": sum(not row["minimum_nights"] for row in rows),
    }
    result = sampling.sampled_quality_estimate(spark, any_data).collect()
    assert sorted(row.metric for row in result) == sorted(exact_counts)
    (sample_size,) = {row.sample_rows for row in result}
    assert abs(sample_size - len(rows) / 10) <= 1.5 * math.sqrt(len(rows)) + 5
    for row in result:
        if sample_size == 0:
            assert (row.hits, row.rate) == (0, None)
        else:
            exact_rate = exact_counts[row.metric] / len(rows)
            assert row.rate == row.hits / sample_size
            assert (
                abs(row.rate - exact_rate)
                <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
                + 5 / sample_size
            )
