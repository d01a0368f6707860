"""DuckDB SQL equivalents of the jobs in ``spot_checks``."""

from tidystay.functions.expressions_sql import (
    clean_text,
    fill_nulls_subquery,
    cast_if_matches,
)
from tidystay.profiles import CALENDAR, LISTINGS

SPOT_CHECK_NAMES = rf"""
    SELECT *,
        EXISTS (FROM stored_listings WHERE name = expected_name) AS expected_found,
        EXISTS (FROM stored_listings WHERE name = cleaned_name) AS cleaned_found
    FROM (
        SELECT name AS raw_name, count(*) AS row_count,
            regexp_replace(lower(name), '[^a-zA-Z0-9 \x09-\x0D]', '', 'g') AS expected_name,
            {clean_text("name")} AS cleaned_name
        FROM {fill_nulls_subquery(LISTINGS)} WHERE id <> '' GROUP BY name
    )
"""

SPOT_CHECK_PRICES = rf"""
    WITH texts AS (
        SELECT price AS raw_price, count(*) AS row_count,
            regexp_replace(regexp_replace(price, '[^a-zA-Z0-9 \x09-\x0D]', '', 'g'),
                '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS digits
        FROM {fill_nulls_subquery(CALENDAR)} WHERE listing_id <> '' GROUP BY price
    ),
    prices AS (
        SELECT raw_price, row_count, {cast_if_matches("digits", "[0-9]{1,18}", "BIGINT")} // 100 AS expected_price
        FROM texts
    )
    SELECT *, if(expected_price IS NULL, NULL, EXISTS (FROM stored_calendar WHERE price = expected_price))
        AS found
    FROM prices
"""
