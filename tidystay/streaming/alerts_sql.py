"""DuckDB SQL equivalents of the final output of the streaming jobs in ``alerts``."""

from tidystay.functions.expressions_sql import amount, fill_nulls_subquery
from tidystay.profiles import CALENDAR

STREAM_QUALITY_WINDOWS = f"""
    SELECT date_trunc('hour', scraped_at) AS hour_start, count(*) AS row_count,
        count(*) FILTER (listing_id = '') AS blank_key_rows,
        count(*) FILTER ({amount("price")} IS NULL) AS bad_price_rows,
        count(*) FILTER (minimum_nights = '') AS blank_minimum_rows,
        20 * count(*) FILTER (listing_id = '' OR {amount("price")} IS NULL) > row_count AS alert
    FROM {fill_nulls_subquery(CALENDAR, "calendar_feed")} WHERE received_at <= scraped_at + INTERVAL 24 HOURS
    GROUP BY hour_start
"""

STREAM_PRICE_JUMPS = f"""
    WITH priced AS (
        SELECT *, {amount("price")} AS new_price FROM calendar_feed
        WHERE listing_id <> '' AND date <> '' AND new_price > 0
    ),
    accepted AS (
        FROM priced p WHERE NOT EXISTS (
            FROM priced e WHERE e.listing_id = p.listing_id AND e.date = p.date
                AND (e.received_at, e.arrival_id) < (p.received_at, p.arrival_id) AND e.scraped_at >= p.scraped_at
        )
    )
    SELECT arrival_id, listing_id, date, scraped_at,
        lag(new_price) OVER (PARTITION BY listing_id, date ORDER BY scraped_at) AS old_price, new_price
    FROM accepted QUALIFY 5 * abs(new_price - old_price) > old_price
"""
