"""DuckDB SQL reference queries for the jobs in ``availability``."""

from tidystay.functions.expressions_sql import (
    fill_nulls_subquery,
    last_written,
    parse_date,
)
from tidystay.profiles import LISTINGS

CALENDAR_GAPS = f"""
    WITH nights AS (
        SELECT DISTINCT listing_id, {parse_date("date")} AS night
        FROM raw_calendar WHERE listing_id <> '' AND night IS NOT NULL
    ),
    steps AS (SELECT *, lag(night) OVER (PARTITION BY listing_id ORDER BY night) AS earlier FROM nights)
    SELECT listing_id, earlier + 1 AS gap_start, night - 1 AS gap_end,
        (night - earlier - 1)::INTEGER AS missing_nights
    FROM steps WHERE night - earlier > 1
"""

AVAILABILITY_RANGES = f"""
    WITH nights AS (
        SELECT listing_id, {parse_date("date")} AS night, bool_or(available = 't') AS free
        FROM raw_calendar WHERE listing_id <> '' AND night IS NOT NULL AND available IN ('t', 'f') GROUP BY ALL
    ),
    runs AS (
        SELECT *, night - (row_number() OVER (PARTITION BY listing_id, free ORDER BY night))::INTEGER AS run
        FROM nights
    )
    SELECT listing_id, min(night) AS first_night, max(night) AS last_night, count(*)::INTEGER AS nights,
        free AS available
    FROM runs GROUP BY listing_id, free, run
"""

OCCUPANCY_ROLLUP = f"""
    WITH listings AS (FROM {fill_nulls_subquery(LISTINGS, "stored_listings")} WHERE id <> '' {last_written("id")}),
    calendar AS (FROM stored_calendar {last_written("listing_id, date")}),
    nights AS (
        SELECT id, neighbourhood_group AS area, room_type AS kind, available, calendar.price,
            strftime({parse_date("date")}, '%Y-%m') AS month
        FROM calendar JOIN listings ON listing_id = id WHERE month IS NOT NULL
    )
    SELECT (3 - bit_count(grouping(area, kind, month)))::INTEGER AS depth,
        coalesce(area, '*') AS neighbourhood_group, coalesce(kind, '*') AS room_type,
        coalesce(month, '*') AS night_month, count(*) AS nights, count(DISTINCT id) AS listings,
        count(*) FILTER (available = 'f') / count(*) AS blocked_share, avg(price) AS mean_price
    FROM nights GROUP BY ROLLUP (area, kind, month) HAVING count(*) > 0
"""
