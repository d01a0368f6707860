"""DuckDB SQL equivalents of the jobs in ``prices``."""

from tidystay.functions.expressions_sql import (
    amount,
    clean_text,
    fill_nulls_subquery,
    parse_natural_number,
    parse_date,
)
from tidystay.profiles import CALENDAR, LISTINGS

PRICE_DRIFT = f"""
    WITH prices AS (
        SELECT 'stored' AS side, price::DECIMAL(18,2) AS value FROM stored_calendar
        UNION ALL SELECT 'raw', {amount("price")} FROM raw_calendar
    ),
    shares AS (
        SELECT band::INTEGER AS band,
            count(*) FILTER (side = 'stored') AS stored_rows, count(*) FILTER (side = 'raw') AS raw_rows,
            (stored_rows + 1) / (SELECT count(*) + 22 FROM stored_calendar) AS stored_share,
            (raw_rows + 1) / (SELECT count(*) + 22 FROM raw_calendar) AS raw_share
        FROM range(-1, 21) bands(band)
        LEFT JOIN prices ON band = if(value >= 0, least(floor(value / 50), 20), -1) GROUP BY bands.band
    )
    SELECT *, (raw_share - stored_share) * ln(raw_share / stored_share) AS psi_term, sum(psi_term) OVER () AS psi
    FROM shares
"""

CALENDAR_PRICE_OUTLIERS = f"""
    WITH prices AS (
        SELECT DISTINCT listing_id, date, {amount("price")} AS amount
        FROM {fill_nulls_subquery(CALENDAR)} WHERE listing_id <> '' AND amount > 0
    ),
    medians AS (
        SELECT listing_id, list_sort(list(amount))[(count(*) + 1) // 2] AS median_price
        FROM prices GROUP BY listing_id
    )
    SELECT listing_id, date, amount AS price, median_price, if(amount > median_price, 'high', 'low') AS direction
    FROM prices JOIN medians USING (listing_id) WHERE amount > 5 * median_price OR 5 * amount < median_price
"""

FILL_MISSING_PRICES = f"""
    WITH nights AS (
        SELECT listing_id, {parse_date("date")} AS night, max({amount("price")}) AS amount
        FROM raw_calendar WHERE listing_id <> '' AND night IS NOT NULL GROUP BY ALL
    )
    SELECT gap.listing_id, gap.night AS date, priced.amount AS filled_price, priced.night AS source_date
    FROM (FROM nights WHERE amount IS NULL) gap
    ASOF LEFT JOIN (FROM nights WHERE amount IS NOT NULL) priced
        ON gap.listing_id = priced.listing_id AND gap.night > priced.night
"""

CLIPPED_PRICE_LIMITS = f"""
    WITH RECURSIVE remaining(step, area, kind, value) AS (
        SELECT 0, {clean_text("neighbourhood_group")}, {clean_text("room_type")},
            ({parse_natural_number("price")})::HUGEINT AS value
        FROM (SELECT DISTINCT * FROM {fill_nulls_subquery(LISTINGS)}) WHERE id <> '' AND value > 0
        UNION ALL
        SELECT step + 1, area, kind, value FROM (
            SELECT *, (n * value - total) * (n * value - total) > 9 * (n * squares - total * total) AS outlier
            FROM (
                SELECT *, count(*) OVER peers AS n, sum(value) OVER peers AS total,
                    sum(value * value) OVER peers AS squares
                FROM remaining WINDOW peers AS (PARTITION BY area, kind)
            )
        )
        QUALIFY NOT outlier AND bool_or(outlier) OVER (PARTITION BY area, kind)
    )
    SELECT area AS neighbourhood_group, kind AS room_type, step AS rounds, count(*) AS kept_rows,
        max(count(*)) OVER (PARTITION BY area, kind) - count(*) AS dropped_rows,
        min(value)::INTEGER AS low_price, max(value)::INTEGER AS high_price, avg(value) AS mean_price
    FROM remaining GROUP BY area, kind, step QUALIFY step = max(step) OVER (PARTITION BY area, kind)
"""
