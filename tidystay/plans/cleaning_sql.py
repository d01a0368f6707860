"""DuckDB SQL reference queries for the jobs in ``cleaning``."""

from tidystay.functions.expressions_sql import (
    amount,
    clean_text,
    fill_nulls_subquery,
    format_rows_subquery,
    listed,
)
from tidystay.profiles import CALENDAR, LISTINGS

CLEAN_LISTINGS = f"SELECT * FROM {format_rows_subquery(LISTINGS, f'(SELECT DISTINCT * FROM {fill_nulls_subquery(LISTINGS)})')}"

CLEAN_CALENDAR = f"SELECT * EXCLUDE (key) FROM {format_rows_subquery(CALENDAR, f'(SELECT DISTINCT * FROM {fill_nulls_subquery(CALENDAR)})')}"

DROPPED_CALENDAR_ROWS = f"""
    SELECT *,
        if(listing_id = '', 'blank_key', 'repeat') AS reason,
        count(*) - if(listing_id = '', 0, 1) AS dropped_rows
    FROM {fill_nulls_subquery(CALENDAR)}
    GROUP BY {", ".join(CALENDAR.columns)}
    HAVING dropped_rows > 0
"""

_COLUMN_IMPACT = rf"""(
    WITH cells AS (SELECT @ AS raw, {clean_text("@")} AS cleaned FROM {fill_nulls_subquery(LISTINGS)})
    SELECT '@' AS column_name,
        count(*) FILTER (raw <> cleaned) AS changed_rows,
        count(*) FILTER (raw <> '' AND cleaned = '') AS emptied_rows,
        count(*) FILTER (regexp_matches(raw, '[^\x00-\x7F]')) AS non_ascii_rows,
        count(DISTINCT raw) AS raw_values,
        count(DISTINCT cleaned) AS cleaned_values,
        (SELECT count(*) FROM (SELECT 1 FROM cells GROUP BY cleaned HAVING count(DISTINCT raw) > 1))
            AS merged_values
    FROM cells
)"""
CLEANING_IMPACT = listed(_COLUMN_IMPACT, LISTINGS.text_columns, " UNION ALL ")

PRICE_LOSS_AUDIT = f"""
    WITH once AS (SELECT DISTINCT * FROM {fill_nulls_subquery(CALENDAR)} WHERE listing_id <> ''),
    cells AS (
        SELECT listing_id, column_name, {amount("text")} AS amount, contains(text, ',') AS nulled
        FROM once UNPIVOT (text FOR column_name IN (price, adjusted_price))
    )
    SELECT listing_id, column_name,
        count(*) AS amount_rows,
        count(*) FILTER (nulled) AS nulled_rows,
        count(*) FILTER (NOT nulled AND amount <> floor(amount)) AS truncated_rows,
        sum(if(nulled, amount, amount - floor(amount)))::DECIMAL(24,2) AS lost_amount
    FROM cells WHERE amount IS NOT NULL
    GROUP BY ALL HAVING nulled_rows + truncated_rows > 0
"""
