"""DuckDB SQL reference queries for the jobs in ``duplicates``."""

from tidystay.functions.expressions_sql import fill_nulls_subquery, listed
from tidystay.profiles import CALENDAR, LISTINGS

DUPLICATE_LISTING_IDS = f"""
    SELECT id, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows,
        concat_ws(',', {listed("if(count(DISTINCT @) > 1, '@', NULL)", LISTINGS.columns)}) AS differing_columns
    FROM {fill_nulls_subquery(LISTINGS)} whole GROUP BY id HAVING row_count > 1
"""

DUPLICATE_CALENDAR_KEYS = f"""
    SELECT listing_id || date AS key, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows,
        count(DISTINCT (listing_id, date)) AS distinct_pairs, count(DISTINCT price) AS distinct_prices,
        CASE WHEN distinct_pairs > 1 THEN 'collision' WHEN distinct_rows > 1 THEN 'conflict'
            ELSE 'repeat' END AS kind
    FROM {fill_nulls_subquery(CALENDAR)} whole WHERE listing_id <> '' GROUP BY key HAVING row_count > 1
"""
