"""DuckDB SQL equivalent of the job in ``minimum_nights``."""

from tidystay.functions.expressions_sql import fill_nulls_subquery, parse_natural_number
from tidystay.profiles import CALENDAR

FITTED_MINIMUM_NIGHTS = f"""
    WITH stays AS (
        SELECT listing_id, {parse_natural_number("minimum_nights")} AS stay, count(*) AS uses
        FROM stored_calendar WHERE stay > 0 GROUP BY ALL
    ),
    learned AS (SELECT listing_id, first(stay ORDER BY uses DESC, stay) AS usual FROM stays GROUP BY listing_id),
    blanks AS (SELECT DISTINCT listing_id, date FROM {fill_nulls_subquery(CALENDAR)} WHERE minimum_nights = '')
    SELECT listing_id, date, coalesce(usual, 1) AS minimum_nights, if(usual IS NULL, 'default', 'listing') AS basis
    FROM blanks LEFT JOIN learned USING (listing_id) WHERE listing_id <> ''
"""
