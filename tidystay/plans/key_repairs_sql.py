"""DuckDB SQL equivalent of the ``repair_calendar_keys`` job."""

from tidystay.functions.expressions_sql import fill_nulls_subquery, parse_date
from tidystay.profiles import CALENDAR

REPAIR_CALENDAR_KEYS = f"""
    WITH broken AS (
        SELECT listing_id, date, count(*) AS row_count, regexp_matches(date, '^[0-9]{{5}}-') AS slipped,
            if(slipped, date[2:], date) AS day
        FROM {fill_nulls_subquery(CALENDAR)}
        WHERE listing_id <> '' AND (NOT regexp_full_match(listing_id, '[0-9]+') OR {parse_date("date")} IS NULL)
        GROUP BY listing_id, date
    ),
    mended AS (
        SELECT listing_id, date, row_count,
            CASE WHEN regexp_full_match(trim(listing_id, ' '), '[0-9]+([.]0)?')
                THEN split_part(trim(listing_id, ' '), '.', 1) || if(slipped, date[1], '') END AS repaired_id,
            CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T]00:00:00)?')
                    THEN TRY_CAST(day AS DATE)
                WHEN regexp_full_match(day, '[0-9]{{8}}|[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                    THEN try_strptime(day, ['%Y%m%d', '%d/%m/%Y'])::DATE END AS repaired_date
        FROM broken
    )
    SELECT *,
        CASE WHEN repaired_id IS NULL OR repaired_date IS NULL THEN 'unreadable'
            WHEN NOT EXISTS (FROM raw_listings WHERE id = repaired_id) THEN 'unknown_listing'
            WHEN EXISTS (FROM raw_calendar r WHERE r.listing_id = repaired_id AND r.date = repaired_date::VARCHAR)
                THEN 'already_delivered'
            ELSE 'fills_gap' END AS status
    FROM mended
"""
