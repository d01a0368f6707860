"""DuckDB SQL equivalents of the jobs in ``reconciliation``."""

from tidystay.functions.expressions_sql import (
    clean_text,
    parse_natural_number,
    parse_date,
)

ORPHAN_REFERENCES = """
    WITH mentions AS (
        SELECT 'calendar' AS table_name, listing_id, count(*) AS row_count FROM raw_calendar GROUP BY ALL
        UNION ALL SELECT 'reviews', listing_id, count(*) FROM raw_reviews GROUP BY ALL
    )
    SELECT *, CASE
        WHEN trim(listing_id, ' ') <> '' AND trim(listing_id, ' ') IN (SELECT trim(id, ' ') FROM raw_listings)
            THEN 'padding'
        WHEN listing_id IN (SELECT id FROM stored_listings) THEN 'delisted' ELSE 'unknown' END AS cause
    FROM mentions WHERE listing_id <> '' AND NOT EXISTS (FROM raw_listings WHERE id = listing_id)
"""

AVAILABILITY_RECONCILIATION = f"""
    WITH declared AS (
        SELECT id, max({parse_natural_number("availability_365")}) AS declared_free
        FROM raw_listings WHERE id <> '' GROUP BY id
    ),
    nights AS (SELECT listing_id AS id, {parse_date("date")} AS night, available FROM raw_calendar)
    SELECT id, declared_free, count(DISTINCT night) AS calendar_nights,
        count(DISTINCT night) FILTER (available = 't') AS free_nights,
        CASE WHEN calendar_nights = 0 THEN 'no_calendar' WHEN declared_free IS NULL THEN 'undeclared'
            WHEN declared_free = free_nights THEN 'ok' ELSE 'mismatch' END AS status
    FROM declared LEFT JOIN nights USING (id) GROUP BY id, declared_free
"""

REVIEW_RECONCILIATION = f"""
    WITH declared AS (
        SELECT id, max({parse_natural_number("number_of_reviews")}) AS declared_reviews,
            max({parse_date("last_review")}) AS declared_last
        FROM raw_listings WHERE id <> '' GROUP BY id
    )
    SELECT d.*, count(listing_id) AS counted_reviews, max({parse_date("date")}) AS counted_last,
        declared_reviews IS NOT DISTINCT FROM counted_reviews AS count_matches,
        declared_last IS NOT DISTINCT FROM counted_last AS last_matches
    FROM declared d LEFT JOIN raw_reviews ON listing_id = d.id GROUP BY d.id, declared_reviews, declared_last
"""

HOST_RECONCILIATION = f"""
    WITH hosted AS (
        SELECT host_id, id, nullif({clean_text("host_name")}, '') AS called,
            {parse_natural_number("calculated_host_listings_count")} AS declared
        FROM raw_listings WHERE id <> '' AND host_id <> ''
    ),
    names AS (
        SELECT host_id, first(called ORDER BY uses DESC, called) AS host_name
        FROM (SELECT host_id, called, count(DISTINCT id) AS uses FROM hosted WHERE called <> '' GROUP BY ALL)
        GROUP BY host_id
    )
    SELECT host_id, host_name, count(DISTINCT called) AS name_count, count(DISTINCT id) AS listings,
        min(declared) AS declared_min, max(declared) AS declared_max,
        (name_count <= 1 AND declared_min = listings AND declared_max = listings) IS TRUE AS consistent
    FROM hosted LEFT JOIN names USING (host_id) GROUP BY host_id, host_name
"""
