"""DuckDB SQL reference queries for the jobs in ``batches``."""

from tidystay.functions.expressions_sql import (
    amount,
    fill_nulls_subquery,
    format_rows_subquery,
    deduplicate_clause,
    parse_date,
)
from tidystay.profiles import CALENDAR, KEYED_TABLES, LISTINGS, TableProfile

INCREMENTAL_LISTING_LOAD = f"""
    SELECT {", ".join(LISTINGS.columns)}, scraped_at, arrival_id
    FROM {format_rows_subquery(LISTINGS, fill_nulls_subquery(LISTINGS, "listing_feed"))}
    {deduplicate_clause("id", ["scraped_at", "arrival_id"])}
"""

CALENDAR_VERSION_LOG = f"""
    WITH keys AS (
        SELECT batch_no, listing_id || date AS key, max(scraped_at) AS latest
        FROM {fill_nulls_subquery(CALENDAR, "calendar_feed")} WHERE listing_id <> '' GROUP BY ALL
    ),
    compared AS (
        SELECT *, (SELECT max(latest) FROM keys e WHERE e.key = k.key AND e.batch_no < k.batch_no) AS known
        FROM keys k
    ),
    batches AS (SELECT batch_no, count(*) AS rows_read FROM calendar_feed GROUP BY ALL)
    SELECT b.batch_no, rows_read,
        count(key) FILTER (known IS NULL) AS inserted,
        count(key) FILTER (latest > known) AS updated,
        count(key) FILTER (latest <= known) AS stale,
        (SELECT count(DISTINCT key) FROM keys WHERE keys.batch_no <= b.batch_no) AS rows_after
    FROM batches b LEFT JOIN compared c ON b.batch_no = c.batch_no GROUP BY b.batch_no, rows_read
"""

GATED_CALENDAR_BATCHES = f"""
    WITH feed AS {fill_nulls_subquery(CALENDAR, "calendar_feed")},
    batches AS (
        SELECT batch_no, count(*) AS row_count,
            count(*) FILTER (listing_id = '' OR {parse_date("date")} IS NULL OR {amount("price")} IS NULL)
                AS bad_rows,
            if(bad_rows * 50 > row_count, 'held', 'published') AS status
        FROM feed GROUP BY batch_no
    ),
    published AS (FROM feed JOIN batches USING (batch_no) WHERE status = 'published' AND listing_id <> '')
    SELECT *, (SELECT count(DISTINCT listing_id || date) FROM published p WHERE p.batch_no <= b.batch_no)
        AS rows_after
    FROM batches b
"""


def _merge_feed_sql(profile: TableProfile) -> str:
    return f"""(
        WITH updates AS (SELECT {profile.key} FROM {format_rows_subquery(profile, fill_nulls_subquery(profile, profile.feed))}),
        stored AS (
            SELECT {profile.key} FROM stored_{profile.dataset} WHERE {profile.id_column} <> '' AND {profile.key} <> ''
        )
        SELECT '{profile.name}' AS table_name,
            (SELECT count(*) FROM (FROM updates EXCEPT FROM stored)) AS inserted,
            (SELECT count(*) FROM (FROM updates INTERSECT FROM stored)) AS updated,
            (SELECT count(*) FROM (FROM updates UNION FROM stored)) AS rows_after
    )"""


MERGE_FEEDS_INTO_TREATED = " UNION ALL ".join(map(_merge_feed_sql, KEYED_TABLES))
