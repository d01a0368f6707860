"""DuckDB SQL reference queries for the jobs in ``dry_runs``."""

from tidystay.functions.expressions_sql import (
    fill_nulls_subquery,
    format_rows_subquery,
    deduplicate_clause,
    listed,
    parse_date,
)
from tidystay.profiles import CALENDAR, LISTINGS, TableProfile


def _merge_ctes_sql(profile: TableProfile) -> str:
    return f"""
        delivered AS (FROM {format_rows_subquery(profile, fill_nulls_subquery(profile))} {deduplicate_clause(profile.key, profile.columns)}),
        stored AS (
            FROM stored_{profile.dataset} WHERE {profile.id_column} <> '' AND {profile.key} <> ''
            {deduplicate_clause(profile.key, ["_hoodie_commit_time", *profile.columns])}
        )
    """


CALENDAR_MERGE_PLAN = f"""
    WITH {_merge_ctes_sql(CALENDAR)}
    SELECT key,
        CASE WHEN s.listing_id IS NULL THEN 'insert' WHEN d.listing_id IS NULL THEN 'keep'
            WHEN {listed("s.@ IS NOT DISTINCT FROM d.@", CALENDAR.columns, " AND ")} THEN 'unchanged'
            ELSE 'update' END AS action,
        s.price AS old_price, d.price AS new_price
    FROM delivered d FULL JOIN stored s USING (key)
"""

_FIELD_CHANGE = """
    SELECT id, '@' AS column_name, s.@ AS old_value, d.@ AS new_value
    FROM delivered d JOIN stored s USING (id) WHERE s.@ IS DISTINCT FROM d.@
"""
LISTING_FIELD_CHANGES = f"WITH {_merge_ctes_sql(LISTINGS)} {listed(_FIELD_CHANGE, LISTINGS.columns, ' UNION ALL ')}"

INFER_BOOKINGS = f"""
    WITH {_merge_ctes_sql(CALENDAR)},
    changed AS (
        SELECT listing_id, {parse_date("date")} AS night, if(s.available = 't', 'booked', 'released') AS kind,
            if(s.available = 't', s.price, d.price) AS free_price
        FROM delivered d JOIN stored s USING (key, listing_id, date)
        WHERE [s.available, d.available] IN (['t', 'f'], ['f', 't']) AND night IS NOT NULL
    ),
    firsts AS (
        SELECT listing_id, kind, night FROM changed EXCEPT SELECT listing_id, kind, night + 1 FROM changed
    )
    SELECT c.listing_id, f.night AS first_night, max(c.night) AS last_night, c.kind, count(*)::INTEGER AS nights,
        (count(*) FILTER (free_price > 0))::INTEGER AS priced_nights,
        coalesce(sum(free_price) FILTER (free_price > 0), 0)::BIGINT AS amount
    FROM changed c ASOF JOIN firsts f ON c.listing_id = f.listing_id AND c.kind = f.kind AND c.night >= f.night
    GROUP BY c.listing_id, c.kind, f.night
"""
