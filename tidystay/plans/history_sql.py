"""DuckDB SQL equivalents of the ``history`` jobs."""

from tidystay.functions.expressions_sql import (
    fill_nulls_subquery,
    format_rows_subquery,
    deduplicate_clause,
    listed,
)
from tidystay.profiles import KEYED_TABLES, LISTINGS, TableProfile

LISTING_HISTORY = f"""
    WITH sightings AS (
        FROM {format_rows_subquery(LISTINGS, fill_nulls_subquery(LISTINGS, "listing_feed"))}
        {deduplicate_clause("id, scraped_at", ["arrival_id"])}
    ),
    changes AS (
        FROM sightings QUALIFY [host_id, room_type, price]
            IS DISTINCT FROM lag([host_id, room_type, price]) OVER (PARTITION BY id ORDER BY scraped_at)
    )
    SELECT id, (row_number() OVER timeline)::INTEGER AS version_no, host_id, room_type, price,
        scraped_at AS valid_from, lead(scraped_at) OVER timeline AS valid_to
    FROM changes WINDOW timeline AS (PARTITION BY id ORDER BY scraped_at)
"""


def _lateness_sql(profile: TableProfile) -> str:
    return f"""(
        WITH feed AS {fill_nulls_subquery(profile, profile.feed)},
        judged AS (
            SELECT batch_no, epoch_us(received_at) - epoch_us(scraped_at) AS delay,
                {profile.id_column} <> '' AND EXISTS (
                    FROM feed o WHERE {listed("o.@ = f.@", profile.identity, " AND ")}
                        AND o.received_at < f.received_at AND o.scraped_at > f.scraped_at
                ) AS outdated
            FROM feed f
        )
        SELECT '{profile.name}' AS table_name, batch_no, count(*) AS row_count,
            count(*) FILTER (delay > 3600e6) AS late_rows,
            floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds,
            count(*) FILTER (outdated) AS outdated_rows
        FROM judged GROUP BY batch_no
    )"""


FEED_LATENESS = " UNION ALL ".join(map(_lateness_sql, KEYED_TABLES))
