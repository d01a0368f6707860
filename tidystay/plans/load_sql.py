"""DuckDB SQL equivalents of the ``load`` jobs."""

from tidystay.functions.expressions_sql import (
    fill_nulls_subquery,
    format_rows_subquery,
    deduplicate_clause,
)
from tidystay.profiles import CALENDAR, KEYED_TABLES, LISTINGS, REVIEWS, TableProfile


def _merge_sql(profile: TableProfile) -> str:
    columns = ", ".join(profile.treated_columns)
    return f"""
        WITH delivered AS (
            SELECT {columns} FROM {format_rows_subquery(profile, fill_nulls_subquery(profile))}
            {deduplicate_clause(profile.key, profile.columns)}
        )
        SELECT * FROM delivered
        UNION ALL
        SELECT {columns} FROM stored_{profile.dataset}
        WHERE {profile.id_column} <> '' AND {profile.key} <> ''
            AND {profile.key} NOT IN (SELECT {profile.key} FROM delivered)
        {deduplicate_clause(profile.key, ["_hoodie_commit_time", *profile.columns])}
    """


def _load_metrics_sql(profile: TableProfile) -> str:
    return f"""(
        WITH once AS (SELECT DISTINCT * FROM {fill_nulls_subquery(profile)}),
        delivered AS (SELECT {" || ".join(profile.identity)} AS key FROM once WHERE {profile.id_column} <> ''),
        stored AS (
            SELECT {profile.key} AS key FROM stored_{profile.dataset}
            WHERE {profile.id_column} <> '' AND {profile.key} <> ''
        )
        SELECT '{profile.name}' AS table_name,
            (SELECT count(*) FROM raw_{profile.dataset}) AS rows_read,
            (SELECT count(*) FROM raw_{profile.dataset}) - (SELECT count(*) FROM once) AS repeated_rows,
            (SELECT count(*) FROM once WHERE {profile.id_column} = '') AS blank_rows,
            (SELECT count(*) - count(DISTINCT key) FROM delivered) AS collapsed_rows,
            (SELECT count(*) FROM (FROM delivered EXCEPT FROM stored)) AS inserted,
            (SELECT count(*) FROM (FROM delivered INTERSECT FROM stored)) AS updated,
            (SELECT count(*) FROM (FROM delivered UNION FROM stored)) AS rows_after
    )"""


LOAD_LISTINGS = _merge_sql(LISTINGS)

LOAD_CALENDAR = _merge_sql(CALENDAR)

LOAD_REVIEWS = f"SELECT * FROM {fill_nulls_subquery(REVIEWS)} WHERE listing_id <> ''"

LOAD_ALL_TABLES = " UNION ALL ".join(map(_load_metrics_sql, KEYED_TABLES))
