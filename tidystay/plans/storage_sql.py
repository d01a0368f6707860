"""DuckDB SQL reference queries for the jobs in ``storage``."""

from tidystay.functions.expressions_sql import (
    clean_text,
    fill_nulls_subquery,
    last_written,
    listed,
    parse_date,
)
from tidystay.profiles import CALENDAR, KEYED_TABLES, LISTINGS, TableProfile


def _inventory_sql(profile: TableProfile) -> str:
    folder = profile.treated_name
    return f"""(
        WITH files AS (
            SELECT object_key, size_bytes, split_part(object_key, '/', 2) AS name,
                size_bytes > 0 AND regexp_full_match(
                    object_key, '{folder}/[A-Za-z0-9-]+_[A-Za-z0-9-]+_[0-9]{{17}}[.]parquet') AS is_data
            FROM bucket_objects WHERE starts_with(object_key, '{folder}') AND contains(object_key, '.parquet')
        )
        SELECT '{profile.name}' AS table_name, object_key, size_bytes,
            CASE WHEN NOT is_data THEN 'other'
                WHEN rank() OVER newest_first = 1 THEN 'current' ELSE 'superseded' END AS kind,
            CASE WHEN is_data THEN
                (SELECT count(*) FROM stored_{profile.dataset} WHERE _hoodie_file_name = files.name)
            END AS row_count
        FROM files
        WINDOW newest_first AS (
            PARTITION BY is_data, split_part(name, '_', 1) ORDER BY split_part(name, '_', 3) DESC)
    )"""


def _missing_files_sql(profile: TableProfile) -> str:
    return f"""(
        SELECT '{profile.name}' AS table_name, '{profile.treated_name}/' || name AS object_key, count(*) AS row_count,
            split_part(name, '_', -1) = max(split_part(name, '_', -1)) OVER (PARTITION BY split_part(name, '_', 1))
                AS is_current
        FROM (SELECT _hoodie_file_name AS name FROM stored_{profile.dataset}) GROUP BY name
        QUALIFY object_key NOT IN (SELECT o.object_key FROM bucket_objects o WHERE size_bytes > 0)
    )"""


def _defects(profile: TableProfile, dirty_condition: str) -> str:
    return f"""(
        SELECT '{profile.name}' AS table_name, _hoodie_commit_time AS commit_time, count(*) AS row_count,
            count(DISTINCT _hoodie_file_name) AS file_count,
            count(*) FILTER ({profile.id_column} = '') AS blank_key_rows,
            count(*) FILTER ({dirty_condition}) AS dirty_rows,
            count(*) FILTER (copies > 1) AS repeated_key_rows
        FROM (
            SELECT *, count(*) OVER (PARTITION BY {", ".join(profile.identity)}) AS copies
            FROM {fill_nulls_subquery(profile, f"stored_{profile.dataset}")}
        )
        GROUP BY commit_time
    )"""


FILE_INVENTORY = " UNION ALL ".join(map(_inventory_sql, KEYED_TABLES))

MISSING_DATA_FILES = " UNION ALL ".join(map(_missing_files_sql, KEYED_TABLES))

CURRENT_CALENDAR_SNAPSHOT = f"""
    SELECT {", ".join(CALENDAR.treated_columns)}, _hoodie_file_name AS file_name FROM stored_calendar
    QUALIFY rank() OVER (
        PARTITION BY split_part(file_name, '_', 1) ORDER BY split_part(file_name, '_', -1) DESC) = 1
"""

PARTITION_CALENDAR_BY_MONTH = f"""
    SELECT coalesce(strftime({parse_date("date")}, '%Y-%m'), 'unknown') AS night_month,
        count(*) AS row_count, count(DISTINCT listing_id) AS listings,
        count(price) AS priced_rows, coalesce(sum(price), 0)::BIGINT AS price_sum
    FROM (FROM stored_calendar WHERE key <> '' {last_written("key")})
    GROUP BY night_month
"""

RECLEAN_STORED_LISTINGS = f"""
    SELECT _hoodie_file_name AS file_name, _hoodie_commit_seqno AS commit_seqno, id,
        {listed(f"{clean_text('s.@')} AS @", LISTINGS.text_columns)},
        {listed(f"(s.@ IS DISTINCT FROM {clean_text('s.@')})::INTEGER", LISTINGS.text_columns, " + ")}
            AS changed_cells
    FROM stored_listings s WHERE changed_cells > 0
"""

PURGE_DELISTED = """
    SELECT id, count(*) AS listing_rows,
        (SELECT count(*) FROM stored_calendar WHERE listing_id = id) AS calendar_rows,
        max(_hoodie_commit_time) AS last_commit_time
    FROM stored_listings ANTI JOIN raw_listings USING (id)
    WHERE id <> '' GROUP BY id
"""

DEFECTS_BY_COMMIT = f"""
    {_defects(LISTINGS, listed("regexp_matches(@, '[^a-z0-9 ]')", LISTINGS.text_columns, " OR "))}
    UNION ALL {_defects(CALENDAR, "minimum_nights = '' OR price = ''")}
"""
