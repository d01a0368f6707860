"""DuckDB SQL equivalents of the deterministic jobs in ``sampling``."""

from tidystay.functions.expressions_sql import clean_text, fill_nulls_subquery
from tidystay.profiles import CALENDAR, LISTINGS

PREVIEW_CALENDAR = f"""
    SELECT row_number() OVER (ORDER BY listing_id = '', {", ".join(CALENDAR.columns)})::INTEGER AS row_no, *
    FROM {fill_nulls_subquery(CALENDAR)} QUALIFY row_no <= 20
"""

AUDIT_SAMPLE = f"""
    WITH members AS (
        SELECT {clean_text("neighbourhood_group")} AS area, {clean_text("room_type")} AS kind, id,
            max(name) AS raw_name
        FROM {fill_nulls_subquery(LISTINGS)} WHERE id <> '' GROUP BY ALL
    )
    SELECT area AS neighbourhood_group, kind AS room_type, id,
        row_number() OVER (PARTITION BY area, kind ORDER BY sha256(id))::INTEGER AS draw_no,
        raw_name, {clean_text("raw_name")} AS cleaned_name,
        count(*) OVER (PARTITION BY area, kind) AS stratum_ids
    FROM members QUALIFY draw_no <= 10
"""
