"""DuckDB SQL equivalents of the final output of the feed streaming jobs in ``ingest``."""

from tidystay.functions.expressions_sql import (
    fill_nulls_subquery,
    format_rows_subquery,
    deduplicate_clause,
)
from tidystay.profiles import CALENDAR, LISTINGS

STREAM_CALENDAR_UPSERT = f"""
    SELECT {", ".join(CALENDAR.treated_columns)}, scraped_at, arrival_id
    FROM {format_rows_subquery(CALENDAR, fill_nulls_subquery(CALENDAR, "calendar_feed"))}
    {deduplicate_clause("key", ["scraped_at", "arrival_id"])}
"""

STREAM_DEDUPLICATE_LISTINGS = f"""
    SELECT DISTINCT scraped_at, {", ".join(LISTINGS.columns)}
    FROM {fill_nulls_subquery(LISTINGS, "listing_feed")} WHERE id <> ''
"""
