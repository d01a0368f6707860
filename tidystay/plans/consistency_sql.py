"""DuckDB SQL reference queries for the jobs in ``consistency``."""

from tidystay.functions.expressions_sql import (
    amount,
    fill_nulls_subquery,
    parse_natural_number,
    parse_date,
)
from tidystay.profiles import REVIEWS

CALENDAR_CONTRADICTIONS = f"""
    WITH nights AS (
        SELECT listing_id, {parse_date("date")} AS night,
            bool_or(available = 't') AND bool_or(available = 'f') AS torn,
            bool_or({parse_natural_number("minimum_nights")} > {parse_natural_number("maximum_nights")}) AS too_long,
            bool_or({amount("adjusted_price")} > {amount("price")}) AS dearer
        FROM raw_calendar WHERE listing_id <> '' AND night IS NOT NULL GROUP BY ALL
    )
    SELECT listing_id, count(*) AS nights, count(*) FILTER (torn) AS free_and_blocked,
        count(*) FILTER (too_long) AS minimum_above_maximum, count(*) FILTER (dearer) AS adjusted_above_price
    FROM nights GROUP BY listing_id HAVING bool_or(torn OR too_long OR dearer)
"""

_REVIEW_RULES = [
    *(("blank", name, f"count(*) FILTER ({name} = '')") for name in REVIEWS.columns),
    (
        "invalid_date",
        "date",
        f"count(*) FILTER (date <> '' AND {parse_date('date')} IS NULL)",
    ),
    (
        "markup",
        "comments",
        "count(*) FILTER (regexp_matches(comments, '</?[a-zA-Z][^<>]*>|&([a-zA-Z]+|#[0-9]+);'))",
    ),
    ("repeated", "id", "count(nullif(id, '')) - count(DISTINCT nullif(id, ''))"),
]

QUALITY_REPORT_REVIEWS = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, '{column}' AS column_name, {count} AS offending_rows,
        offending_rows / nullif(count(*), 0) AS row_share
    FROM {fill_nulls_subquery(REVIEWS)}
    """ for rule, column, count in _REVIEW_RULES)
