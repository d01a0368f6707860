"""DuckDB SQL equivalents of the jobs in ``quality``. Each metric is computed by a separate subquery."""

from tidystay.functions.expressions_sql import clean_text, fill_nulls_subquery, listed
from tidystay.profiles import CALENDAR, KEYED_TABLES, LISTINGS, TableProfile

# Row-level rules per table: (rule, column, violation predicate, affected verdict).
ROW_RULES = {
    LISTINGS.name: [
        ("blank_key", "id", "id = ''", "'cleaning'"),
        *(
            ("special", c, f"regexp_matches({c}, '[^a-zA-Z0-9 ]')", "'cleaning'")
            for c in LISTINGS.text_columns
        ),
        *(
            ("upper", c, f"regexp_matches({c}, '[A-Z]')", "NULL")
            for c in LISTINGS.text_columns
        ),
    ],
    CALENDAR.name: [
        ("blank_key", "listing_id", "listing_id = ''", "'cleaning'"),
        ("currency", "price", "contains(price, '$')", "'cleaning'"),
        ("currency", "adjusted_price", "contains(adjusted_price, '$')", "'cleaning'"),
        ("blank_value", "minimum_nights", "minimum_nights = ''", "NULL"),
    ],
}

# Per-table queries that check whether each distinct raw value, once cleaned, exists in the treated table.
_LOOKUPS = {
    LISTINGS.name: f"""
        SELECT {clean_text("name")} IN (SELECT name FROM treated) AS found
        FROM (SELECT DISTINCT name FROM raw WHERE id <> '')
    """,
    CALENDAR.name: """
        SELECT TRY_CAST(regexp_replace(price[:-4], '[$,]', '', 'g') AS BIGINT)
            IN (SELECT price FROM stored_calendar) AS found
        FROM (SELECT DISTINCT price FROM raw WHERE listing_id <> '')
        WHERE regexp_full_match(price, '[$][0-9][0-9,]*[.][0-9]{2}')
    """,
}


def _columns_sql(table: str) -> str:
    return f"""(
        SELECT row_number() OVER ()::INTEGER AS ordinal, column_name AS name,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS type
        FROM (DESCRIBE {table}) WHERE NOT starts_with(column_name, '_hoodie_')
    )"""


def _schema_comparison_sql(profile: TableProfile) -> str:
    return f"""(
        SELECT '{profile.name}' AS table_name, ordinal, r.name AS raw_name, r.type AS raw_type,
            t.name AS treated_name, t.type AS treated_type,
            CASE WHEN r.name IS NULL THEN 'extra'
                WHEN r.name = t.name AND t.type = if(r.name IN {list(profile.price_columns)}, 'int', r.type)
                THEN 'ok' ELSE 'alert' END AS status
        FROM {_columns_sql(f"raw_{profile.dataset}")} r
        FULL JOIN {_columns_sql(f"stored_{profile.dataset}")} t USING (ordinal)
    )"""


def _checks_sql(profile: TableProfile) -> str:
    key_columns = ",".join(profile.identity)
    duplicate_count_sql = f"(SELECT count(*) FROM (SELECT 1 FROM @ GROUP BY {key_columns} HAVING count(*) > 1))"
    tables = ("raw", "treated")
    rules_sql = "".join(
        f"('{rule}', '{column}', {listed(f'(SELECT count(*) FROM @ WHERE {predicate})', tables)}, 0, {verdict}),"
        for rule, column, predicate, verdict in ROW_RULES[profile.name]
    )
    return f"""(
        WITH raw AS {fill_nulls_subquery(profile)}, treated AS {fill_nulls_subquery(profile, f"stored_{profile.dataset}")},
        lookups AS ({_LOOKUPS[profile.name]}),
        figures(rule, column_name, raw_value, treated_value, expected, verdict) AS (VALUES
            {rules_sql}
            ('duplicate_keys', '{key_columns}', {listed(duplicate_count_sql, tables)}, 0, 'quality'),
            ('row_count', '*', {listed("(SELECT count(*) FROM @)", tables)},
                (SELECT count(DISTINCT ({key_columns})) FROM raw WHERE {profile.id_column} <> ''), 'quality'),
            ('schema', '*', {len(profile.price_columns)},
                (SELECT count(raw_name) FROM {_schema_comparison_sql(profile)}
                    WHERE (raw_name, raw_type) IS DISTINCT FROM (treated_name, treated_type)),
                {len(profile.price_columns)}, 'quality'),
            ('missing_values', '{profile.spot_column}', (SELECT count(*) FROM lookups),
                (SELECT count(*) FROM lookups WHERE found IS NOT TRUE), 0, 'spot')
        )
        SELECT '{profile.name}' AS table_name, rule, column_name, raw_value, treated_value,
            if(treated_value = expected, 'ok', 'alert') AS status, verdict
        FROM figures
    )"""


def _report_sql(profile: TableProfile) -> str:
    return f"""
        SELECT rule, column_name, raw_value, treated_value, status, verdict IS NOT NULL AS gate
        FROM {_checks_sql(profile)} WHERE rule NOT IN ('schema', 'missing_values')
    """


QUALITY_REPORT_LISTINGS = _report_sql(LISTINGS)

QUALITY_REPORT_CALENDAR = _report_sql(CALENDAR)

QUALITY_CHECKS = " UNION ALL ".join(map(_checks_sql, KEYED_TABLES))

QUALITY_VERDICTS = f"""
    SELECT table_name, verdict, count(DISTINCT rule) FILTER (status = 'alert') AS alerts, alerts = 0 AS passed
    FROM ({QUALITY_CHECKS}) WHERE verdict IS NOT NULL GROUP BY table_name, verdict
"""

SCHEMA_RECONCILIATION = " UNION ALL ".join(map(_schema_comparison_sql, KEYED_TABLES))
