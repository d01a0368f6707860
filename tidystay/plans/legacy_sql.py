"""DuckDB SQL equivalents of the ``legacy`` jobs."""

from tidystay.functions.expressions_sql import fill_nulls_subquery
from tidystay.plans.spot_checks_sql import SPOT_CHECK_NAMES, SPOT_CHECK_PRICES
from tidystay.profiles import CALENDAR, LISTINGS, TableProfile


def _report_sql(
    profile: TableProfile, expected_dropped_rows: int, rules: list[tuple[str, str, str]]
) -> str:
    stored_table = f"stored_{profile.dataset}"
    counts_sql = ", ".join(
        f"({position}, '{rule}', '{column}', (SELECT count(*) FROM raw WHERE {predicate}), "
        f"(SELECT count(*) FROM {stored_table} WHERE {predicate}))"
        for position, (rule, column, predicate) in enumerate(rules)
    )
    return f"""(
        WITH raw AS {fill_nulls_subquery(profile)},
        counts(place, rule, column_name, raw_value, own) AS (VALUES {counts_sql}),
        repeated AS (SELECT 1 FROM raw GROUP BY {", ".join(profile.identity)} HAVING count(*) > 1),
        sizes AS (SELECT count(*) AS delivered, (SELECT count(*) FROM {stored_table}) AS kept FROM raw)
        SELECT '{profile.name}' AS table_name, * FROM (
            SELECT rule, column_name, raw_value,
                sum(own) OVER (PARTITION BY rule ORDER BY place)::BIGINT AS treated_value,
                (sum(own) OVER (PARTITION BY rule) > 0)::INTEGER AS flag
            FROM counts
            UNION ALL SELECT 'duplicate_keys', '*', count(*), count(*), (count(*) > 0)::INTEGER FROM repeated
            UNION ALL
            SELECT 'row_count', '*', delivered, kept, (delivered - {expected_dropped_rows} <> kept)::INTEGER FROM sizes
        )
    )"""


def _extra_flags_sql(
    profile: TableProfile, spot_check_sql: str, found_column: str
) -> str:
    schema_template = "(SELECT row_number() OVER () AS place, column_name || ' ' || column_type AS field FROM (DESCRIBE {}))"
    return f"""
        SELECT '{profile.name}', 'schema', count(*) FILTER (r.field <> s.field) <> {len(profile.price_columns)}
            OR count(s.field) < count(*)
        FROM {schema_template.format(f"raw_{profile.dataset}")} r
        LEFT JOIN {schema_template.format(f"stored_{profile.dataset}")} s ON s.place = r.place + 5
        UNION ALL
        SELECT '{profile.name}', 'missing_values', count(*) = 0 FROM ({spot_check_sql})
        WHERE {found_column} AND raw_{profile.spot_column} = (
            SELECT {profile.spot_column} FROM {fill_nulls_subquery(profile)}
            ORDER BY {profile.id_column} = '', {", ".join(profile.columns)} LIMIT 1 OFFSET 1
        )
    """


_LISTING_RULES = [
    ("blank_key", "id", "id = ''"),
    *(
        ("special", name, f"regexp_matches({name}, '[^a-zA-Z0-9 ]')")
        for name in LISTINGS.text_columns
    ),
    *(
        ("upper", name, f"regexp_matches({name}, '[A-Z|]')")
        for name in LISTINGS.text_columns
    ),
]
_CALENDAR_RULES = [
    ("blank_key", "listing_id", "listing_id = ''"),
    ("currency", "adjusted_price", "contains(adjusted_price::VARCHAR, '$')"),
    ("currency", "price", "contains(price::VARCHAR, '$')"),
    ("blank_value", "minimum_nights", "minimum_nights = ''"),
]

QUALITY_REPORT_LEGACY = f"{_report_sql(LISTINGS, 1, _LISTING_RULES)} UNION ALL {_report_sql(CALENDAR, 0, _CALENDAR_RULES)}"

QUALITY_VERDICTS_LEGACY = f"""
    WITH flags(table_name, rule, raised) AS (
        SELECT DISTINCT table_name, rule, flag = 1 FROM ({QUALITY_REPORT_LEGACY})
        UNION ALL {_extra_flags_sql(LISTINGS, SPOT_CHECK_NAMES, "expected_found")}
        UNION ALL {_extra_flags_sql(CALENDAR, SPOT_CHECK_PRICES, "found")}
    )
    SELECT table_name,
        CASE WHEN rule IN ('blank_key', 'special', 'currency') THEN 'cleaning'
            WHEN rule = 'missing_values' THEN 'spot' ELSE 'quality' END AS verdict,
        count(*) FILTER (raised) AS alerts, alerts = 0 AS passed
    FROM flags WHERE rule NOT IN ('upper', 'blank_value') GROUP BY table_name, verdict
"""
