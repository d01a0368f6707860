"""DuckDB SQL reference query for the job in ``declared_rules``."""

from tidystay.functions.expressions_sql import fill_nulls_subquery
from tidystay.profiles import KEYED_TABLES

_CELLS = " UNION ALL ".join(f"""
    SELECT '{profile.name}' AS table_name, '{side}' AS side, column_name, value
    FROM {fill_nulls_subquery(profile, f"{side}_{profile.dataset}")}
    UNPIVOT (value FOR column_name IN ({", ".join(profile.columns)}))
    """ for profile in KEYED_TABLES for side in ("raw", "stored"))
_KNOWN_COLUMN = " OR ".join(
    f"table_name = '{table.name}' AND column_name IN {table.columns}"
    for table in KEYED_TABLES
)

DECLARED_RULES_REPORT = f"""
    WITH offences AS (
        SELECT rule_id, side FROM quality_rules JOIN ({_CELLS}) USING (table_name, column_name)
        WHERE CASE kind
            WHEN 'blank' THEN value = ''
            WHEN 'special' THEN regexp_matches(value, '[^a-zA-Z0-9 ]')
            WHEN 'upper' THEN regexp_matches(value, '[A-Z]')
            WHEN 'contains' THEN contains(value, argument)
            WHEN 'not_digits' THEN NOT regexp_full_match(value, '[0-9]+')
            WHEN 'not_in' THEN NOT list_contains(string_split(argument, '|'), value) END
    ),
    rules AS (
        SELECT rule_id, gate, (({_KNOWN_COLUMN}) AND (kind IN ('blank', 'special', 'upper', 'not_digits')
            OR kind IN ('contains', 'not_in') AND argument <> '')) IS TRUE AS sound
        FROM quality_rules
    )
    SELECT rule_id,
        if(sound, count(*) FILTER (side = 'raw'), NULL) AS raw_value,
        if(sound, count(*) FILTER (side = 'stored'), NULL) AS treated_value,
        CASE WHEN NOT sound THEN 'invalid' WHEN treated_value > 0 THEN 'alert' ELSE 'ok' END AS status,
        status = 'alert' AND gate IS TRUE AS blocking
    FROM rules LEFT JOIN offences USING (rule_id) GROUP BY rule_id, gate, sound
"""
