"""DuckDB SQL equivalents of the jobs in ``profiling``."""

from itertools import permutations

from tidystay.functions.expressions_sql import fill_nulls_subquery
from tidystay.plans.profiling import DESCRIPTIVE_COLUMNS
from tidystay.profiles import ALL_TABLES, CALENDAR, LISTINGS, TableProfile


def _column_profile_sql(profile: TableProfile, column: str) -> str:
    return f"""(
        WITH top AS (
            SELECT {column} AS value, count(*) AS n FROM raw_{profile.dataset} WHERE {column} <> ''
            GROUP BY ALL ORDER BY n DESC, value LIMIT 1
        )
        SELECT '{profile.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) FILTER ({column} IS NULL) AS null_rows, count(*) FILTER ({column} = '') AS empty_rows,
            count(DISTINCT nullif({column}, '')) AS distinct_values,
            min(length(nullif({column}, '')))::INTEGER AS min_length,
            max(length(nullif({column}, '')))::INTEGER AS max_length,
            (SELECT value FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_rows
        FROM raw_{profile.dataset}
    )"""


def _dependency_sql(determinant: str, dependent: str) -> str:
    return f"""
        SELECT '{determinant}' AS determinant, '{dependent}' AS dependent, count(*) AS determinant_values,
            count(*) FILTER (kinds > 1) AS violating_values,
            coalesce(sum(size - commonest), 0)::BIGINT AS violating_rows,
            1 - violating_rows / sum(size) AS strength
        FROM (
            SELECT count(*) AS kinds, sum(n) AS size, max(n) AS commonest
            FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM once GROUP BY ALL)
            GROUP BY {determinant}
        )
    """


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(profile, column)
    for profile in ALL_TABLES
    for column in profile.columns
)

VALUE_SHAPES = f"""
    SELECT column_name, regexp_replace(regexp_replace(value, '[a-zA-Z]+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
        count(*) AS row_count, count(*) / (SELECT count(*) FROM raw_calendar) AS row_share, min(value) AS example
    FROM {fill_nulls_subquery(CALENDAR)} UNPIVOT (value FOR column_name IN ({", ".join(CALENDAR.columns)}))
    GROUP BY column_name, shape
"""

COLUMN_DEPENDENCIES = f"""
    WITH once AS (SELECT DISTINCT * FROM {fill_nulls_subquery(LISTINGS)} WHERE id <> '')
    {" UNION ALL ".join(_dependency_sql(*pair) for pair in permutations(DESCRIPTIVE_COLUMNS, 2))}
"""
