"""DuckDB SQL reference queries for the jobs in ``verification``, assuming a correct load."""

from tidystay.functions.expressions_sql import (
    fill_nulls_subquery,
    format_rows_subquery,
    deduplicate_clause,
    listed,
)
from tidystay.plans.quality_sql import ROW_RULES
from tidystay.profiles import KEYED_TABLES, TableProfile


def _first_load_sql(profile: TableProfile) -> str:
    key_expr = " || ".join(profile.identity)
    sources = ("raw", "treated")
    defect_condition = " OR ".join(
        condition for _, _, condition, _ in ROW_RULES[profile.name]
    )
    duplicate_count_sql = f"(SELECT count(*) FROM (SELECT 1 FROM @ GROUP BY {key_expr} HAVING count(*) > 1))"
    return f"""(
        WITH raw AS {fill_nulls_subquery(profile)},
        loaded AS (FROM {format_rows_subquery(profile, "raw")} {deduplicate_clause(profile.key, profile.columns)}),
        treated AS {fill_nulls_subquery(profile, "loaded")}
        SELECT '{profile.name}' AS table_name,
            {listed("(SELECT count(*) FROM @) AS @_rows", sources)},
            {listed(f"{duplicate_count_sql} AS @_duplicate_keys", sources)},
            {listed(f"(SELECT count(*) FROM @ WHERE {defect_condition}) AS @_defects", sources)},
            {len(profile.price_columns)} AS changed_types, true AS passed
    )"""


def _upsert_sql(profile: TableProfile) -> str:
    return f"""(
        WITH delivered AS (
            SELECT DISTINCT {" || ".join(profile.identity)} FROM {fill_nulls_subquery(profile)} WHERE {profile.id_column} <> ''
        ),
        carried AS (
            SELECT {profile.key} FROM stored_{profile.dataset} WHERE {profile.id_column} <> '' AND {profile.key} <> ''
            EXCEPT FROM delivered
        )
        SELECT '{profile.name}' AS table_name, *, delivered_keys + carried_keys AS written_rows,
            {listed("0::BIGINT AS @_keys", ["lost", "wrong", "repeated", "stray"])}, true AS passed
        FROM (SELECT {listed("(SELECT count(*) FROM @) AS @_keys", ["delivered", "carried"])})
    )"""


LOAD_THEN_VERIFY = " UNION ALL ".join(map(_first_load_sql, KEYED_TABLES))

UPSERT_THEN_VERIFY = " UNION ALL ".join(map(_upsert_sql, KEYED_TABLES))
