"""Shared DuckDB SQL fragments that the ``*_sql`` modules use to build their statements."""

from __future__ import annotations

from collections.abc import Iterable

from tidystay.profiles import TableProfile


def listed(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` for each name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def clean_text(text: str) -> str:
    return f"trim(lower(regexp_replace({text}, '[^a-zA-Z0-9 ]', ' ', 'g')), ' ')"


def parse_integer_price(price: str) -> str:
    text = rf"regexp_replace(replace({price}, '$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    integer_part = f"regexp_extract({text}, '^-?') || '0' || regexp_extract({text}, '^[+-]?([0-9]*)', 1)"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+|[0-9]*[.][0-9]*)') "
        f"THEN TRY_CAST({integer_part} AS INTEGER) END"
    )


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {data_type}) END"


def amount(price: str) -> str:
    return cast_if_matches(
        f"regexp_replace({price}, '[$,]', '', 'g')",
        "[0-9]{1,9}([.][0-9]{1,2})?",
        "DECIMAL(11,2)",
    )


def parse_natural_number(text: str) -> str:
    return cast_if_matches(text, "[0-9]{1,9}", "INTEGER")


def parse_date(text: str) -> str:
    return f"CASE WHEN {text} >= '0001' THEN {cast_if_matches(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 'DATE')} END"


def parse_coordinate(text: str, limit: int) -> str:
    value = cast_if_matches(text, "-?[0-9]+([.][0-9]+)?", "DOUBLE")
    return f"CASE WHEN abs({value}) <= {limit} THEN {value} END"


def fill_nulls_subquery(profile: TableProfile, source: str | None = None) -> str:
    """Build a subquery on ``source`` or the raw table, casting profile columns to text and nulls to ``''``."""
    columns = listed("coalesce(CAST(@ AS VARCHAR), '') AS @", profile.columns)
    return f"(SELECT * REPLACE ({columns}) FROM {source or 'raw_' + profile.dataset})"


def format_rows_subquery(profile: TableProfile, source: str) -> str:
    """Build a subquery that formats a null-free ``source``, drops rows with blank IDs and adds any derived key."""
    replacements = [f"{clean_text(name)} AS {name}" for name in profile.text_columns]
    replacements += [
        f"{parse_integer_price(name)} AS {name}" for name in profile.price_columns
    ]
    replacements += [
        f"coalesce(nullif({name}, ''), '{default}') AS {name}"
        for name, default in profile.defaults.items()
    ]
    key_expr = (
        f", {' || '.join(profile.identity)} AS key" if profile.has_derived_key else ""
    )
    return f"(SELECT * REPLACE ({', '.join(replacements)}){key_expr} FROM {source} WHERE {profile.id_column} <> '')"


def deduplicate_clause(keys: str, order: Iterable[str]) -> str:
    """Build a QUALIFY clause that keeps the first row per key, sorted by ``order`` descending with nulls last."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {listed('@ DESC NULLS LAST', order)}) = 1"


def last_written(keys: str) -> str:
    """Build a QUALIFY clause that keeps the latest row per key of a stored table, by Hudi commit metadata."""
    return deduplicate_clause(
        keys, ["_hoodie_commit_time", "_hoodie_file_name", "_hoodie_commit_seqno"]
    )
