"""DuckDB SQL reference queries for the jobs in ``typed``."""

from tidystay.functions import expressions_sql as sql
from tidystay.profiles import CALENDAR, LISTINGS

_LISTING_VALUES = {
    "host_id": sql.cast_if_matches("r.host_id", "[0-9]{1,18}", "BIGINT"),
    "latitude": sql.parse_coordinate("r.latitude", 90),
    "longitude": sql.parse_coordinate("r.longitude", 180),
    "price": sql.amount("r.price"),
    "minimum_nights": sql.parse_natural_number("r.minimum_nights"),
    "number_of_reviews": sql.parse_natural_number("r.number_of_reviews"),
    "last_review": sql.parse_date("r.last_review"),
    "availability_365": f"nullif(least({sql.parse_natural_number('r.availability_365')}, 366), 366)",
}
_FAULTS = [
    f"if(r.{name} <> '' AND {expr} IS NULL, '{name}', NULL)"
    for name, expr in _LISTING_VALUES.items()
]

TYPED_LISTINGS = f"""
    SELECT id, {", ".join(f"{expr} AS {name}" for name, expr in _LISTING_VALUES.items())},
        concat_ws(',', {", ".join(_FAULTS)}) AS bad_columns
    FROM (SELECT DISTINCT * FROM {sql.fill_nulls_subquery(LISTINGS)}) r WHERE id <> ''
"""

TYPED_CALENDAR = f"""
    FROM (
        SELECT listing_id, {sql.parse_date("r.date")} AS date, r.available = 't' AS available,
            {sql.amount("r.price")} AS price, {sql.amount("r.adjusted_price")} AS adjusted_price,
            coalesce({sql.parse_natural_number("r.minimum_nights")}, 1) AS minimum_nights,
            {sql.parse_natural_number("r.maximum_nights")} AS maximum_nights
        FROM {sql.fill_nulls_subquery(CALENDAR)} r
        WHERE listing_id <> '' AND {sql.parse_date("r.date")} IS NOT NULL AND r.available IN ('t', 'f')
            AND (r.price = '' OR {sql.amount("r.price")} IS NOT NULL)
            AND (r.adjusted_price = '' OR {sql.amount("r.adjusted_price")} IS NOT NULL)
            AND regexp_full_match(r.minimum_nights, '[0-9]{{0,9}}')
            AND regexp_full_match(r.maximum_nights, '[0-9]{{0,9}}')
    )
    {sql.deduplicate_clause("listing_id, date", CALENDAR.columns)}
"""
