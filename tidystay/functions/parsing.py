"""Parse raw strings into numbers and dates.

Unparseable input returns null, whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidystay.functions.text import (
    ColumnOrName,
    as_column,
    as_text,
    remove_punctuation,
    matches,
)

AMOUNT_TYPE = "decimal(11,2)"

_AMOUNT_PATTERN = r"[0-9]{1,9}(?:\.[0-9]{1,2})?"
_PADDING_PATTERN = r"[\x00-\x20]*"


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast the text to ``data_type`` if it fully matches ``pattern``, otherwise return null."""
    return F.when(matches(text, pattern), as_column(text).try_cast(data_type))


def strip_currency(price: ColumnOrName) -> Column:
    """Remove dollar signs from a price."""
    return F.replace(price, F.lit("$"))


def strip_separators(price: ColumnOrName) -> Column:
    """Remove dollar signs and thousands separators from a price."""
    return F.replace(strip_currency(price), F.lit(","))


def whole_price(price: ColumnOrName, keep_thousands: bool = False) -> Column:
    """Parse a price as an int with cents truncated, as stored in the cleaned tables.

    Unless ``keep_thousands`` is set, a thousands separator yields null, matching these tables' legacy behaviour.
    """
    text = strip_separators(price) if keep_thousands else strip_currency(price)
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    has_integer_part = matches(
        text, rf"{_PADDING_PATTERN}[+-]?[0-9]+(?:\.[0-9]*)?{_PADDING_PATTERN}"
    )
    is_fraction = matches(text, rf"{_PADDING_PATTERN}[+-]?\.[0-9]*{_PADDING_PATTERN}")
    return F.when(has_integer_part, integer_part).when(is_fraction, 0)


def amount(price: ColumnOrName) -> Column:
    """Parse a price such as ``$1,250.50`` as an exact, non-negative decimal."""
    return cast_if_matches(strip_separators(price), _AMOUNT_PATTERN, AMOUNT_TYPE)


def is_valid_amount(price: ColumnOrName) -> Column:
    """Check whether ``amount`` can parse a price, without the cost of the cast. Never returns null."""
    return matches(strip_separators(as_text(price)), _AMOUNT_PATTERN)


def cents(price: ColumnOrName) -> Column:
    """Return the ``amount`` in cents. Integer arithmetic is much faster than decimal arithmetic."""
    return (amount(price) * 100).cast("bigint")


def price_from_digits(price: ColumnOrName) -> Column:
    """Parse all digits as cents and truncate to whole dollars, as a cross-check for ``whole_price``."""
    digits = F.regexp_extract(remove_punctuation(price), r"\A\s*([0-9]{1,18})\s*\z", 1)
    return integer_divide(F.nullif(digits, F.lit("")).cast("bigint"), F.lit(100))


def natural_number(text: ColumnOrName) -> Column:
    """Parse one to nine ASCII digits as an int."""
    return cast_if_matches(text, "[0-9]{1,9}", "int")


def positive_or_null(number: Column) -> Column:
    """Return the number if it is positive, otherwise null."""
    return F.nullif(F.greatest(number, F.lit(0)), F.lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division of numbers or intervals, truncating towards zero."""
    return F.call_function("div", dividend, divisor)


def valid_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return cast_if_matches(text, "(?!0000)[0-9]{4}-[01][0-9]-[0-3][0-9]", "date")


def parse_year_month(text: ColumnOrName) -> Column:
    """Extract ``yyyy-MM`` from a valid date string."""
    return F.when(valid_date(text).isNotNull(), F.substring(text, 1, 7))


def flag(text: ColumnOrName) -> Column:
    """Parse ``t`` as true and ``f`` as false."""
    value = as_column(text)
    return F.when(value == "t", True).when(value == "f", False)


def parse_coordinate(text: ColumnOrName, limit: int) -> Column:
    """Parse a plain decimal coordinate, returning null if its absolute value exceeds ``limit``."""
    value = cast_if_matches(text, r"-?[0-9]+(?:\.[0-9]+)?", "double")
    return F.when(F.abs(value) <= limit, value)
