"""Column expressions for cleaning and inspecting text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Character classes that cleaning removes and that the quality checks look for.
SPECIAL_CHARACTER = "[^a-zA-Z0-9 ]"
CAPITAL_LETTER = "[A-Z]"
UNCLEAN_CHARACTER = "[^a-z0-9 ]"
PUNCTUATION = r"[^a-zA-Z0-9\s]"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(value) if isinstance(value, str) else value


def as_text(value: ColumnOrName) -> Column:
    """Cast a value to string, replacing null with the empty string."""
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text fully matches ``pattern``. Anchoring with ``$`` would allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_blank(value: ColumnOrName) -> Column:
    """Check whether a value is null or the empty string. Whitespace does not count as blank."""
    column = as_column(value)
    return column.isNull() | (column.cast("string") == "")


def has_special(value: ColumnOrName) -> Column:
    """Check whether a value contains characters other than ASCII letters, digits and spaces."""
    return as_text(value).rlike(SPECIAL_CHARACTER)


def has_capital(value: ColumnOrName) -> Column:
    """Check whether a value contains an uppercase ASCII letter."""
    return as_text(value).rlike(CAPITAL_LETTER)


def has_currency_sign(value: ColumnOrName) -> Column:
    """Check whether a value contains a dollar sign."""
    return as_text(value).contains("$")


def has_unclean_text(columns: Iterable[ColumnOrName]) -> Column:
    """Check whether any of the columns contains an uppercase letter or a special character."""
    return F.concat_ws("", *columns).rlike(UNCLEAN_CHARACTER)


def replace_special_with_spaces(text: ColumnOrName) -> Column:
    """Replace each code point other than an ASCII letter, digit or space with one space."""
    return F.regexp_replace(text, SPECIAL_CHARACTER, " ")


def clean_text(text: ColumnOrName) -> Column:
    """Replace special characters with spaces, lowercase and trim. Preserves nulls and repeated inner spaces."""
    return F.trim(F.lower(replace_special_with_spaces(text)))


def remove_punctuation(text: ColumnOrName) -> Column:
    """Remove everything except ASCII letters, digits and whitespace."""
    return F.regexp_replace(text, PUNCTUATION, "")


def default_if_blank(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty text with ``default``."""
    return F.when(is_blank(text), default).otherwise(as_column(text))


def record_key(key_columns: Iterable[ColumnOrName]) -> Column:
    """Build the stored tables' record key by concatenating the columns without a separator."""
    return F.concat_ws("", *key_columns)


def within_key_comparison_columns(
    columns: Sequence[str], key: ColumnOrName, key_columns: Sequence[str]
) -> list[Column]:
    """Return expressions that distinguish rows sharing a key exactly as ``columns`` do, without repeating the key.

    When the key is the concatenation of ``key_columns``, their lengths are enough to determine their values. Rows
    that differ only in their key then have the same hash, which compresses well in a shuffle.
    """
    matches_key = F.coalesce(as_column(key) == F.concat(*key_columns), F.lit(False))
    key_parts = (
        F.when(matches_key, F.length(name).cast("string")).otherwise(F.col(name))
        for name in key_columns
    )
    return [
        matches_key,
        *key_parts,
        *(F.col(name) for name in columns if name not in key_columns),
    ]


def shape(text: ColumnOrName) -> Column:
    """Return a format mask, with digit runs as ``9`` and letter runs as ``a``: ``$1,250.00`` becomes ``$9,9.9``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), "[a-zA-Z]+", "a")


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, a fixed-size substitute for the text in equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def row_hash(columns: Sequence[ColumnOrName]) -> Column:
    """Compute a null-aware 64-bit row hash. Spark's ``xxhash64`` alone skips nulls, losing their position."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
