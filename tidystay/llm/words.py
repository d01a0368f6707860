"""Column expressions that split text into words or cast it to bytes. Null is treated as an empty string."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidystay.functions.text import ColumnOrName, as_text

# Every ASCII character except 0-9 and a-z. They are listed individually because Java's regex engine matches listed
# characters with a single table lookup, but tests ranges one by one.
_WORD_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if chr(code) not in string.digits + string.ascii_lowercase
)

# The first pattern matches a run of anything but ASCII whitespace; the second, a run of 0-9, a-z and non-ASCII.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
NORMALISED_WORD = f"[^{_WORD_SEPARATORS}]+"


def as_bytes(text: ColumnOrName) -> Column:
    """Return the text as UTF-8 bytes."""
    return as_text(text).cast("binary")


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is correct only for pure ASCII text."""
    text_col = as_text(text)
    translated = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(
        F.octet_length(text_col) == F.length(text_col), F.lower(text_col)
    ).otherwise(translated)


def extract_normalised_words(text: ColumnOrName) -> Column:
    """Extract the words in order, with ASCII letters lowercased and ASCII punctuation treated as separators."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(NORMALISED_WORD), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the whitespace-delimited words."""
    return F.regexp_count(as_text(text), F.lit(WHITESPACE_DELIMITED_WORD)).cast("long")
