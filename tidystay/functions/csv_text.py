"""Split RFC 4180 CSV text into records and fields.

Spark's ``from_csv`` parses a record into a fixed schema. File validation needs each record's actual field
count, and empty fields must be preserved as empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidystay.functions.text import ColumnOrName, as_column, matches

# A quote is special only at the start of a field. The quantifiers are possessive, so matching takes
# linear time and constant stack space regardless of field length.
_UNCLOSED_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'(?:{_UNCLOSED_QUOTE_PATTERN}")'
_FIELD_PATTERN = rf"{_QUOTED_FIELD_PATTERN}?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def split_records(text: ColumnOrName) -> Column:
    """Split file contents into records, dropping the byte-order mark, record terminators and empty lines."""
    body = F.regexp_replace(text, r"\A\x{FEFF}", "")
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 1), "")


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them."""
    text = as_column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(rf",({_QUOTED_FIELD_PATTERN}?+[^,]*+)"), 1
    )
    return F.when(text.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(text, ",")
    )


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    text = as_column(line)
    return text.contains('"') & matches(
        text,
        rf'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTE_PATTERN}',
    )


def _unquote(field: Column) -> Column:
    content = F.substring(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
