"""Rules for raw delimited text, as Spark expressions (no Python in the row path).

A raw CSV line is read like this:

* a trailing carriage return is removed;
* fields are separated by commas outside double quotes, so a quoted comma stays
  inside its field; empty fields are kept, also trailing ones;
* each field is trimmed of spaces and of one enclosing pair of double quotes;
* an empty field or the text ``null`` in any case is missing;
* any other field must be a decimal number (optional sign, digits, optional
  fraction) to convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after each comma: runs of characters that are neither comma nor
# quote, or quoted sections (an unclosed quote runs to the end of the line).
# Possessive quantifiers keep the scan linear even on very long junk lines.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for empty or whitespace-only lines (after the carriage return is removed)."""
    return F.trim(strip_cr(line), F.lit(" \t")) == ""


def csv_fields(line: Column) -> Column:
    """Raw fields of one CSV line, quotes still in place, as ``array<string>``."""
    return F.regexp_extract_all(F.concat(F.lit(","), strip_cr(line)), F.lit(_FIELD_PATTERN), 1)


def split_literal(line: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields, also trailing ones."""
    import re

    return F.split(line, re.escape(sep), -1)


def clean_field(field: Column) -> Column:
    """Trim spaces, then remove one enclosing pair of double quotes."""
    trimmed = F.trim(field)
    quoted = (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    return F.when(quoted, trimmed.substr(F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)


def is_missing(value: Column) -> Column:
    """Missing marker: SQL NULL, the empty string, or ``null`` in any case."""
    return value.isNull() | (value == "") | (F.lower(value) == "null")


def is_decimal(value: Column) -> Column:
    """True when the text is a plain decimal number."""
    return F.coalesce(value.rlike(DECIMAL_PATTERN), F.lit(False))


def field_state(value: Column) -> Column:
    """'missing', 'number' or 'bad' for one cleaned field."""
    return (F.when(is_missing(value), F.lit("missing"))
            .when(is_decimal(value), F.lit("number"))
            .otherwise(F.lit("bad")))


def to_float(value: Column) -> Column:
    """Float value of a cleaned field; null when missing or not a decimal number."""
    return F.when(is_decimal(value), value.try_cast("float"))


def to_double(value: Column) -> Column:
    """Double value of a cleaned field; null when missing or not a decimal number."""
    return F.when(is_decimal(value), value.try_cast("double"))


def normalize_missing(value: Column) -> Column:
    """NULL for SQL NULL, empty text or ``null`` in any case; other text unchanged."""
    return F.when(is_missing(value), F.lit(None).cast("string")).otherwise(value)
