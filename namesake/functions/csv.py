"""Strict CSV parsing, header sanitization and type inference.

Spark's CSV reader applies one schema to all files and silently repairs stray quotes. Deliveries mix
schemas, and malformed lines must be detected, so lines are validated and split by regex instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields (null if empty). Return null for malformed quoting."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'), F.when(field.startswith('"'), inner).otherwise(field)
        )

    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        _matches_fully(line, f"{_FIELD}(?:,{_FIELD})*+"),
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1),
    )
    return F.transform(fields, unquote)


def clean_name(name: str, position: int) -> str:
    """Sanitize a header name: `Rev ($)` becomes `Rev_`, and a blank at position 3 becomes `_c3`."""
    return re.sub(r"\W+", "_", name.strip()) or f"_c{position}"


def clean_names(names: Column) -> Column:
    """Apply the `clean_name` rules to an array column of header names."""

    def sanitize(name: Column, position: Column) -> Column:
        trimmed = F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")
        sanitized = F.regexp_replace(trimmed, r"[^\p{L}\p{N}_]+", "_")
        return F.when(sanitized != "", sanitized).otherwise(
            F.format_string("_c%d", position)
        )

    return F.transform(names, sanitize)


def type_checks(value: Column) -> dict[str, Column]:
    """Map each inferable type, narrowest first, to a check that the value parses as that type."""
    is_integer = _matches_fully(value, _INTEGER)
    is_valid_date = F.substring(value, 1, 10).try_cast("date").isNotNull()
    return {
        "int": is_integer & value.try_cast("int").isNotNull(),
        "bigint": is_integer & value.try_cast("bigint").isNotNull(),
        "double": _matches_fully(value, _DECIMAL),
        "boolean": _matches_fully(value, "(?i)true|false"),
        "date": _matches_fully(value, _DATE) & is_valid_date,
        "timestamp": _matches_fully(value, f"{_DATE}(?: {_TIME})?") & is_valid_date,
    }
