"""Normalization and serialization of attribute values for search, comparison and model input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " | "

_WORD = r"[\p{L}\p{N}]+"
_WORD_DELIMITER = r"[^\p{L}\p{N}]+"


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def build_content(values: Sequence[Column | str]) -> Column:
    """Build a row's searchable text by concatenating its non-null values, in order and as is."""
    return F.concat_ws(SEPARATOR, *values)


def as_json(value: Column | str) -> Column:
    """Serialize a struct or map as compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def fingerprint(*values: Column | str) -> Column:
    """Hash the values to a 32-byte equality key that can be shuffled in place of long texts."""
    # Making it non-nullable stops a join from recomputing it in a null filter pushed to the scan.
    return F.coalesce(F.unhex(F.sha2(as_json(F.struct(*values)), 256)), F.lit(b""))


def trim_to_null(value: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(value), F.lit(""))


def comparable(value: Column | str) -> Column:
    """Trim and lowercase the value, returning null if it is blank."""
    return F.lower(trim_to_null(value))


def count_non_blank(values: Sequence[Column | str]) -> Column:
    """Count the values that are neither null nor blank."""
    return F.size(F.filter(F.array(*values), lambda value: F.trim(value) != ""))


def normalize_text(text: Column | str) -> Column:
    """Return the text's words in lowercase, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), _WORD_DELIMITER, " "))


def tokenize_words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def normalize_postal_code(postal_code: Column | str) -> Column:
    """Strip padding and leading zeros, which spreadsheets drop. Return null for an empty result."""
    return F.nullif(F.ltrim(F.trim(postal_code), F.lit("0")), F.lit(""))
