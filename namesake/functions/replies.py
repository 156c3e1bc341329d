"""Parse typed values from a chat model's JSON replies. Malformed text gives null, not an error."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from namesake.functions.text import quoted

_JSON_TYPES = {
    "bigint": "integer",
    "double": "number",
    "string": "string",
    "boolean": "boolean",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMERIC_TYPE_PATTERN = r"\A(?:BIGINT|DECIMAL|DOUBLE)"


def reply_schema(fields: Mapping[str, str]) -> dict:
    """Build the JSON Schema for an object with `fields`, which maps names to SQL types."""
    return {
        "type": "object",
        "properties": {
            name: {"type": _JSON_TYPES[sql_type]} for name, sql_type in fields.items()
        },
        "required": list(fields),
        "additionalProperties": False,
    }


def parse_json_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse `field_names` as variants. Return null unless the text is exactly one JSON object.

    Other fields are only checked for valid JSON syntax, so they may contain duplicate keys.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the text in
    # an array and require the next element to be a marker the text cannot contain: its own hash.
    marker = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"marker":"'), marker, F.lit('"}]'))
    values = F.from_json(wrapped, "array<struct<marker: string>>", _STRICT_JSON_OPTIONS)
    is_single_value = F.get(values, 1).marker == marker
    schema = ", ".join(f"{quoted(name)} variant" for name in field_names)
    return F.when(
        text.rlike(r"\A\s*\{") & is_single_value,
        F.from_json(text, schema, _STRICT_JSON_OPTIONS),
    )


def get_typed_field(parsed: Column, name: str, data_type: str) -> Column:
    """Return a field of a parsed object, or null if it is missing or has a different type.

    Nothing is coerced, except that a `bigint` may be written as `7`, `7.0` or `"7"`.
    """

    def get_as(target_type: str) -> Column:
        return F.try_variant_get(parsed[name], "$", target_type)

    actual_type = F.schema_of_variant(get_as("variant"))
    if data_type in ("string", "boolean"):
        return F.when(actual_type == data_type.upper(), get_as(data_type))
    if data_type == "double":
        return F.when(actual_type.rlike(_NUMERIC_TYPE_PATTERN), get_as("double"))
    if data_type == "bigint":
        is_integral_double = (actual_type == "DOUBLE") & (get_as("double") % 1 == 0)
        decimal_string = get_as("decimal(38,0)").cast("string")
        digits = F.when(is_integral_double, decimal_string).otherwise(get_as("string"))
        return F.regexp_extract(digits, r"\A(-?[0-9]+)(?:\.0+)?\z", 1).try_cast(
            "bigint"
        )
    raise ValueError(f"A reply field can't be of type {data_type}.")
