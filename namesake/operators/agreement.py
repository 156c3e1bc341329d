"""Field agreement: attribute-level similarity between two documents."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from namesake.functions.distances import levenshtein_distances
from namesake.functions.scores import round_score
from namesake.functions.text import quoted
from namesake.runtime import pin

# Fallback field name, used when the two schemas have no attributes in common.
WHOLE_TEXT = "whole text"

# A pair is scored outside the JVM only if a field exceeds this many bytes on both sides.
_LONG_TEXT_THRESHOLD = 128
_JVM_LEVENSHTEIN_SQL = "levenshtein({a}, {b})"


def with_normalized_fields(
    pairs: DataFrame, field_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `own` and `other` structs of trimmed, lowercased attributes, with blanks set to null.

    Each master attribute is matched case-insensitively to the record attribute with the same name,
    or the name given in `field_mapping`. If none match, the content columns are used instead.
    """
    record_field_names = {
        name: (field_mapping or {}).get(name, name).lower()
        for name in pairs.schema["master_metadata"].dataType.names
    }
    metadata_type = pairs.schema["metadata"].dataType
    if isinstance(metadata_type, MapType):
        by_name = F.transform_keys("metadata", lambda key, _: F.lower(key))
        pairs = pairs.withColumns(
            {"_by_name": by_name, "_wanted": F.lit(list(record_field_names.values()))}
        )
        record_exprs = {
            name: f"_by_name[_wanted[{i}]]" for i, name in enumerate(record_field_names)
        }
        record_exprs[WHOLE_TEXT] = (
            "if(arrays_overlap(map_keys(_by_name), _wanted), NULL, content)"
        )
    else:
        available = {
            name.lower(): f"metadata.{quoted(name)}" for name in metadata_type.names
        }
        record_exprs = {
            name: available[field]
            for name, field in record_field_names.items()
            if field in available
        }
        record_exprs = record_exprs or {WHOLE_TEXT: "content"}
    master_exprs = {
        name: (
            "master_content"
            if name == WHOLE_TEXT
            else f"master_metadata.{quoted(name)}"
        )
        for name in record_exprs
    }

    def normalize(exprs: dict[str, str]) -> Column:
        return _struct(
            exprs, (f"lower(nullif(trim(string({v})), ''))" for v in exprs.values())
        )

    normalized = pairs.withColumns(
        {"own": normalize(record_exprs), "other": normalize(master_exprs)}
    )
    return normalized.drop("_by_name", "_wanted")


def with_agreement(
    pairs: DataFrame, field_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `agreement`: the mean similarity of attributes populated on both sides, or 0 if none.

    Similarity is 1 minus the Levenshtein distance divided by the longer length. Also adds
    `similarities` (a struct, null where not compared), `n_compared`, `n_equal` and `equal_fields`
    (the names of exactly matching fields). The rare pairs with long values on both sides are
    scored in a separate first pass, so `pairs` is read twice.
    """
    normalized = with_normalized_fields(pairs, field_mapping)
    names = normalized.schema["own"].dataType.names
    field_pairs = [(f"own.{quoted(name)}", f"other.{quoted(name)}") for name in names]

    # Check each side's length separately so Catalyst can push each predicate down to its scan.
    is_long = F.expr(
        " OR ".join(
            f"octet_length({a}) > {_LONG_TEXT_THRESHOLD} AND octet_length({b}) > {_LONG_TEXT_THRESHOLD}"
            for a, b in field_pairs
        )
    )

    def with_similarities(df: DataFrame, distance_template: str) -> DataFrame:
        similarities = (
            f"if({a} = {b}, 1, 1 - {distance_template.format(a=a, b=b, at=i)}"
            f" / greatest(length({a}), length({b})))"
            for i, (a, b) in enumerate(field_pairs)
        )
        scored = df.withColumn("similarities", _struct(names, similarities))
        return scored.drop("own", "other", "_long")

    value_pairs = F.array(
        *(F.array(*map(F.expr, field_pair)) for field_pair in field_pairs)
    )
    long_pairs = normalized.filter(is_long).withColumn(
        "_long", levenshtein_distances(value_pairs)
    )
    long_pairs = pin(with_similarities(long_pairs, "_long[{at}]"))
    if long_pairs.isEmpty():
        compared = with_similarities(normalized, _JVM_LEVENSHTEIN_SQL)
    else:
        # A single-element explode blocks predicate pushdown, so the filter runs after the fields
        # have been normalized.
        flagged = normalized.withColumn("_long", F.explode(F.array(is_long)))
        compared = with_similarities(
            flagged.filter("_long IS NOT TRUE"), _JVM_LEVENSHTEIN_SQL
        ).union(long_pairs)

    def sum_over_fields(template: str) -> Column:
        return F.expr(
            " + ".join(
                template.format(f"similarities.{quoted(name)}") for name in names
            )
        )

    n_compared = sum_over_fields("int({} IS NOT NULL)")
    equal_fields = (
        F.when(F.expr(f"similarities.{quoted(name)} = 1"), name) for name in names
    )
    agreement = round_score(
        sum_over_fields("zeroifnull({})") / F.greatest(n_compared, F.lit(1))
    )
    # A single-element explode stops the optimizer from inlining `agreement` into downstream
    # filters, which can take time and memory exponential in the number of fields.
    return compared.withColumn("agreement", F.explode(F.array(agreement))).withColumns(
        {
            "n_compared": n_compared,
            "n_equal": sum_over_fields("int({} <=> 1)"),
            "equal_fields": F.concat_ws(", ", *equal_fields),
        }
    )


def _struct(names: Iterable[str], expressions: Iterable[str]) -> Column:
    fields = (
        f"{expression} AS {quoted(name)}"
        for name, expression in zip(names, expressions)
    )
    return F.expr(f"struct({', '.join(fields)})")
