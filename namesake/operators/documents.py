"""Convert rows to documents: an `id`, `content` for search and `metadata` for the judge.

Metadata is a struct of attributes, or a map when the schema varies between rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesake.functions.csv import clean_name
from namesake.functions.text import build_content, fingerprint
from namesake.operators.keys import require_distinct_names
from namesake.operators.skew import skew_join
from namesake.runtime import pin, repartition_if_small

# Document ids are kept short because every hit carries one and they don't compress. At this length,
# the probability of any collision among a trillion documents is under 1e-14.
_ID_BYTES = 16


def clean_column_names(frame: DataFrame) -> DataFrame:
    """Sanitize all column names. Raises if the resulting names collide."""
    names = [clean_name(name, position) for position, name in enumerate(frame.columns)]
    require_distinct_names(names)
    return frame.toDF(*names)


def serialize_records(
    frame: DataFrame, attributes: Sequence[str] | None = None, out: str = "content"
) -> DataFrame:
    """Serialize `attributes` (default: all columns) into the new text column `out`."""
    require_distinct_names([*frame.columns, out])
    return frame.withColumn(out, build_content(attributes or frame.columns))


def prepare_records(
    frame: DataFrame, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Add `content` and `metadata` columns built from `attributes` (default: all columns).

    Other columns pass through entity resolution and are not sent to the embedder or the judge.
    """
    require_distinct_names([*frame.columns, "metadata"])
    metadata = F.struct(*(attributes or frame.columns))
    return serialize_records(frame, attributes).withColumn("metadata", metadata)


def to_documents(
    frame: DataFrame, key: str, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Convert rows to documents built from `attributes` (default: all columns except the key)."""
    attributes = attributes or [name for name in frame.columns if name != key]
    return frame.select(
        F.col(key).alias("id"),
        build_content(attributes).alias("content"),
        F.struct(*attributes).alias("metadata"),
    )


def apply_per_distinct(
    frame: DataFrame,
    document_col: str,
    transform: Callable[[DataFrame], DataFrame],
    how: str,
) -> DataFrame:
    """Run an expensive `transform` on deduplicated documents and join the results back to `frame`.

    `transform` receives the fields of the `document_col` struct and an `id`. It returns a few rows
    per document, with that id as `record_id`. Their other columns replace `document_col` in every
    matching row of `frame`.
    """
    keyed_df = repartition_if_small(frame).withColumn(
        "_print", F.substring(fingerprint(document_col), 1, _ID_BYTES)
    )
    distinct_df = keyed_df.select(
        F.col("_print").alias("id"), f"{document_col}.*"
    ).dropDuplicates(["id"])
    result_df = transform(pin(distinct_df)).withColumnRenamed("record_id", "_print")
    return skew_join(keyed_df.drop(document_col), result_df, ["_print"], how).drop(
        "_print"
    )
