"""Parse and validate CSV deliveries with per-file headers and possibly malformed lines.

A delivery is a DataFrame of lines: `file_id`, `line_no` (0 is the header) and `line_text`. Lines
are independent of each other, so a large file can be parsed in parallel.
"""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesake.functions.csv import clean_names, split_fields, type_checks
from namesake.functions.text import build_content
from namesake.operators.skew import skew_join
from namesake.runtime import pin_if_large, repartition_if_small
from namesake.sources.tables import VersionedTable

log = logging.getLogger(__name__)

LINE_KEY = ("file_id", "line_no")


def _lowercase_names(names_col: str) -> Column:
    return F.transform(names_col, F.lower)


class Delivery:
    """A batch of CSV files.

    If `expected` is set, a file is rejected unless it has exactly those columns, in that order.
    """

    def __init__(self, lines: DataFrame, expected: Sequence[str] | None = None):
        self.lines = lines
        self.expected = expected

    @cached_property
    def headers(self) -> DataFrame:
        """One row per header: `raw_names`, cleaned `names` and any rejection reason (`refusal`)."""
        raw_names = F.transform(
            split_fields(F.col("line_text")), lambda name: F.coalesce(name, F.lit(""))
        )
        header_error = F.when(F.isnull("names"), "unparsable_header").when(
            F.size(F.array_distinct(_lowercase_names("names"))) < F.size("names"),
            "clashing_names",
        )
        if self.expected is not None:
            expected = F.transform(F.lit(list(self.expected)), F.lower)
            header_error = header_error.when(
                _lowercase_names("names") != expected, "unexpected_columns"
            )
        return pin_if_large(
            self.lines.filter(F.col("line_no") == 0)
            .select("file_id", raw_names.alias("raw_names"))
            .withColumn("names", clean_names(F.col("raw_names")))
            .withColumn("refusal", header_error)
        )

    @cached_property
    def _checked(self) -> DataFrame:
        """All lines with their parsed `fields`, header `names` and any error (`problem`)."""
        line_error = (
            F.when(F.col("line_no") == 0, F.col("refusal"))
            .when(F.isnull("names") | F.isnotnull("refusal"), "refused_file")
            .when(F.col("line_text") == "", "empty")
            .when(
                F.isnull("fields") | (F.size("fields") != F.size("names")), "malformed"
            )
        )
        parsed = repartition_if_small(
            self.lines.filter(F.col("line_no") >= 0)
        ).withColumn("fields", split_fields(F.col("line_text")))
        with_headers = skew_join(
            parsed, self.headers.drop("raw_names"), ["file_id"], "left", self.lines
        )
        return with_headers.withColumn("problem", line_error)

    @cached_property
    def _good(self) -> DataFrame:
        return self._checked.filter((F.col("line_no") > 0) & F.isnull("problem"))

    def first_layout(self) -> list[str]:
        """Return the cleaned column names of the first file with a valid header."""
        first_header = (
            self.headers.filter(F.isnull("refusal")).orderBy("file_id").first()
        )
        if first_header is None:
            raise ValueError("The delivery has no file with a usable header.")
        return first_header.names

    def column_names(self, reserved: Sequence[str] = ()) -> DataFrame:
        """Return the raw and cleaned header names, flagging duplicate or reserved names."""
        columns = self.headers.select(
            "*", F.posexplode("names").alias("column_no", "clean_name")
        )
        lower_name = F.lower("clean_name")
        is_duplicate = (
            F.size(F.array_remove(_lowercase_names("names"), lower_name))
            < F.size("names") - 1
        )
        return columns.select(
            "file_id",
            "column_no",
            F.get("raw_names", "column_no").alias("raw_name"),
            "clean_name",
            (is_duplicate | lower_name.isin([name.lower() for name in reserved])).alias(
                "clash"
            ),
        )

    def records(self) -> DataFrame:
        """Return valid lines for matching: `content` and a `metadata` map keyed by column name."""
        return self._good.select(
            *LINE_KEY,
            build_content(["fields"]).alias("content"),
            F.map_from_arrays("names", "fields").alias("metadata"),
        )

    def table(self, schema: StructType | str | None = None) -> DataFrame:
        """Return valid lines as a table, using `schema` or else the expected columns as strings.

        Schema fields are matched by name, case-insensitively. A value is null if its file lacks the
        column or the cast fails.
        """
        if schema is None:
            if self.expected is None:
                raise ValueError(
                    "Files of any layout can be read as a table only under a schema."
                )
            columns = [
                F.get("fields", i).alias(name) for i, name in enumerate(self.expected)
            ]
            return self._good.select(*LINE_KEY, *columns)
        target_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        with_value_map = self._good.withColumn(
            "values", F.map_from_arrays(_lowercase_names("names"), "fields")
        )
        columns = [
            F.col("values")[field.name.lower()]
            .try_cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        ]
        return with_value_map.select(*LINE_KEY, *columns)

    def column_types(self) -> DataFrame:
        """Infer the narrowest type that fits all values in each column of each accepted file."""
        checks = type_checks(F.col("value"))
        type_mask = sum(
            check.cast("int") * (1 << bit) for bit, check in enumerate(checks.values())
        )
        column_stats = (
            self._good.select(
                "file_id", F.posexplode("fields").alias("column_no", "value")
            )
            .groupBy("file_id", "column_no")
            .agg(
                F.bit_and(type_mask).alias("all_fit"),
                F.count("value").alias("n_values"),
                F.count_if(F.isnull("value")).alias("n_nulls"),
            )
        )
        compatible_types = [
            F.when(F.getbit("all_fit", F.lit(bit)) == 1, t)
            for bit, t in enumerate(checks)
        ]
        columns = self.headers.filter(F.isnull("refusal")).select(
            "file_id", F.posexplode("names").alias("column_no", "column_name")
        )
        return columns.join(column_stats, ["file_id", "column_no"], "left").select(
            *columns.columns,
            F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type"),
            F.zeroifnull("n_values").alias("n_values"),
            F.zeroifnull("n_nulls").alias("n_nulls"),
        )

    def problems(self) -> DataFrame:
        """Return invalid data lines and rejected headers, each with its rejection reason."""
        return self._checked.filter(F.isnotnull("problem")).select(
            *LINE_KEY, "problem", "line_text"
        )

    def quarantine(self, path: str) -> DataFrame:
        """Overwrite the table at `path` with the rejected lines, log counts, and return the lines."""
        table = VersionedTable(self.lines.sparkSession, path)
        table.replace(self.problems())
        rejected_lines = table.read()
        if counts := dict(rejected_lines.groupBy("problem").count().collect()):
            log.warning("Lines set aside in %s: %s", path, counts)
        return rejected_lines
