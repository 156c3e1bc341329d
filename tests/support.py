"""Result comparison helpers, brute-force reference implementations, and test spies."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesake import AgreementJudge
from namesake.models.embedders import trigram_counts
from namesake.sources.datasets import SCHEMAS, table_path


def _to_hashable(value):
    if isinstance(value, float):
        return round(value + 1e-13, 9)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def rows(result: DataFrame | Iterable) -> Counter:
    """Return a multiset of row tuples, with floats rounded to 9 decimals and timestamps in UTC."""
    return Counter(
        map(
            _to_hashable,
            result.toArrow().to_pylist() if isinstance(result, DataFrame) else result,
        )
    )


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.sql(query)


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    reference = run_sql(data_dir, query)
    assert result.columns == reference.columns, (result.columns, reference.columns)
    actual = rows(result)
    expected = rows(reference.fetchall())
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}\nmissing: {list(expected - actual)[:3]}"


def write_tables(
    folder: Path, tables: dict[str, list[tuple]], onto: str | None = None
) -> str:
    """Write Parquet tables to `folder`, prepending rows from the data directory `onto` if given."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        new_rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        base_rows = pq.read_table(table_path(onto, name)).to_pylist() if onto else []
        pq.write_table(
            pa.Table.from_pylist(base_rows + new_rows, schema),
            table_path(str(folder), name),
        )
    return str(folder)


@contextmanager
def configured(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def levenshtein(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        curr_row = [i]
        for j, b in enumerate(right, 1):
            curr_row.append(
                min(curr_row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (a != b))
            )
        prev_row = curr_row
    return prev_row[-1]


def agreement(left: Iterable[str | None], right: Iterable[str | None]) -> float:
    normalized = [
        [(value or "").strip(" ").lower() for value in pair]
        for pair in zip(left, right)
    ]
    scores = [
        1 - levenshtein(a, b) / max(len(a), len(b)) for a, b in normalized if a and b
    ]
    return sum(scores) / len(scores) if scores else 0.0


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    groups: dict[int, set[int]] = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


@dataclass(frozen=True)
class CallLog:
    """Log file that Spark tasks append to so tests can inspect the inputs sent to a model."""

    path: Path

    def note(self, value) -> None:
        with open(self.path, "ab", buffering=0) as file:
            file.write(json.dumps(value).encode() + b"\n")

    def entries(self) -> list:
        return [json.loads(line) for line in self.path.read_text().splitlines()]


class Stopped(Exception):
    """Raised to simulate a run being killed."""


class SpyJudge:
    """`AgreementJudge` spy that tracks record IDs and raises `Stopped` after `calls_left` calls."""

    name = AgreementJudge().name

    def __init__(self, calls_left: int | None = None):
        self.calls_left = calls_left
        self.seen: list = []

    def rate(self, pairs: DataFrame) -> DataFrame:
        return AgreementJudge().rate(self._noted(pairs))

    def pick(self, pairs: DataFrame) -> DataFrame:
        return AgreementJudge().pick(self._noted(pairs))

    def _noted(self, pairs: DataFrame) -> DataFrame:
        if self.calls_left == 0:
            raise Stopped
        if self.calls_left:
            self.calls_left -= 1
        self.seen += [
            record_id for (record_id,) in rows(pairs.select("record_id").distinct())
        ]
        return pairs
