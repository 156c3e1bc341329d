"""Versioned tables with atomic commits, built on plain Parquet.

Each write goes to a new directory and is then committed by a small numbered JSON manifest listing
the table's current directories. Interrupted writes are never visible, active readers keep their
snapshot, and no files are overwritten or deleted. Concurrent writers are not supported.
"""

import dataclasses
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesake.functions.text import quoted
from namesake.sources import files

# Validates newly written rows before the commit. May raise, or return properties to record.
Audit = Callable[[DataFrame], dict]

_WRITTEN_IN = "_written_in"
MAX_UPDATE_FOLDERS = 32


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. `base` and `updates` map directory names to sizes in bytes."""

    number: int = 0
    replaced_in: int = 0
    schema: dict = field(default_factory=dict)
    base: dict[str, int] = field(default_factory=dict)
    updates: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)


class VersionedTable:
    """A versioned table stored at `path`. Upserts and incremental reads require a `key`.

    Extra keyword arguments to the write methods are committed atomically with the rows as table
    properties, which jobs use to track their progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        audit: Audit | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._audit = audit
        self._versions = files.JsonCommitLog(spark, f"{self.path}/versions")

    def latest(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        return self.version(self._versions.count())

    def version(self, number: int) -> Version:
        return Version(**self._versions.read(number)) if number else Version()

    def exists(self) -> bool:
        return self._versions.count() > 0

    def read(self, version: Version | None = None, written_after: int = 0) -> DataFrame:
        """Read `version` (default: latest), optionally only rows written after a given version."""
        rows = self._rows(version or self.latest())
        if written_after:
            rows = rows.filter(F.col(_WRITTEN_IN) > written_after)
        return rows.drop(_WRITTEN_IN)

    def as_sql(self) -> str:
        """Return a SQL query that reads the latest version from any Spark session."""
        version = self.latest()

        def build_subquery(folders: dict[str, int]) -> str:
            pattern = (
                "{" + ",".join(folders) + "}"
                if len(folders) > 1
                else next(iter(folders))
            )
            path = files.qualify_path(self.spark, self._folder(pattern))
            scan = f"parquet.{quoted(path)} WITH (mergeSchema = true)"
            existing_columns = self.spark.sql(f"SELECT * FROM {scan}").columns
            names = StructType.fromJson(version.schema).names
            columns = (
                quoted(n) if n in existing_columns else f"NULL AS {quoted(n)}"
                for n in names
            )
            return f"(SELECT {', '.join(columns)} FROM {scan})"

        if not version.updates:
            return f"SELECT * FROM {build_subquery(version.base)}"
        return self._merge_sql(
            build_subquery(version.base), build_subquery(version.updates)
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **properties
    ) -> None:
        """Overwrite the table with `rows`. Partitioned tables only support full overwrites."""
        number = self.latest().number + 1
        if self.key:
            rows = rows.withColumn(_WRITTEN_IN, F.lit(number))
        version = Version(number, number, rows.schema.toNullable().jsonValue())
        self._publish(version, "base", rows, properties, partition_by)

    def append(self, rows: DataFrame, **properties) -> None:
        """Append `rows`, whose keys must be new. Columns missing on either side are null-filled."""
        if not self.exists():
            return self.replace(rows, **properties)
        version, rows = self._next(rows)
        self._publish(version, "base", rows, properties)

    def upsert(self, rows: DataFrame, **properties) -> None:
        """Upsert `rows`, which must contain at most one row per key.

        Only `rows` are written until the updates exceed half the base size, when they are compacted
        into the base to keep reads cheap. Until then, small updates are compacted with each other
        whenever their number reaches `MAX_UPDATE_FOLDERS`.
        """
        if not self.exists():
            return self.replace(rows, **properties)
        version, rows = self._next(rows)

        def merge_with(folders: dict[str, int]) -> DataFrame:
            existing_df = self._rows(dataclasses.replace(version, base=folders))
            return rows.unionByName(existing_df.join(rows, self.key, "left_anti"))

        if 2 * sum(version.updates.values()) > sum(version.base.values()):
            cleared_version = dataclasses.replace(version, base={}, updates={})
            self._publish(cleared_version, "base", merge_with(version.base), properties)
        elif len(version.updates) >= MAX_UPDATE_FOLDERS:
            cleared_version = dataclasses.replace(version, updates={})
            self._publish(
                cleared_version, "updates", merge_with(version.updates), properties
            )
        else:
            self._publish(version, "updates", rows, properties)

    def annotate(self, **properties) -> None:
        """Commit a metadata-only version that adds or updates `properties`."""
        latest = self.latest()
        entry = dataclasses.asdict(latest) | {"number": latest.number + 1}
        entry["properties"] |= properties
        self._versions.publish(entry["number"], entry)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and incomplete writes, for the owner to delete.

        Call only when no write is running, and let readers of old versions finish before deleting.
        """
        latest = self.latest()
        unused = files.list_names(self.spark, self._folder("")) - {
            *latest.base,
            *latest.updates,
        }
        return [self._folder(name) for name in sorted(unused)]

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _rows(self, version: Version) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        schema = StructType.fromJson(version.schema)

        def scan(folders: dict[str, int]) -> DataFrame:
            return self.spark.read.schema(schema).parquet(*map(self._folder, folders))

        if not version.updates:
            return scan(version.base)
        merge_query = self._merge_sql("{base}", "{updates}")
        return self.spark.sql(
            merge_query, base=scan(version.base), updates=scan(version.updates)
        )

    def _merge_sql(self, base: str, updates: str) -> str:
        key = [quoted(name) for name in self.key]
        return f"""
            SELECT * FROM {base} AS stored
            ANTI JOIN {updates} AS newer ON {" AND ".join(f"stored.{c} = newer.{c}" for c in key)}
            UNION ALL
            SELECT * EXCEPT (_age) FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(key)} ORDER BY {_WRITTEN_IN} DESC) AS _age
                FROM {updates})
            WHERE _age = 1"""

    def _next(self, rows: DataFrame) -> tuple[Version, DataFrame]:
        """Return the next version, with no new directory yet, and `rows` aligned to its schema."""
        latest = self.latest()
        schema = StructType.fromJson(latest.schema)
        existing_names = {name.lower() for name in schema.names}
        new_fields = [
            column
            for column in rows.schema.toNullable()
            if column.name.lower() not in existing_names
        ]
        schema = StructType(schema.fields + new_fields)
        version = dataclasses.replace(
            latest, number=latest.number + 1, schema=schema.jsonValue()
        )
        return version, rows.withColumn(_WRITTEN_IN, F.lit(version.number)).to(schema)

    def _publish(
        self,
        version: Version,
        folder_type: str,
        rows: DataFrame,
        properties: dict,
        partition_by: Sequence[str] = (),
    ) -> None:
        name = f"{version.number:010d}-{uuid.uuid4().hex[:8]}"
        folder = self._folder(name)
        rows.write.parquet(folder, partitionBy=list(partition_by))
        entry = dataclasses.asdict(version)
        entry[folder_type][name] = files.total_bytes(self.spark, folder)
        entry["properties"] |= properties
        if self._audit:
            entry["properties"] |= self._audit(
                self.spark.read.schema(rows.schema).parquet(folder)
            )
        self._versions.publish(version.number, entry)
