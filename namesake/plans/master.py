"""The master table: trusted records with a validated key, searchable text and a change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.functions.text import quoted
from namesake.operators import changes
from namesake.operators.documents import serialize_records
from namesake.operators.keys import assign_ids, require_primary_key
from namesake.operators.matches import entity_key
from namesake.runtime import pin
from namesake.sources.tables import VersionedTable


class MasterTable:
    """A table stored at `path`, with the key first and a text column derived from its attributes.

    With a `name` such as `crm.master`, it can also be queried through the catalog. The name is
    persisted, and every later write refreshes the view. Writes are checked for null and duplicate
    keys before they are published.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        key: str = "id",
        text: str = "content",
    ):
        self.spark = spark
        self._name = name
        self.key = key
        self.text = text
        self.storage = VersionedTable(spark, path, [key], audit=self._audit_keys)

    @property
    def name(self) -> str | None:
        return self._name or self.storage.latest().properties.get("name")

    @property
    def attributes(self) -> list[str]:
        """The columns serialized into the text. Others, such as lineage, are passed through."""
        return self.storage.latest().properties["attributes"]

    @property
    def highest_key(self) -> int:
        """The high-water mark of all keys ever written to the table, at least 0."""
        return self.storage.latest().properties.get("highest_key", 0)

    def read(self, with_version: bool = False) -> DataFrame:
        return changes.drop_tombstones(self.storage.read(), with_version)

    def replace(
        self, rows: DataFrame, attributes: Sequence[str] | None = None, **properties
    ) -> None:
        """Create or replace the table from rows that already have keys."""
        non_key_columns = [name for name in rows.columns if name != self.key]
        attributes = list(attributes or non_key_columns)
        prepared_rows = self._as_stored(
            rows.select(self.key, *non_key_columns), attributes
        )
        self.storage.replace(prepared_rows, attributes=attributes, **properties)
        self.register()

    def load(
        self, rows: DataFrame, attributes: Sequence[str] | None = None, **properties
    ) -> None:
        """Create or replace the table from keyless rows, assigning deterministic surrogate keys."""
        self.replace(assign_ids(rows, self.key), attributes, **properties)

    def append(self, rows: DataFrame, **properties) -> None:
        """Append keyless rows with new keys above `highest_key`, without rewriting any files."""
        keyed_rows = assign_ids(rows, self.key, start=self.highest_key + 1)
        self.storage.append(self._as_stored(keyed_rows, self.attributes), **properties)
        self.register()

    def append_once(
        self, rows: DataFrame, identity_columns: Sequence[str], marker: str
    ) -> None:
        """Append rows unless their `identity_columns` match a stored row with non-null `marker`."""
        stored = self.read()
        join_key = entity_key(identity_columns)
        if marker not in stored.columns:
            return self.append(pin(rows))
        existing = stored.filter(F.isnotnull(marker)).select(join_key.alias("_entity"))
        new_rows = pin(
            rows.withColumn("_entity", join_key).join(existing, "_entity", "left_anti")
        )
        if not new_rows.isEmpty():
            self.append(new_rows.drop("_entity"))

    def merge_changes(self, change_feed: DataFrame) -> None:
        """Apply a change feed, writing only the changed rows."""
        change_feed = serialize_records(
            change_feed.drop(self.text), self.attributes, self.text
        )
        self.storage.upsert(
            changes.unapplied_changes(change_feed, self.storage.read(), self.key)
        )
        self.register()

    def upsert_revision(self, revision: DataFrame, quarantine_path: str) -> DataFrame:
        """Upsert an edited copy of the table without deleting rows, and return what was written.

        Rows without a key are assigned one, and rows with conflicting keys go to the table at
        `quarantine_path`. The result has the key, the original key as `given_id`, and `outcome`.
        """
        key, attributes = self.key, self.attributes
        revision = revision.select(key, *attributes)
        parts = changes.split_revision(revision, key)
        VersionedTable(self.spark, quarantine_path).replace(parts.conflicting)

        changed_rows = changes.diff_tables(self.read(), parts.keyed, key).filter(
            ~changes.is_delete()
        )
        outcome = F.when(F.col("change_type") == "update", "updated").otherwise(
            "inserted"
        )
        max_key = max(self.highest_key, revision.agg(F.max(key)).first()[0] or 0)
        upserts = pin(
            changed_rows.withColumn("given_id", F.col(key))
            .unionByName(
                assign_ids(parts.keyless, key, max_key + 1), allowMissingColumns=True
            )
            .withColumn("outcome", outcome)
        )
        self.edit(upserts.select(key, *attributes))
        return upserts.select(key, "given_id", "outcome")

    def edit(self, rows: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Upsert `rows` by key and delete `deleted_keys` in a single write."""
        edits = self._as_stored(rows.drop(self.text), self.attributes).drop(
            changes.FEED_VERSION
        )
        if deleted_keys is not None:
            tombstones = deleted_keys.select(
                self.key, F.lit(True).alias(changes.DELETED)
            )
            edits = edits.unionByName(tombstones, allowMissingColumns=True)
        # Edits are not part of the change feed, so each row keeps its existing feed version.
        feed_versions = (
            self.storage.read().select(self.key, changes.FEED_VERSION).dropna()
        )
        self.storage.upsert(edits.join(feed_versions, self.key, "left"))
        self.register()

    def changes_since(self, from_version: int) -> DataFrame:
        """Return the change feed from `from_version` (0: the empty table) to the latest version."""
        latest = self.storage.latest()
        rows = self.storage.read(latest, written_after=from_version)
        if 0 < from_version < latest.replaced_in:
            old_rows = self.storage.read(self.storage.version(from_version))
            deleted_keys = old_rows.select(self.key).join(rows, self.key, "left_anti")
            rows = rows.unionByName(
                deleted_keys.withColumn(changes.DELETED, F.lit(True)),
                allowMissingColumns=True,
            )
        return rows.withColumns(
            {
                "commit_version": F.lit(latest.number).cast("bigint"),
                "change_type": F.when(F.col(changes.DELETED), "delete").otherwise(
                    "upsert"
                ),
            }
        ).drop(changes.FEED_VERSION, changes.DELETED)

    def register(self) -> None:
        """Create or replace the catalog view over the latest version, if the table has a name."""
        if not self.name:
            return
        *namespace, view = map(quoted, self.name.split("."))
        if namespace:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(namespace)}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {'.'.join([*namespace, view])} AS "
            f"SELECT {', '.join(map(quoted, self.read().columns))} "
            f"FROM ({self.storage.as_sql()}) WHERE NOT {changes.DELETED}"
        )

    def _as_stored(self, rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
        return changes.with_initial_cdc_columns(
            serialize_records(rows, attributes, self.text)
        )

    def _audit_keys(self, written_rows: DataFrame) -> dict:
        # Written rows either overwrite existing keys or use keys above all others, so uniqueness
        # within the write guarantees uniqueness across the table.
        max_key = require_primary_key(written_rows, self.key)
        return {"highest_key": max(self.highest_key, max_key or 0), "name": self.name}
