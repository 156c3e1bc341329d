"""The vector index: master rows with their embeddings, stored as a table and searched by joins."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.models.embedders import DEFAULT_EMBEDDER, Embedder
from namesake.operators import changes
from namesake.operators.documents import serialize_records
from namesake.operators.keys import require_distinct_names, require_primary_key
from namesake.operators.routing import SearchCells
from namesake.operators.skew import skew_join
from namesake.plans.master import MasterTable
from namesake.plans.search import (
    CELL,
    EMBEDDED_IN,
    VECTOR_COLUMNS,
    IndexReader,
    centres_table,
)
from namesake.runtime import pin, pin_if_large
from namesake.sources.tables import Version, VersionedTable

_MASTER_VERSION = "master_version"


class EmbedderMismatch(ValueError):
    """Raised when the index was built with a different embedding model."""


class VectorIndex:
    """A vector index stored at `path`. It can be used only with the `embedder` that built it.

    Write methods return once the new version is readable. Until then, or if the write fails,
    searches see the previous version.
    """

    def __init__(
        self, spark: SparkSession, path: str, embedder: Embedder = DEFAULT_EMBEDDER
    ):
        self.spark = spark
        self.path = path
        self.embedder = embedder

    @property
    def version(self) -> Version:
        """The latest version. Its properties record the key, text, attributes and embedder."""
        return VersionedTable(self.spark, self.path).latest()

    def exists(self) -> bool:
        return self.version.number > 0

    def open(self) -> IndexReader:
        """Open a snapshot of the latest version for searching. Later writes do not affect it."""
        version = self.version
        if not version.number:
            raise FileNotFoundError(f"No index has been built at {self.path}.")
        built_by = version.properties["embedder"], version.properties["dimension"]
        if built_by != (self.embedder.name, self.embedder.dimension):
            raise EmbedderMismatch(
                f"The index at {self.path} holds vectors of {built_by[0]}."
            )
        table = VersionedTable(self.spark, self.path, [version.properties["key"]])
        return IndexReader(table, version, self.embedder)

    def build(
        self,
        master: DataFrame,
        key: str = "id",
        text: str = "content",
        attributes: Sequence[str] | None = None,
        approximate: bool = False,
        recall: float | None = 0.8,
        **properties,
    ) -> "VectorIndex":
        """Embed the `text` column of every row, replacing any existing index.

        `attributes` (default: all other columns) are the columns shown to a judge. An `approximate`
        index also clusters the vectors into cells, most of which a search can then skip. Its
        default probe count is calibrated against exact search to reach roughly the target `recall`
        or better. With `None`, the probe count is derived from the number of cells alone.
        """
        attributes = list(attributes or master.drop(key, text).columns)
        require_distinct_names(
            [*master.columns, *VECTOR_COLUMNS, "commit_version", "change_type"]
        )
        entries = changes.with_initial_cdc_columns(self._embedded(master, text))
        layout = {
            "key": key,
            "text": text,
            "attributes": attributes,
            "approximate": approximate,
        }
        self._replace(entries, layout | {"recall": recall} | properties)
        return self

    def sync(self, change_feed: DataFrame) -> None:
        """Apply a change feed, embedding only texts that are not already in the index."""
        if _MASTER_VERSION in self.version.properties:
            raise ValueError(
                "This index follows a master table. Change that, and provision it."
            )
        self._apply(change_feed)

    def refresh(self, master: DataFrame, **properties) -> None:
        """Replace all entries with `master`, reusing stored vectors by text even if keys differ."""
        current = self.open()
        properties = current.version.properties | properties
        rows = changes.with_initial_cdc_columns(master).withColumnRenamed(
            properties["text"], current.text
        )
        entries = self._with_vectors(rows, current)
        self._replace(
            entries.withColumnRenamed(current.text, properties["text"]), properties
        )

    def provision(self, master: MasterTable, approximate: bool = False) -> bool:
        """Build the index from `master` if missing, else sync it. Return whether it changed."""
        source = master.storage.latest()
        previous = self.version
        sync_state = {"attributes": master.attributes, _MASTER_VERSION: source.number}
        synced_version = previous.properties.get(_MASTER_VERSION, 0)
        if not previous.number:
            self.build(
                master.read(),
                master.key,
                master.text,
                approximate=approximate,
                **sync_state,
            )
        elif synced_version < source.replaced_in:
            self.refresh(master.read(), key=master.key, text=master.text, **sync_state)
        elif synced_version < source.number:
            self._apply(master.changes_since(synced_version), **sync_state)
        if approximate and not self.version.properties["approximate"]:
            self.recluster()
        return self.open().version != previous

    def follow_table(self, name: str, key: str, text: str) -> DataFrame:
        """Build the index from a catalog table, or sync an existing index with that table.

        The table is only read and needs no change feed: it is diffed against the stored entries.
        Returns the entries, each with its `outcome`: inserted, text_changed, updated or kept.
        """
        if not self.spark.catalog.tableExists(name):
            raise FileNotFoundError(f"The catalog has no table {name}.")
        self.spark.catalog.refreshTable(name)
        if missing := {key, text} - set(self.spark.table(name).columns):
            raise ValueError(
                f"The table {name} has no column {', '.join(sorted(missing))}."
            )
        # The table may be overwritten concurrently, so all remaining steps use a single snapshot.
        rows = pin(self.spark.table(name))
        require_primary_key(rows, key)
        old_rows = rows.limit(0)
        if not self.exists():
            self.build(rows, key, text)
        elif _matches_layout(current := self.open(), rows, key, text):
            old_rows = current.entries().select(*rows.columns)
            version = F.lit(current.version.number).cast("bigint")
            change_feed = changes.diff_tables(old_rows, rows, key)
            self.sync(change_feed.withColumn("commit_version", version))
        else:
            self.refresh(
                rows, key=key, text=text, attributes=rows.drop(key, text).columns
            )

        preimage = F.col("_before")
        outcome = (
            F.when(preimage.isNull(), "inserted")
            .when(~F.equal_null(preimage[text], text), "text_changed")
            .when(preimage != F.struct(*rows.columns), "updated")
            .otherwise("kept")
        )
        preimages = old_rows.select(key, F.struct(*rows.columns).alias("_before"))
        entries = self.open().entries().join(preimages, key, "left")
        return entries.select(*rows.columns, "vector", outcome.alias("outcome"))

    def migrate(self, embedder: Embedder) -> "VectorIndex":
        """Re-embed every row with another model and return a `VectorIndex` that uses that model."""
        current = self.open()
        new_index = VectorIndex(self.spark, self.path, embedder)
        rows = current.stored.drop(*VECTOR_COLUMNS)
        entries = new_index._embedded(
            rows.filter(~F.col(changes.DELETED)), current.text
        )
        entries = entries.unionByName(
            rows.filter(changes.DELETED), allowMissingColumns=True
        )
        new_index._replace(entries, current.version.properties)
        return new_index

    def recluster(self) -> None:
        """Refit the cells to the stored vectors. Use after syncs have greatly grown the index."""
        current = self.open()
        self._replace(
            current.stored, current.version.properties | {"approximate": True}
        )

    def set_default_probes(self, n_probe: int) -> None:
        """Set the default probe count for searches. It applies until the cells are refitted."""
        self.open().table.annotate(n_probe=n_probe)

    def _embedded(self, rows: DataFrame, text: str) -> DataFrame:
        return self.embedder.embed(rows, text).withColumns(
            {CELL: F.lit(0).cast("bigint"), EMBEDDED_IN: F.lit(self.version.number + 1)}
        )

    def _apply(self, change_feed: DataFrame, **properties) -> None:
        current = self.open()
        if current.text not in change_feed.columns:
            change_feed = serialize_records(
                change_feed, current.attributes, current.text
            )
        pending = pin(
            changes.unapplied_changes(change_feed, current.stored, current.key)
        )
        entries = self._with_vectors(pending.filter(~F.col(changes.DELETED)), current)
        updates = entries.unionByName(
            pending.filter(changes.DELETED), allowMissingColumns=True
        )
        audit_hook = current.cells and functools.partial(self._recount, current)
        VersionedTable(self.spark, self.path, [current.key], audit_hook).upsert(
            updates, **properties
        )

    def _with_vectors(self, rows: DataFrame, current: IndexReader) -> DataFrame:
        """Add a vector to each row, reusing stored vectors and embedding only new texts."""
        # Wrap the text in a struct to make the join key null-safe.
        text_key = F.struct(current.text).alias("_text")
        texts = pin_if_large(rows.select(text_key).distinct())
        stored = current.entries().select(text_key, *VECTOR_COLUMNS)
        reused_vectors = pin(
            skew_join(stored, texts, ["_text"], "left_semi").dropDuplicates(["_text"])
        )
        new_texts = texts.join(reused_vectors, "_text", "left_anti").select(
            "_text", "_text.*"
        )
        new_vectors = self._embedded(new_texts, current.text)
        if current.cells:
            new_vectors = current.all_cells.placed(pin(new_vectors), "_text", CELL)
        vectors = reused_vectors.unionByName(
            new_vectors.select(*reused_vectors.columns)
        )
        return skew_join(rows.select("*", text_key), vectors, ["_text"]).drop("_text")

    def _replace(self, entries: DataFrame, properties: dict) -> None:
        properties = properties | {
            "embedder": self.embedder.name,
            "dimension": self.embedder.dimension,
        }
        key, audit_hook = properties["key"], None
        if properties["approximate"]:
            entries = pin(entries)
            active_entries = entries.filter(~F.col(changes.DELETED))
            cells = SearchCells.fit(active_entries, self.embedder.dimension)
            # Sort by cell so that searches probing few cells can skip data using file statistics.
            entries = (
                cells.placed(active_entries, key, CELL)
                .unionByName(entries.filter(changes.DELETED))
                .hint("rebalance", CELL)
                .sortWithinPartitions(CELL)
            )
            audit_hook, properties["n_probe"] = (
                functools.partial(self._store_cells, cells),
                None,
            )
        VersionedTable(self.spark, self.path, [key], audit_hook).replace(
            entries, **properties
        )
        if audit_hook and properties["recall"]:
            self.set_default_probes(self.open().probes_for(properties["recall"]))

    def _recount(self, current: IndexReader, updates: DataFrame) -> dict:
        unchanged = current.stored.join(updates, current.key, "left_anti")
        return self._store_cells(
            current.all_cells, unchanged[[CELL]].union(updates[[CELL]])
        )

    def _store_cells(self, cells: SearchCells, entries: DataFrame) -> dict:
        """Store the cells with precomputed entry counts, so searches don't have to compute them."""
        counts = entries.groupBy(F.col(CELL).alias("cell")).count()
        cell_stats = cells.table.select("cell", "centre").join(counts, "cell", "left")
        table = centres_table(self.spark, self.path)
        table.replace(
            cell_stats.select(
                "cell", "centre", F.zeroifnull("count").alias("n_entries")
            )
        )
        return {"centres_version": table.latest().number}


def _matches_layout(index: IndexReader, rows: DataFrame, key: str, text: str) -> bool:
    stored = changes.drop_tombstones(index.stored).drop(*VECTOR_COLUMNS)
    return (dict(stored.dtypes), index.key, index.text) == (
        dict(rows.dtypes),
        key,
        text,
    )
