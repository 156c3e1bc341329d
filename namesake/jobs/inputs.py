"""Shared job inputs, built from the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.functions.text import normalize_postal_code
from namesake.functions.vectors import count_vector_stats, get_embedding_error
from namesake.learning.labels import get_latest_labels
from namesake.models.embedders import (
    DEFAULT_EMBEDDER,
    Embedder,
    ReadyMadeVectors,
    TrigramEmbedder,
)
from namesake.operators.candidates import deduplicate_candidates, join_documents
from namesake.operators.documents import (
    prepare_records,
    serialize_records,
    to_documents,
)
from namesake.operators.judges import DEFAULT_JUDGE, best_match
from namesake.operators.verdicts import first_valid_verdicts
from namesake.plans.index import VectorIndex
from namesake.plans.master import MasterTable
from namesake.plans.search import VECTOR_COLUMNS
from namesake.plans.settings import require
from namesake.runtime import new_folder
from namesake.sources.datasets import (
    ATTRIBUTES,
    DENSE_DIMENSION,
    read_table,
    stream_table,
)
from namesake.sources.deliveries import Delivery
from namesake.sources.tables import VersionedTable

DENSE_VECTORS = ReadyMadeVectors(DENSE_DIMENSION)


def postal_blocking_key() -> Column:
    """Return a document's blocking key: its normalized postal code."""
    return normalize_postal_code("metadata.postal_code")


def with_vector_stats(
    df: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Replace the `vector` column with its summary statistics."""
    stats = count_vector_stats("vector", embedder.dimension)
    return df.withColumn("vector", stats).select("*", "vector.*").drop("vector")


def union_side_reports(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the master and incoming reports, adding a leading `side` column."""
    return master.select(F.lit("master").alias("side"), "*").union(
        incoming.select(F.lit("incoming"), "*")
    )


class JobInputs:
    """Access to the input tables in `data_dir` and to job outputs and state in `work_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        require(data_dir=data_dir)
        self.spark = spark
        self.data_dir = data_dir
        self._work_dir = work_dir

    def folder(self, name: str) -> str:
        self._work_dir = self._work_dir or new_folder(self.spark, "work")
        return f"{self._work_dir}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    def with_content(self, name: str) -> DataFrame:
        return serialize_records(self.table(name), ATTRIBUTES)

    def embeddings(self, name: str) -> DataFrame:
        """Read a table of precomputed embeddings as `id` and `embedding` columns."""
        return self.table(name).toDF("id", "embedding")

    def usable_embeddings(self, name: str) -> DataFrame:
        error = get_embedding_error(F.col("embedding"), DENSE_DIMENSION)
        return self.embeddings(name).filter(error.isNull())

    def incoming(self) -> DataFrame:
        """Return the incoming records with all their columns, prepared for resolution."""
        return prepare_records(self.table("incoming_records"), ATTRIBUTES)

    def records(self) -> DataFrame:
        return to_documents(self.table("incoming_records"), "record_id", ATTRIBUTES)

    def masters(self) -> DataFrame:
        return to_documents(self.table("master_records"), "id", ATTRIBUTES)

    def candidates(self) -> DataFrame:
        return deduplicate_candidates(self.table("candidate_pairs"))

    def labels(self) -> DataFrame:
        return get_latest_labels(self.table("match_labels"))

    def verdicts(self, mode: str) -> DataFrame:
        return first_valid_verdicts(self.table("model_replies"), mode)

    def pairs(self, candidates: DataFrame | None = None) -> DataFrame:
        """Join `candidates` (default: the external service's) to record and master documents."""
        candidates = self.candidates() if candidates is None else candidates
        return join_documents(candidates, self.records(), self.masters())

    def rated(self) -> DataFrame:
        return DEFAULT_JUDGE.rate(self.pairs())

    def matches(self) -> DataFrame:
        """Return the external candidate with the highest field agreement for each record."""
        return best_match(self.rated())

    def master_table(self, name: str | None = None) -> MasterTable:
        """Return the master table, seeded from the shared index or master records if missing."""
        master = MasterTable(self.spark, self.folder("master"), name)
        if master.storage.exists():
            return master
        if (index := self.standing_index()).exists():
            seed_df = (
                VersionedTable(self.spark, index.path, ["id"])
                .read()
                .drop(*VECTOR_COLUMNS)
            )
            master.storage.replace(seed_df, attributes=list(ATTRIBUTES))
        else:
            master.replace(self.table("master_records"))
        return master

    def index_of(self, embedder: Embedder) -> VectorIndex:
        """Return a handle to an index separate from the shared one, for trying another embedder."""
        return VectorIndex(
            self.spark, self.folder(f"indexes/{embedder.name}"), embedder
        )

    def standing_index(self, embedder: Embedder | None = None) -> VectorIndex:
        """Return the shared index without syncing it. A built-in `embedder` can be omitted."""
        index = VectorIndex(self.spark, self.folder("indexes/master"))
        dimension = index.version.properties.get(
            "dimension", DEFAULT_EMBEDDER.dimension
        )
        builtin_embedder = TrigramEmbedder(dimension)
        return VectorIndex(self.spark, index.path, embedder or builtin_embedder)

    def master_index(
        self, approximate: bool = False, embedder: Embedder | None = None
    ) -> VectorIndex:
        """Return the shared index, synced with the stored master table.

        Until a job writes that table, the index is built directly from the master records.
        If `embedder` differs from the shared index's, a separate index of the same master is used.
        """
        index = self.standing_index(embedder)
        if (
            embedder
            and index.version.properties.get("embedder", embedder.name) != embedder.name
        ):
            index = self.index_of(embedder)
        elif not self._has_master_table():
            if not index.exists():
                index.build(
                    self.with_content("master_records"), approximate=approximate
                )
            if approximate and not index.version.properties["approximate"]:
                index.recluster()
            return index
        index.provision(self.master_table(), approximate)
        return index

    def take_changes(self, change_feed: DataFrame) -> None:
        """Apply a change feed to the shared index, via the master table if it exists."""
        if self._has_master_table():
            self.master_table().merge_changes(change_feed)
            self.master_index()
        else:
            self.master_index().sync(change_feed)

    def index_entries(self) -> DataFrame:
        """Return shared index entries with vector stats and the change feed's `commit_version`."""
        index = self.master_index()
        entries = with_vector_stats(index.open().entries(), index.embedder)
        if not self._has_master_table():
            return entries
        versions = (
            self.master_table().read(with_version=True).select("id", "commit_version")
        )
        return entries.drop("commit_version").join(versions, "id")

    def _has_master_table(self) -> bool:
        return MasterTable(self.spark, self.folder("master")).storage.exists()

    def dense_index(self, embeddings: DataFrame) -> VectorIndex:
        """Build a new approximate index from precomputed master embeddings."""
        index = self.index_of(DENSE_VECTORS)
        return index.build(embeddings, text="embedding", approximate=True, recall=0.95)

    def master_delivery(self) -> Delivery:
        return Delivery(self.table("master_csv"), ATTRIBUTES)

    def incoming_delivery(self) -> Delivery:
        return Delivery(self.table("incoming_csv"))

    def master_lines(self) -> DataFrame:
        """Quarantine invalid master CSV lines and return the valid ones as a table."""
        delivery = self.master_delivery()
        delivery.quarantine(self.folder("quarantine/master"))
        return delivery.table()

    def incoming_lines(self) -> DataFrame:
        """Quarantine invalid incoming CSV lines and return the valid ones as records."""
        delivery = self.incoming_delivery()
        delivery.quarantine(self.folder("quarantine/incoming"))
        return delivery.records()
