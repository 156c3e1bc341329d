"""Jobs that embed records and build and maintain the vector index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.functions.vectors import unpack_to_floats
from namesake.jobs.inputs import (
    DENSE_VECTORS,
    JobInputs,
    union_side_reports,
    with_vector_stats,
)
from namesake.models.embedders import DEFAULT_EMBEDDER, Embedder, TrigramEmbedder
from namesake.operators.cells import cluster_vectors
from namesake.operators.reports import vector_coverage
from namesake.plans.search import EMBEDDED_IN
from namesake.runtime import pin
from namesake.sources.datasets import ATTRIBUTES, DENSE_DIMENSION
from namesake.sources.deliveries import LINE_KEY
from namesake.sources.tables import VersionedTable

_WIDER_EMBEDDER = TrigramEmbedder(dimension=1024)


def embed_text(
    spark: SparkSession, data_dir: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Embed each incoming record's text, and list the non-zero counts of its vector."""
    embedded = embedder.embed(JobInputs(spark, data_dir).records().drop("metadata"))
    unpacked = embedded.withColumn(
        "vector", unpack_to_floats("vector", embedder.dimension)
    )
    counts = unpacked.select("id", F.posexplode("vector").alias("bucket", "value"))
    value = (
        F.col("value").cast("int")
        if isinstance(embedder, TrigramEmbedder)
        else F.col("value")
    )
    return counts.filter(F.col("value") != 0).select(
        F.col("id").alias("record_id"), "bucket", value.alias("n_trigrams")
    )


def embed_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    embedder: Embedder
) -> DataFrame:
    """Embed master and incoming records with the given model, storing the vectors with its name."""
    inputs = JobInputs(spark, data_dir, work_dir)
    texts = union_side_reports(inputs.masters(), inputs.records()).drop("metadata")
    vectors = embedder.embed(texts).select(
        "side",
        "id",
        F.lit(embedder.name).alias("model_name"),
        unpack_to_floats("vector", embedder.dimension).alias("embedding"),
    )
    table = VersionedTable(spark, inputs.folder("vectors"))
    table.replace(vectors, embedder=embedder.name, dimension=embedder.dimension)
    return table.read()


def build_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Embed every master row into a persisted index and return statistics for each vector."""
    entries = JobInputs(spark, data_dir, work_dir).index_entries()
    return entries.select("id", "content", "sq_norm", "n_buckets", "top_bucket")


def sync_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally sync a persisted index from the change feed, embedding only new texts."""
    inputs = JobInputs(spark, data_dir, work_dir)
    old_content = inputs.masters().select("id", F.col("content").alias("old_content"))
    inputs.take_changes(inputs.table("master_changes"))
    entries = inputs.index_entries().join(old_content, "id", "left")
    text_changed = (~F.equal_null("content", "old_content")).alias("text_changed")
    return entries.select("id", "commit_version", "content", "sq_norm", text_changed)


def provision_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Provision the index before and after merging master changes, then run the search requests.

    The first call builds the missing index; the second syncs it from the table's change feed.
    """
    inputs = JobInputs(spark, data_dir, work_dir)
    master = inputs.master_table()
    index = inputs.standing_index()
    index.provision(master)
    master.merge_changes(inputs.table("master_changes"))
    index.provision(master)

    requests = inputs.table("search_requests").withColumnRenamed("request_id", "id")
    hits = index.open().knn_join(
        requests, columns=["id", "content"], source="query_text"
    )
    return hits.select(
        F.col("record_id").alias("request_id"),
        "hit_rank",
        "id",
        "content",
        F.col("score").alias("similarity_score"),
    )


def reload_master(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reload the master from new files and refresh its index, reusing vectors of indexed texts."""
    inputs = JobInputs(spark, data_dir, work_dir)
    master = inputs.master_table()
    index = inputs.standing_index()
    index.provision(master)
    master.load(inputs.master_lines(), ATTRIBUTES)
    index.provision(master)

    refreshed = index.open()
    reused = (F.col(EMBEDDED_IN) < refreshed.version.number).alias("reused")
    entries = with_vector_stats(refreshed.entries(), index.embedder)
    return entries.select(*LINE_KEY, "id", "content", "sq_norm", reused)


def switch_embedder(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    embedder: Embedder = _WIDER_EMBEDDER,
) -> DataFrame:
    """Migrate the existing index to another embedder without mixing old and new vectors."""
    index = JobInputs(spark, data_dir, work_dir).master_index()
    old_entries = with_vector_stats(index.open().entries(), index.embedder)
    old_stats = old_entries.select("id", F.col("sq_norm").alias("old_sq_norm"))
    migrated = index.migrate(embedder).open().entries()
    new_stats = with_vector_stats(migrated, embedder).select(
        "id", "dimension", "sq_norm", "n_buckets"
    )
    return new_stats.join(old_stats, "id")


def audit_vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned vectors and master records without a valid precomputed vector."""
    inputs = JobInputs(spark, data_dir)
    problems = vector_coverage(
        inputs.table("master_records"), inputs.table("master_vectors"), DENSE_DIMENSION
    )
    return problems.select("id", "problem", "company_name")


def index_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster the dense master vectors and store them partitioned by cell, plus the centroids."""
    inputs = JobInputs(spark, data_dir, work_dir)
    vectors = pin(
        DENSE_VECTORS.embed(inputs.usable_embeddings("master_vectors")).drop(
            "embedding"
        )
    )
    assignments, centroids = cluster_vectors(vectors, DENSE_DIMENSION)
    centroids_table = VersionedTable(spark, inputs.folder("centres"))
    centroids_table.replace(centroids.to_frame())
    cells_table = VersionedTable(spark, inputs.folder("cells"))
    cells_table.replace(
        assignments.hint("rebalance", "cell"),
        partition_by=["cell"],
        centres_version=centroids_table.latest().number,
    )
    return cells_table.read().select("id", "cell", "centre_similarity")
