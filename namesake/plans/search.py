"""Similarity search over one version of a stored vector index. Only the queries are embedded."""

import math
import sys
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.functions.text import comparable
from namesake.models.embedders import Embedder
from namesake.operators.candidates import PAIR_KEY
from namesake.operators.changes import drop_tombstones
from namesake.operators.neighbours import DEFAULT_K, nearest, similar_pairs
from namesake.operators.routing import SearchCells, cell_meetings, region_of
from namesake.operators.skew import skew_join
from namesake.runtime import pin, pin_if_large, repartition_if_small
from namesake.sources.tables import Version, VersionedTable

# Pass as `n_probe` to run an exact search over all cells.
EXACT = sys.maxsize

# Columns stored with each vector: its cell and the index version in which it was embedded.
CELL = "_cell"
EMBEDDED_IN = "_embedded_in"
VECTOR_COLUMNS = ("vector", CELL, EMBEDDED_IN)

# Approximate sample size for tuning the default `n_probe`; enough to estimate recall within 1%.
_TRIAL_QUERIES = 4096


def _similarity_score() -> Column:
    return F.col("score").alias("similarity_score")


def centres_table(spark: SparkSession, index_path: str) -> VersionedTable:
    return VersionedTable(spark, f"{index_path}/centres")


class IndexReader:
    """A reader for one index version, created by `VectorIndex.open`.

    `n_probe` is the number of cells searched per query. Higher values improve recall, `EXACT`
    searches all cells, and `None` uses the index default. If the index has no cells, every search
    is exact.
    """

    def __init__(self, table: VersionedTable, version: Version, embedder: Embedder):
        self.table = table
        self.version = version
        self.embedder = embedder
        self.key: str = version.properties["key"]
        self.text: str = version.properties["text"]
        self.attributes: list[str] = version.properties["attributes"]
        self.stored = table.read(version)

    @cached_property
    def all_cells(self) -> SearchCells | None:
        if not self.version.properties["approximate"]:
            return None
        table = centres_table(self.table.spark, self.table.path)
        centroids = table.read(
            table.version(self.version.properties["centres_version"])
        )
        return SearchCells(centroids, self.embedder.dimension)

    @cached_property
    def cells(self) -> SearchCells | None:
        """The cells to probe. Cells emptied by deletes are excluded so every query gets a hit."""
        return self.all_cells and SearchCells(
            self.all_cells.table.filter("cell < 0 OR n_entries > 0"),
            self.embedder.dimension,
        )

    @property
    def default_probes(self) -> int:
        """The index's stored `n_probe`, or a heuristic proportional to `sqrt(n_cells)`."""
        heuristic_probes = math.ceil(4.5 * math.sqrt(self.cells.n_cells))
        return self.version.properties.get("n_probe") or heuristic_probes

    def entries(self) -> DataFrame:
        """Return non-deleted rows with their vectors and the `commit_version` that wrote them."""
        return drop_tombstones(self.stored, with_version=True)

    def documents(self) -> DataFrame:
        return self.entries().select(
            F.col(self.key).alias("id"),
            F.col(self.text).alias("content"),
            F.struct(*self.attributes).alias("metadata"),
        )

    def knn_join(
        self,
        records: DataFrame,
        k: int = DEFAULT_K,
        columns: Sequence[str] = (),
        n_probe: int | None = None,
        source: str = "content",
    ) -> DataFrame:
        """Return the `k` nearest entries, with `columns`, per (`id`, `source`) row of `records`."""
        queries = self.embedder.embed(records.select("id", source), source)
        hits = self._nearest(queries, k, n_probe)
        return self._described(hits, hits.columns, columns)

    def search(
        self,
        text: str,
        columns: Sequence[str] | None = None,
        k: int = DEFAULT_K,
        n_probe: int | None = None,
    ) -> DataFrame:
        """Return the top `k` entries for `text` in rank order, with `columns` (default: all)."""
        if columns is None:
            columns = drop_tombstones(self.stored).drop(*VECTOR_COLUMNS).columns
        query = self.table.spark.range(1, numPartitions=1).withColumn(
            "text", F.lit(text)
        )
        query, targets = self.embedder.embed(query, "text"), self._targets()
        if n_probe := self._effort(n_probe):
            query = pin(self.cells.probed(query, n_probe))
            probed_cells = [cell for route in query.take(1) for cell in route.blocks]
            targets = targets.filter(F.col("block").isin(probed_cells))
        else:
            targets = targets.drop("block")
        hits = nearest(query, targets, self.embedder.dimension, k)
        results = self._described(hits, ["hit_rank"], columns, _similarity_score())
        return results.orderBy("hit_rank").limit(k)

    def search_batch(
        self,
        requests: DataFrame,
        columns: Sequence[str] = (),
        filter_on: str | None = None,
    ) -> DataFrame:
        """Run exact searches for `requests` (`request_id`, `query_text`, `num_results`) in one pass.

        A null `num_results` defaults to `DEFAULT_K`. If a request has a value in the `filter_on`
        column, only entries with the same value are ranked, ignoring case and surrounding whitespace.
        """
        # Each entry goes in both the "" block, for unfiltered requests, and its value's block.
        filter_value = (
            comparable(filter_on) if filter_on else F.lit(None).cast("string")
        )
        queries = requests.select(
            F.col("request_id").alias("id"),
            "query_text",
            F.coalesce("num_results", F.lit(DEFAULT_K)).alias("k"),
            F.array(F.coalesce(filter_value, F.lit(""))).alias("blocks"),
        ).filter((F.col("k") >= 1) & F.isnotnull("query_text"))
        targets = self.entries().select(
            F.col(self.key).alias("id"),
            "vector",
            F.explode(F.array_compact(F.array(F.lit(""), filter_value))).alias("block"),
        )
        max_k = queries.agg(F.max("k")).first()[0] or 1
        queries = self.embedder.embed(queries, "query_text")
        hits = nearest(queries, targets, self.embedder.dimension, max_k)
        request_cols = [F.col("record_id").alias("request_id"), "hit_rank"]
        return self._described(hits, request_cols, columns, _similarity_score())

    def near_duplicates(
        self, threshold: float, n_probe: int | None = None
    ) -> DataFrame:
        """Return entry pairs (`id_a` < `id_b`) with a `similarity_score` of at least `threshold`.

        Identical vectors share a cell, so those pairs are found regardless of `n_probe`.
        """
        hits = self._joined(similar_pairs, self._members(), threshold, n_probe)
        # A pair may be found in either direction or both, so order its IDs before deduplicating.
        pairs = hits.select(F.least(*PAIR_KEY), F.greatest(*PAIR_KEY), "score")
        return (
            pairs.toDF("id_a", "id_b", "similarity_score")
            .filter("id_a < id_b")
            .distinct()
        )

    def probes_for(self, target_recall: float, k: int = DEFAULT_K) -> int:
        """Estimate the `n_probe` needed to reach `target_recall`.

        Ground truth comes from an exact search for a few thousand entries, sampled by key hash.
        `n_probe` doubles until the miss rate is at most half the allowed rate, which leaves a
        margin for queries that are less similar to the indexed entries. A true neighbour is found
        if and only if its cell is probed, so a single search is enough for all iterations.
        """
        n_probe, targets = self.default_probes, self._targets()
        if n_probe >= self.cells.n_cells:
            return n_probe
        n_buckets = math.ceil(targets.count() / _TRIAL_QUERIES)
        sample = pin(
            targets.filter(F.pmod(F.xxhash64("id"), n_buckets) == 0).drop("block")
        )
        hits = pin(
            self._nearest(repartition_if_small(sample), k + 1, EXACT).filter(
                "record_id != master_id"
            )
        )
        cells = targets.select("id", "block").toDF("master_id", "block")
        true_hits = pin(
            skew_join(cells, hits, ["master_id"]).withColumnRenamed("record_id", "id")
        )

        def compute_miss_rate(n_probe: int) -> float:
            with_probes = true_hits.join(self.cells.probed(sample, n_probe), "id")
            is_missed = ~F.array_contains("blocks", F.col("block"))
            return with_probes.agg(F.avg(is_missed.cast("int"))).first()[0] or 0.0

        while (
            self._effort(n_probe)
            and compute_miss_rate(n_probe) > (1 - target_recall) / 2
        ):
            n_probe *= 2
        return n_probe

    def _members(self) -> DataFrame:
        return repartition_if_small(self._targets().drop("block"))

    def _targets(self) -> DataFrame:
        return (
            self.entries()
            .select(self.key, "vector", CELL)
            .toDF("id", "vector", "block")
        )

    def _nearest(self, queries: DataFrame, k: int, n_probe: int | None) -> DataFrame:
        return self._joined(nearest, queries, k, n_probe)

    def _described(
        self,
        hits: DataFrame,
        leading_cols: Sequence[Column | str],
        columns: Sequence[str],
        *trailing_cols: Column,
    ) -> DataFrame:
        """Join the master `columns` onto `hits`, since the search itself carries only vectors."""
        if not columns:
            return hits.select(*leading_cols, *trailing_cols)
        entries = (
            self.entries()
            .select(self.key, F.struct(*columns))
            .toDF("master_id", "entry")
        )
        return skew_join(pin_if_large(hits), entries, ["master_id"]).select(
            *leading_cols, "entry.*", *trailing_cols
        )

    def _effort(self, n_probe: int | None) -> int | None:
        """Return the number of cells to probe per query, or `None` for an exact search."""
        if n_probe is not None and n_probe < 1:
            raise ValueError("n_probe must be at least 1.")
        if n_probe == EXACT or self.cells is None:
            return None
        n_probe = n_probe or self.default_probes
        return n_probe if n_probe < self.cells.n_cells else None

    def _joined(
        self,
        join_fn: Callable[..., DataFrame],
        queries: DataFrame,
        cutoff: float,
        n_probe: int | None,
    ) -> DataFrame:
        """Run the similarity join `join_fn` against the index, by cell unless the search is exact.

        `cutoff` is either k or a score threshold, depending on `join_fn`.
        """
        targets = self._targets()
        dimension = self.embedder.dimension
        if not (n_probe := self._effort(n_probe)):
            return join_fn(queries, targets.drop("block"), dimension, cutoff)
        if router := self.cells.router(n_probe):
            queries = queries.select("id", "vector")
            return join_fn(
                queries, targets, dimension, cutoff, region_of, cell_meetings, router
            )
        routes = pin(self.cells.probed(queries, n_probe, as_sets=True))
        return join_fn(routes, targets, dimension, cutoff, region_of, cell_meetings)
