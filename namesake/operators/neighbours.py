"""Cosine similarity joins.

Both inputs have `id` and `vector` columns. If the masters have a `block` column, a record is
compared only with masters in its `blocks`, or in the blocks assigned by a `router`. Output rows are
(`record_id`, `master_id`, `score`), with the score rounded to six decimal places. Zero vectors are
excluded.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesake.models.embedders import DEFAULT_EMBEDDER, Embedder
from namesake.operators.candidates import retrieval_order
from namesake.operators.cosine import CosineTile, no_scores
from namesake.operators.skew import top_per_group
from namesake.operators.tiles import (
    Locality,
    BlockMatcher,
    Router,
    compare_in_blocks,
    meetings,
)

DEFAULT_K = 3


def nearest(
    records: DataFrame,
    masters: DataFrame,
    dimension: int,
    k: int = DEFAULT_K,
    locality: Locality = F.xxhash64,
    meet: BlockMatcher = meetings,
    router: Router | None = None,
) -> DataFrame:
    """Return the `k` most similar masters for each record, with a 1-based `hit_rank`.

    Ties are broken by lowest master id. An optional `k` column lowers the limit per record.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    record_k = F.least("k", F.lit(k)) if "k" in records.columns else F.lit(k)

    def prune_duplicates(targets: DataFrame) -> DataFrame:
        """Keep the `k` lowest ids per block and vector. Duplicates tie, so the rest cannot rank."""
        return top_per_group(
            targets, ["block", "vector"], ["target_id"], k, "copy"
        ).drop("copy")

    def merge_top_k(hits: DataFrame) -> DataFrame:
        ranked = top_per_group(hits, ["record_id"], retrieval_order(), k, "hit_rank")
        return ranked.filter(F.col("hit_rank") <= F.col("k"))

    return compare_in_blocks(
        *_prepare_queries_and_targets(
            records, masters, router, record_k.cast("int").alias("k")
        ),
        lambda tile: CosineTile(tile, dimension, meet).nearest,
        _hits_schema(records, masters).add("hit_rank", "integer").add("k", "integer"),
        row_bytes=4 * dimension,
        thin=prune_duplicates,
        merge=merge_top_k,
        locality=locality,
        router=router,
        notes=functools.partial(no_scores, k=k),
    ).drop("k")


def similar_pairs(
    records: DataFrame,
    masters: DataFrame,
    dimension: int,
    threshold: float,
    locality: Locality = F.xxhash64,
    meet: BlockMatcher = meetings,
    router: Router | None = None,
) -> DataFrame:
    """Return all record-master pairs with a score of at least `threshold`."""
    return compare_in_blocks(
        *_prepare_queries_and_targets(records, masters, router),
        lambda tile: functools.partial(
            CosineTile(tile, dimension, meet).at_least, threshold=threshold
        ),
        _hits_schema(records, masters),
        row_bytes=4 * dimension,
        locality=locality,
        router=router,
    )


def knn_join(
    records: DataFrame,
    masters: DataFrame,
    k: int = DEFAULT_K,
    embedder: Embedder = DEFAULT_EMBEDDER,
    source: str = "content",
    block: Column | None = None,
) -> DataFrame:
    """Embed `source` on both sides and run an exact k-NN join without a stored index.

    `block` is an optional blocking key evaluated on both sides: only rows with the same non-null
    key are compared. Without it, the compute cost grows with the product of the two row counts.
    """
    if block is None:
        records = records.select("id", source)
        masters = masters.select("id", source)
    else:
        has_block = block.isNotNull()
        records = records.filter(has_block).select(
            "id", source, F.array(block).alias("blocks")
        )
        masters = masters.filter(has_block).select("id", source, block.alias("block"))
    records = embedder.embed(records, source)
    masters = embedder.embed(masters, source)
    return nearest(records, masters, embedder.dimension, k)


def _prepare_queries_and_targets(
    records: DataFrame, masters: DataFrame, router: Router | None, *extra: Column
) -> tuple[DataFrame, DataFrame]:
    if "block" not in masters.columns:
        records = records.withColumn("blocks", F.array(F.lit(0)))
        masters = masters.withColumn("block", F.lit(0))
    block_columns = [] if router else ["blocks"]
    return (
        records.select(F.col("id").alias("query_id"), *block_columns, "vector", *extra),
        masters.select(F.col("id").alias("target_id"), "block", "vector"),
    )


def _hits_schema(records: DataFrame, masters: DataFrame) -> StructType:
    return (
        StructType()
        .add("record_id", records.schema["id"].dataType)
        .add("master_id", masters.schema["id"].dataType)
        .add("score", "double")
    )
