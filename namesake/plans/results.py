"""Persisted match results, with resumable runs and incremental refresh on master changes."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.operators.candidates import join_documents
from namesake.operators.changes import is_delete, latest_changes
from namesake.operators.judges import (
    DEFAULT_JUDGE,
    MATCH_COLUMNS,
    Judge,
    judge_candidates,
)
from namesake.operators.neighbours import DEFAULT_K, knn_join
from namesake.operators.skew import skew_join
from namesake.operators.verdicts import LISTWISE, NO_REPLY, PAIRWISE, attach_match
from namesake.runtime import pin, pin_if_large, pin_in_parts, scratch_scope
from namesake.sources.tables import VersionedTable

_RECORDS_PER_PARTITION = 1 << 15


class ResumableRun:
    """A listwise matching run that commits its results, one per record, to `path` in batches."""

    def __init__(
        self, spark: SparkSession, path: str, records_per_commit: int = 500_000
    ):
        self.results = VersionedTable(spark, path)
        self.records_per_commit = records_per_commit

    def finish(
        self,
        records: DataFrame,
        masters: DataFrame,
        candidates: DataFrame,
        verdicts: DataFrame,
        judge: Judge = DEFAULT_JUDGE,
    ) -> DataFrame:
        """Write a result for every pending record and return all results.

        The `origin` column is `kept` for results reused from `verdicts`, `judged` for newly judged
        records, and `none` for records without candidates. If the judge was unreachable, the record
        is returned as `open` and is not persisted, so the next run retries it.
        """
        all_ids = records.select(F.col("id").alias("record_id"))
        with scratch_scope(self.results.spark):
            pending_ids = all_ids
            if self.results.exists():
                pending_ids = pending_ids.join(
                    self.results.read(), "record_id", "left_anti"
                )
            pending_ids = pin_if_large(pending_ids)
            n_pending = pending_ids.count()
            if n_pending or not self.results.exists():
                existing_verdicts = pin(
                    verdicts.join(pending_ids, "record_id", "left_semi")
                )
                self._keep(existing_verdicts, masters, candidates)
                unjudged_ids = pending_ids.join(
                    existing_verdicts, "record_id", "left_anti"
                )
                unjudged_pairs = pin_if_large(
                    skew_join(candidates, unjudged_ids, ["record_id"], "left_semi")
                )
                n_commits = math.ceil(n_pending / self.records_per_commit)
                for ids, pairs in self._in_commits(
                    unjudged_ids, unjudged_pairs, records, masters, n_commits
                ):
                    self._judge(ids, pairs, judge)
        return all_ids.join(self.results.read(), "record_id", "left").fillna(
            "open", "origin"
        )

    def _keep(
        self, verdicts: DataFrame, masters: DataFrame, candidates: DataFrame
    ) -> None:
        reused = attach_match(verdicts, candidates, masters)
        reused = reused.withColumns(
            {"error": F.lit(None).cast("string"), "origin": F.lit("kept")}
        )
        self.results.append(reused.select("record_id", *MATCH_COLUMNS, "origin"))

    def _in_commits(
        self,
        ids: DataFrame,
        candidates: DataFrame,
        records: DataFrame,
        masters: DataFrame,
        n: int,
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Split IDs and pairs into `n` commit batches without reshuffling the wide joined rows."""
        n_partitions = n * math.ceil(self.records_per_commit / _RECORDS_PER_PARTITION)
        if n > 1:
            ids = ids.repartition(n_partitions, "record_id")
            records = records.repartition(n_partitions, "id")
        ids_and_pairs = ids, join_documents(candidates, records, masters)
        return zip(
            *(pin_in_parts(df, "record_id", n, n_partitions) for df in ids_and_pairs)
        )

    def _judge(self, ids: DataFrame, pairs: DataFrame, judge: Judge) -> None:
        matches = judge_candidates(pairs, LISTWISE, judge).withColumn(
            "origin", F.lit("judged")
        )
        results = ids.join(matches, "record_id", "left").fillna("none", "origin")
        self.results.append(results.filter(~F.equal_null("error", F.lit(NO_REPLY))))


class BlockedMatches:
    """Pairwise matches stored at `path`. `block` is the documents' blocking key expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        block: Column,
        judge: Judge = DEFAULT_JUDGE,
    ):
        self.results = VersionedTable(spark, path, ["record_id"])
        self.block = block
        self.judge = judge

    def resolve(self, records: DataFrame, masters: DataFrame) -> None:
        """Match every record and overwrite the stored results."""
        with scratch_scope(self.results.spark):
            self.results.replace(self._matches(records, masters))

    def refresh(
        self, records: DataFrame, masters: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Update the results from a change feed of master documents and return changed matches.

        `masters` is the snapshot that the stored results were computed from. Affected records are
        found by searching only the changed masters: a record is resolved again if a changed master
        was one of its candidates, or now scores at least as high as its lowest-scoring candidate.
        """
        previous_version = self.results.latest()
        with scratch_scope(self.results.spark):
            latest = pin(latest_changes(changes))
            old = masters.join(latest, "id", "left_semi")
            new = latest.filter(~is_delete()).select(*masters.columns)
            affected = self._affected(
                records, pin(old.subtract(new)), pin(new.subtract(old))
            )
            affected = pin(records.join(affected, "id", "left_semi"))
            current_masters = masters.join(latest, "id", "left_anti").unionByName(new)
            candidate_masters = pin_if_large(
                self._in_blocks_of(affected, current_masters)
            )
            self.results.upsert(self._matches(affected, candidate_masters))
        return _changed_matches(
            self.results.read(previous_version),
            self.results.read(written_after=previous_version.number),
        )

    def _affected(
        self, records: DataFrame, removed: DataFrame, added: DataFrame
    ) -> DataFrame:
        block_records = self._in_blocks_of(added, records)
        stored = self.results.read()
        stored_candidates = stored.select(
            "record_id", F.explode("candidate_ids").alias("id")
        )
        new_hits = knn_join(block_records, added, k=1, block=self.block).join(
            stored, "record_id"
        )
        added_candidates = new_hits.filter(
            F.isnull("least_score") | (F.col("score") >= F.col("least_score"))
        )
        removed_candidates = skew_join(
            stored_candidates, removed[["id"]], ["id"], "left_semi"
        )
        return (
            removed_candidates[["record_id"]]
            .union(added_candidates[["record_id"]])
            .toDF("id")
        )

    def _in_blocks_of(
        self, reference_docs: DataFrame, documents: DataFrame
    ) -> DataFrame:
        blocks = pin(reference_docs.select(self.block.alias("_block")).distinct())
        filtered = skew_join(
            documents.withColumn("_block", self.block), blocks, ["_block"], "left_semi"
        )
        return filtered.drop("_block")

    def _matches(self, records: DataFrame, masters: DataFrame) -> DataFrame:
        """Return matches with their `candidate_ids` and, for full top-k lists, `least_score`."""
        hits = pin(knn_join(records, masters, block=self.block).drop("hit_rank"))
        candidate_lists = hits.groupBy("record_id").agg(
            F.collect_list("master_id").alias("candidate_ids"),
            F.when(F.count("*") == DEFAULT_K, F.min("score")).alias("least_score"),
        )
        matches = judge_candidates(
            join_documents(hits, records, masters), PAIRWISE, self.judge
        )
        all_ids = records.select(F.col("id").alias("record_id"))
        return all_ids.join(
            matches.join(candidate_lists, "record_id"), "record_id", "left"
        )


def _changed_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    columns = ("record_id", "matched_id", "confidence_score")
    old = old.select(*columns).toDF("record_id", "old_id", "old_confidence")
    new = new.select(*columns).toDF("record_id", "new_id", "new_confidence")
    unchanged = F.equal_null("old_id", "new_id") & F.equal_null(
        "old_confidence", "new_confidence"
    )
    changed = old.join(new, "record_id").filter(~unchanged)
    return changed.select(
        "record_id", "old_id", "new_id", "old_confidence", "new_confidence"
    )
