"""Maintenance jobs that update, enrich and deduplicate the master table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.functions.text import build_content, normalize_postal_code
from namesake.jobs.inputs import JobInputs, with_vector_stats
from namesake.operators import changes
from namesake.operators.duplicates import duplicate_groups
from namesake.operators.keys import check_primary_key
from namesake.operators.matches import (
    DEFAULT_THRESHOLDS,
    propose_values,
    unmatched_entities,
)
from namesake.operators.skew import skew_join
from namesake.plans.merges import merge_duplicates
from namesake.plans.settings import DEFAULT_MASTER_TABLE
from namesake.sources.datasets import ATTRIBUTES
from namesake.sources.tables import VersionedTable

log = logging.getLogger(__name__)

# Deduplication key: unmatched records that agree on these columns are treated as one company.
_FIRM_IDENTITY = ("company_name", "city")


def table_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the inserts, updates and deletes between the master table and its revision.

    Null and conflicting keys are excluded from the diff and written to a report table.
    """
    inputs = JobInputs(spark, data_dir, work_dir)
    revision = inputs.table("master_revision")
    report = VersionedTable(spark, inputs.folder("key_problems"))
    report.replace(check_primary_key(revision).filter(F.col("problem") != "repeated"))
    if n_invalid_keys := report.read().count():
        log.warning(
            "%d null or conflicting keys are listed in %s.", n_invalid_keys, report.path
        )

    def drop_invalid_keys(df: DataFrame) -> DataFrame:
        rows_with_id = df.filter(F.isnotnull("id"))
        return skew_join(rows_with_id, report.read().select("id"), ["id"], "left_anti")

    diff = changes.diff_tables(
        drop_invalid_keys(inputs.table("master_records")),
        drop_invalid_keys(revision).distinct(),
    )
    return diff.select(
        "id",
        "change_type",
        "changed_columns",
        build_content(ATTRIBUTES).alias("content"),
    )


def apply_master_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the master table, handling late-arriving and duplicate rows."""
    inputs = JobInputs(spark, data_dir, work_dir)
    master = inputs.master_table()
    master.merge_changes(inputs.table("master_changes"))
    return master.read(with_version=True)


def upsert_master_revision(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the revision into the master, generating missing IDs and quarantining conflicts."""
    inputs = JobInputs(spark, data_dir, work_dir)
    master = inputs.master_table()
    upserted = master.upsert_revision(
        inputs.table("master_revision"), inputs.folder("quarantine/revision")
    )
    given_id = F.when(F.isnull("outcome"), F.col("id")).otherwise(F.col("given_id"))
    joined = master.read().join(upserted, "id", "left")
    outcome = F.coalesce("outcome", F.lit("kept"))
    return joined.select(
        "id", given_id.alias("given_id"), outcome.alias("outcome"), "content"
    )


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each master row's history with version ranges (SCD Type 2) to audit past matches."""
    inputs = JobInputs(spark, data_dir)
    return changes.build_row_history(
        inputs.with_content("master_records"),
        inputs.with_content("master_changes"),
        ["content"],
    )


def promote_unmatched(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the companies that have no good match and append them to the master table."""
    inputs = JobInputs(spark, data_dir, work_dir)
    master = inputs.master_table()
    new_entities = unmatched_entities(
        inputs.table("incoming_records"), inputs.rated(), ATTRIBUTES, _FIRM_IDENTITY
    )
    master.append_once(new_entities, _FIRM_IDENTITY, marker="record_id")
    promoted = master.read().filter(F.isnotnull("record_id"))
    return promoted.select("record_id", "id", "n_records", *ATTRIBUTES)


def enrich_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose values for blank master attributes from high-confidence matches."""
    matches = JobInputs(spark, data_dir).matches()
    confident_matches = matches.filter(
        F.col("confidence_score") >= DEFAULT_THRESHOLDS.confident
    )
    return propose_values(confident_matches, ATTRIBUTES)


def master_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: float = 0.9,
    n_probe: int | None = None,
) -> DataFrame:
    """Find near-duplicate pairs of master rows, which could match the same incoming records."""
    index = JobInputs(spark, data_dir, work_dir).master_index(approximate=True)
    return index.open().near_duplicates(threshold, n_probe)


def master_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group duplicate master rows, blocking on postal code, and select one survivor per group."""
    master = JobInputs(spark, data_dir).table("master_records")
    return duplicate_groups(
        master, ATTRIBUTES, normalize_postal_code("postal_code"), threshold
    )


def merge_master_duplicates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Merge each duplicate group in the master table into one row and sync the index."""
    inputs = JobInputs(spark, data_dir, work_dir)
    master = inputs.master_table(inputs.master_table().name or DEFAULT_MASTER_TABLE)
    index = inputs.master_index()
    retired_table = VersionedTable(spark, inputs.folder("retired_ids"))
    merge_duplicates(
        master, retired_table, normalize_postal_code("postal_code"), threshold
    )
    index.provision(master)

    by_survivor = retired_table.read().groupBy(F.col("survivor_id").alias("id"))
    retired_id_lists = by_survivor.agg(
        F.sort_array(F.collect_list("retired_id")).alias("ids")
    )
    norms = with_vector_stats(index.open().entries(), index.embedder).select(
        "id", "sq_norm"
    )
    retired_ids = F.coalesce("ids", F.array()).alias("retired_ids")
    merged = master.read().join(retired_id_lists, "id", "left").join(norms, "id")
    return merged.select("id", *ATTRIBUTES, "content", retired_ids, "sq_norm")
