"""Merge duplicate master records and track the mapping from retired ids to surviving ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.operators.duplicates import build_golden_records, duplicate_groups
from namesake.operators.skew import skew_join
from namesake.plans.master import MasterTable
from namesake.runtime import pin, scratch_scope
from namesake.sources.tables import VersionedTable


def merge_duplicates(
    master: MasterTable,
    retired_table: VersionedTable,
    blocking_key: Column,
    threshold: float,
) -> None:
    """Merge each of the master's `duplicate_groups` into a golden record under the survivor's key.

    `retired_table` maps every `retired_id` so far to its `survivor_id`. It is written first, so a
    failure between the two writes leaves every id traceable, and a rerun completes the merge.
    """
    with scratch_scope(master.spark):
        rows = master.read().withColumnRenamed(master.key, "id")
        groups = duplicate_groups(rows, master.attributes, blocking_key, threshold)
        members = pin(
            rows.join(groups.filter("group_size > 1").select("id", "survivor_id"), "id")
        )
        retired_ids = members.filter("id != survivor_id").select("id", "survivor_id")
        retired_table.replace(
            _merge_retired_mappings(
                retired_ids.withColumnRenamed("id", "retired_id"), retired_table
            )
        )
        survivors = build_golden_records(members, master.attributes)
        master.edit(
            *(df.withColumnRenamed("id", master.key) for df in (survivors, retired_ids))
        )


def _merge_retired_mappings(
    new_mappings: DataFrame, retired_table: VersionedTable
) -> DataFrame:
    """Merge new and stored mappings, remapping ids whose survivor has itself been retired."""
    if not retired_table.exists():
        return new_mappings
    existing = retired_table.read().join(new_mappings, "retired_id", "left_anti")
    remapped = skew_join(
        existing, new_mappings.toDF("survivor_id", "successor"), ["survivor_id"], "left"
    )
    return new_mappings.union(
        remapped.select("retired_id", F.coalesce("successor", "survivor_id"))
    )
