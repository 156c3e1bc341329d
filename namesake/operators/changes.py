"""Change feeds: rows of (key, `commit_version`, `change_type`, attributes).

A `delete` removes its key, and any other type sets the key's attributes. Only versions decide which
change is newer, so late, repeated and replayed rows do no harm.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.operators.skew import first_per_group, fold_preceding, lookup
from namesake.runtime import pin_if_large

# What a stored table remembers of the feed: the version that last set each row (null if none has),
# and whether that was a delete. The tombstone keeps an older change from reviving the row.
FEED_VERSION = "_feed_version"
DELETED = "_deleted"


class Revision(NamedTuple):
    """The distinct rows of an edited table, by the state of their key."""

    keyed: DataFrame
    keyless: DataFrame
    conflicting: DataFrame


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def untouched_by_feed(rows: DataFrame) -> DataFrame:
    """The rows as a stored table holds them before any change."""
    return rows.withColumns(
        {FEED_VERSION: F.lit(None).cast("bigint"), DELETED: F.lit(False)}
    )


def live_rows(stored: DataFrame, with_version: bool = False) -> DataFrame:
    """A stored table without tombstones; on request with `commit_version`, 0 where unchanged."""
    live = stored.filter(~F.col(DELETED))
    if with_version:
        live = live.withColumn("commit_version", F.zeroifnull(FEED_VERSION))
    return live.drop(FEED_VERSION, DELETED)


def latest_changes(changes: DataFrame, key: str = "id") -> DataFrame:
    return first_per_group(changes, [key], [F.desc("commit_version")])


def unseen_changes(changes: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Each key's last change, if it is newer than what `stored` has, in the stored form."""
    is_newer = F.isnull(FEED_VERSION) | (F.col("commit_version") > F.col(FEED_VERSION))
    unseen = (
        latest_changes(changes, key)
        .join(stored.select(key, FEED_VERSION).dropna(), key, "left")
        .filter(is_newer)
        .withColumns({FEED_VERSION: F.col("commit_version"), DELETED: is_delete()})
    )
    return unseen.select(*(name for name in stored.columns if name in unseen.columns))


def split_revision(revision: DataFrame, key: str = "id") -> Revision:
    """Sort out a hand-edited table. A key is in conflict if its rows differ from each other."""
    rows = pin_if_large(revision.distinct())
    keyed = rows.filter(F.isnotnull(key))
    variants = keyed.groupBy(key).agg(F.count("*").alias("_variants"))
    conflicts = pin_if_large(variants.filter(F.col("_variants") > 1).select(key))
    return Revision(
        keyed=lookup(keyed, conflicts, [key], "left_anti"),
        keyless=rows.filter(F.isnull(key)).drop(key),
        conflicting=lookup(keyed, conflicts, [key], "left_semi"),
    )


def table_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """The inserts, updates and deletes that turn `old` into `new`. Both need a sound key.

    Values compare exactly, with null equal to null. A change has the new values, or the old ones
    for a delete, and an update names its `changed_columns`.
    """
    attributes = [name for name in new.columns if name != key]
    before, after = F.col("before"), F.col("after")
    sides = old.select(key, F.struct(*attributes).alias("before")).join(
        new.select(key, F.struct(*attributes).alias("after")), key, "full"
    )
    kind = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    differing = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in attributes
    ]
    return sides.filter(~before.eqNullSafe(after)).select(
        key,
        kind.alias("change_type"),
        F.when(kind == "update", F.concat_ws(",", *differing)).alias("changed_columns"),
        *(F.coalesce(after, before)[name].alias(name) for name in attributes),
    )


def row_history(
    initial: DataFrame, changes: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Every state of every row, from `valid_from` up to but not including `valid_to`.

    `initial` is version 0. A current state has a null `valid_to`.
    """
    changes = pin_if_large(
        changes.filter(F.col("commit_version") > 0)
        .select(key, "commit_version", is_delete().alias(DELETED), *columns)
        .distinct()
    )
    step = F.struct("commit_version", DELETED)
    later_states = fold_preceding(
        changes, [key], [F.desc("commit_version")], _next=(F.min, step)
    )
    first_steps = changes.groupBy(key).agg(F.min(step).alias("_next"))
    first_states = initial.select(key, F.lit(0).alias("commit_version"), *columns).join(
        first_steps, key, "left"
    )
    return first_states.unionByName(
        later_states.filter(~F.col(DELETED)).drop(DELETED)
    ).select(
        key,
        F.col("commit_version").alias("valid_from"),
        F.col("_next.commit_version").alias("valid_to"),
        F.coalesce(F.col("_next")[DELETED], F.lit(False)).alias("ended_by_delete"),
        *columns,
    )
