"""Incremental updates to the master table and its index."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from namesake.plans.master import MasterTable
from namesake.runtime import pin
from namesake.sources.csv_files import number_lines
from namesake.sources.deliveries import Delivery
from namesake.sources.tables import VersionedTable
from namesake.streaming.runs import Batch, run_available


def ingest_master(
    lines: DataFrame,
    attributes: Sequence[str],
    master: MasterTable,
    quarantine: VersionedTable,
    checkpoint: str,
) -> None:
    """Append valid lines from incoming CSV files to `master` and invalid ones to `quarantine`.

    `lines` must stream whole files, either as `raw_lines` of a directory or with a `line_no` column.
    """

    def process_batch(batch: Batch) -> None:
        if batch.is_in(master.storage):
            return
        numbered_lines = (
            pin(batch.rows) if "line_no" in lines.columns else number_lines(batch.rows)
        )
        delivery = Delivery(numbered_lines, attributes)
        batch.append_once(quarantine, delivery.problems())
        if master.storage.exists():
            master.append(delivery.table(), **batch.receipt)
        else:
            master.load(delivery.table(), attributes, **batch.receipt)

    run_available(lines, checkpoint, process_batch)


def apply_change_feed(
    feed: DataFrame, apply: Callable[[DataFrame], None], checkpoint: str
) -> None:
    """Pass each change feed micro-batch to `apply`: an index's `sync` or a table's `merge_changes`.

    Both track row versions, so replaying a batch is idempotent.
    """
    run_available(feed, checkpoint, lambda batch: apply(batch.rows))
