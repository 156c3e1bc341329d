"""Streaming consumers of the chat model call log."""

import functools
import operator
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.functions.times import utc_hour
from namesake.operators.candidates import PAIR_KEY, deduplicate_candidates
from namesake.operators.skew import first_per_group, skew_join
from namesake.operators.verdicts import (
    PAIRWISE,
    best_verdicts,
    parse_replies,
    first_valid_verdicts,
)
from namesake.runtime import pin, pin_if_large, repartition_if_small
from namesake.sources.tables import VersionedTable
from namesake.streaming.runs import Batch, run_available

# A batch's record IDs are bucketed into at most about 2**_RANGE_BITS ranges.
_RANGE_BITS = 5


def _build_record_filter(batch_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the record IDs in `batch_df`.

    The IDs are first summarized as a few range predicates. These are pushed down to the scan, so a
    table sorted by `record_id` can skip all files and pages outside the ranges.
    """
    record_id = F.col("record_id")
    ids = batch_df.select("record_id").distinct()
    min_id, max_id = ids.agg(F.min(record_id), F.max(record_id)).first()
    shift = max(((max_id or 0) - (min_id or 0)).bit_length() - _RANGE_BITS, 0)
    ranges = (
        ids.groupBy(F.shiftright(record_id, shift))
        .agg(F.min(record_id), F.max(record_id))
        .collect()
    )
    in_ranges = functools.reduce(
        operator.or_, (record_id.between(*r[1:]) for r in ranges), F.lit(False)
    )
    return lambda df: skew_join(df.filter(in_ranges), ids, ["record_id"], "left_semi")


class BestMatches:
    """Maintains the highest-confidence pairwise verdict for each record, stored at `path`."""

    def __init__(self, spark: SparkSession, path: str, candidates: DataFrame):
        self.path = path
        self.candidates = candidates
        # A late reply can lower the confidence of a pair's verdict, so keep verdicts for all pairs.
        self.verdicts = VersionedTable(spark, f"{path}/verdicts", PAIR_KEY)
        self.best = VersionedTable(spark, f"{path}/best", ["record_id"])

    def update(self, calls: DataFrame) -> None:
        pairwise_calls = calls.filter(F.col("judge_mode") == PAIRWISE)
        run_available(pairwise_calls, f"{self.path}/checkpoint", self._store)

    def read(self) -> DataFrame:
        return self.best.read()

    def _store(self, batch: Batch) -> None:
        """Upsert verdicts. Keeping the lowest `call_id` is idempotent, so replays need no check."""
        verdicts = pin(first_valid_verdicts(batch.rows, PAIRWISE))
        filter_to_batch = _build_record_filter(verdicts)
        if self.verdicts.exists():
            existing_df = filter_to_batch(self.verdicts.read())
            verdicts = pin(
                first_per_group(
                    verdicts.unionByName(existing_df), PAIR_KEY, ["call_id"]
                )
            )
        self.verdicts.upsert(verdicts.orderBy(*PAIR_KEY))
        candidates = deduplicate_candidates(filter_to_batch(self.candidates))
        self.best.upsert(best_verdicts(verdicts, candidates))


def monitor_reply_health(
    calls: DataFrame, metrics_table: VersionedTable, checkpoint: str
) -> None:
    """Upsert hourly call metrics into `metrics_table`, keyed by `model_name` and `hour_start`."""
    metrics = (
        parse_replies(calls.dropDuplicates(["call_id"]))
        .groupBy("model_name", utc_hour("called_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(F.col("error") == "no_reply").alias("n_failed"),
            F.count_if(F.col("error") != "no_reply").alias("n_invalid"),
            F.avg("confidence_score").alias("mean_confidence"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
    run_available(
        metrics,
        checkpoint,
        lambda batch: metrics_table.upsert(pin(batch.rows)),
        "update",
    )


class UnansweredQueue:
    """Tracks records with no valid reply within `timeout` of arrival, stored at `path`.

    A reply may be read any time before or after its record. A stream-stream outer join would need a
    watermark and drop late rows, so both sides are stored and each batch recomputes its own records.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(hours=1)
    ):
        self.path = path
        self.patience = timeout
        self.events = VersionedTable(spark, f"{path}/events")
        self.status = VersionedTable(spark, f"{path}/status", ["record_id"])

    def update(self, records: DataFrame, calls: DataFrame) -> None:
        replies = calls.select("record_id", "call_id", "called_at", "reply")
        arrivals = records.select("record_id", "received_at")
        events = arrivals.unionByName(replies, allowMissingColumns=True)
        run_available(events, f"{self.path}/checkpoint", self._store)

    def read(self) -> DataFrame:
        return self.status.read().filter(~F.col("answered")).drop("answered")

    def _store(self, batch: Batch) -> None:
        parsed = parse_replies(repartition_if_small(batch.rows)).withColumn(
            "is_valid", F.isnull("error")
        )
        new_events = pin(parsed.select(*batch.rows.drop("reply").columns, "is_valid"))
        batch.append_once(self.events, new_events.orderBy("record_id", "call_id"))
        events = pin_if_large(_build_record_filter(new_events)(self.events.read()))

        deadline = F.timestamp_micros(
            F.unix_micros("received_at") + self.patience // timedelta(microseconds=1)
        )
        reply_windows = events.filter(F.isnull("call_id")).select(
            "record_id", "received_at", deadline.alias("deadline")
        )
        calls = events.filter(F.isnotnull("call_id")).drop("received_at").distinct()
        on_time_stats = (
            skew_join(calls, reply_windows, ["record_id"])
            .filter(F.col("called_at").between(F.col("received_at"), F.col("deadline")))
            .groupBy("record_id")
            .agg(F.count("*").alias("n_calls"), F.bool_or("is_valid").alias("answered"))
        )
        status = reply_windows.drop("received_at").join(
            on_time_stats, "record_id", "left"
        )
        self.status.upsert(status.fillna({"n_calls": 0, "answered": False}))
