"""Parse a chat model's raw replies into typed verdicts, and resolve verdicts to matches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.functions.replies import parse_json_object, reply_schema, get_typed_field
from namesake.functions.text import comparable, fingerprint
from namesake.models.chat import ChatModel
from namesake.operators.candidates import (
    PAIR_KEY,
    select_best_candidate,
    rank_candidates,
)
from namesake.operators.skew import first_per_group, aggregate_preceding, skew_join
from namesake.runtime import pin_if_large, repartition_if_small

LISTWISE = "listwise"
PAIRWISE = "pairwise"
# The only error that doesn't count as a verdict: the model was unreachable, so retry in a later run.
NO_REPLY = "no_reply"

VERDICT_FIELDS = {
    "document_id": "bigint",
    "similarity_score": "double",
    "confidence_score": "double",
    "reason": "string",
}


def parse_replies(
    calls: DataFrame, fields: Mapping[str, str] = VERDICT_FIELDS
) -> DataFrame:
    """Parse the required `fields` from each `reply`. Invalid replies get nulls and an `error`.

    The error is `no_reply`, `not_json` (not exactly one object), `bad_field` (missing, null or of
    the wrong type) or `out_of_range` (a `confidence_score` outside 0 to 1).
    """
    # Exploding a single-element array blocks predicate pushdown. Without it, each term of a
    # downstream filter would parse the reply again.
    parsed = calls.withColumn(
        "_object", F.explode(F.array(parse_json_object(F.col("reply"), fields)))
    )
    reply = F.col("_object")
    field_columns = [
        get_typed_field(reply, name, dtype).alias(name)
        for name, dtype in fields.items()
    ]
    typed = parsed.select("*", F.inline(F.array(F.struct(*field_columns))))

    error = (
        F.when(F.isnull("reply"), NO_REPLY)
        .when(F.isnull("_object"), "not_json")
        .when(F.array_contains(F.array(*map(F.isnull, fields)), True), "bad_field")
    )
    if "confidence_score" in fields:
        error = error.when(~F.col("confidence_score").between(0, 1), "out_of_range")
    return (
        typed.withColumn("error", error)
        .withColumns({name: F.when(F.isnull("error"), F.col(name)) for name in fields})
        .drop("_object")
    )


def infer_structured(
    requests: DataFrame,
    model: ChatModel,
    prompt_col: str = "prompt",
    fields: Mapping[str, str] = VERDICT_FIELDS,
) -> DataFrame:
    """Send each prompt to the model and parse the reply into typed columns with `parse_replies`."""
    return parse_replies(model.ask(requests, reply_schema(fields), prompt_col), fields)


def parse_call_log(call_log: DataFrame) -> DataFrame:
    """Deduplicate a log of model calls to one row per `call_id` and parse every reply."""
    return parse_replies(repartition_if_small(call_log, "call_id").distinct())


def first_valid_verdicts(call_log: DataFrame, mode: str) -> DataFrame:
    """Return the first valid reply per record in listwise mode, or per pair in pairwise mode."""
    group_keys = ["record_id"] if mode == LISTWISE else PAIR_KEY
    parsed = parse_replies(
        repartition_if_small(call_log.filter(F.col("judge_mode") == mode))
    )
    valid = parsed.filter(F.isnull("error")).select(
        *group_keys, "call_id", "called_at", *VERDICT_FIELDS
    )
    return first_per_group(valid, group_keys, ["call_id"])


def best_verdicts(verdicts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each record's most confident pairwise verdict on its candidates, with `n_verdicts`.

    Ties are broken by best `hit_rank`. `similarity_score` comes from the search, not the reply.
    """
    judged_candidates = rank_candidates(candidates).join(
        verdicts.select(*PAIR_KEY, "call_id", "confidence_score", "reason"),
        list(PAIR_KEY),
    )
    return select_best_candidate(
        judged_candidates,
        F.col("confidence_score"),
        "n_verdicts",
        "master_id",
        "hit_rank",
        F.col("score").alias("similarity_score"),
        "confidence_score",
        "reason",
        "call_id",
    )


def attach_match(
    verdicts: DataFrame, candidates: DataFrame, masters: DataFrame | None = None
) -> DataFrame:
    """Resolve each verdict's `document_id` to `matched_id`, `source` and the search score.

    The text comes from `masters` if given, otherwise from the candidates' `master_content`. If the
    id is not an existing master among the record's candidates, those three columns are null and
    the rest of the verdict is preserved.
    """
    selected_pairs = (
        verdicts.withColumn("master_id", F.col("document_id"))
        .drop("similarity_score")
        .join(candidates, list(PAIR_KEY), "left")
    )
    if masters is not None:
        master_texts = masters.select("id", "content").toDF(
            "master_id", "master_content"
        )
        selected_pairs = skew_join(
            selected_pairs, master_texts, ["master_id"], "left", keys_from=candidates
        )
    is_valid_match = F.isnotnull("score") & F.isnotnull("master_content")
    return with_match_columns(selected_pairs, is_valid_match)


def with_match_columns(pairs: DataFrame, is_match: Column) -> DataFrame:
    """Add `matched_id`, `source` and `similarity_score`, which are null unless `is_match` holds."""
    column_map = {
        "matched_id": "master_id",
        "source": "master_content",
        "similarity_score": "score",
    }
    return pairs.withColumns(
        {name: F.when(is_match, F.col(source)) for name, source in column_map.items()}
    )


def propagate_to_duplicates(
    records: DataFrame, verdicts: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Propagate the earliest verdict to records with equal attributes, ignoring case and padding.

    `group_id` is a group's lowest `record_id`. That record is flagged `needs_call` if no record in
    the group has a verdict.
    """
    fingerprints = repartition_if_small(records).select(
        "record_id", fingerprint(F.array(*map(comparable, attributes))).alias("_twins")
    )
    verdict = F.struct("call_id", "document_id", "confidence_score").alias("verdict")
    groups = (
        fingerprints.join(verdicts.select("record_id", verdict), "record_id", "left")
        .groupBy("_twins")
        .agg(F.min("record_id").alias("group_id"), F.min("verdict").alias("verdict"))
    )
    needs_call = F.isnull("verdict") & (F.col("record_id") == F.col("group_id"))
    return skew_join(fingerprints, groups, ["_twins"]).select(
        "record_id", "group_id", "verdict.*", needs_call.alias("needs_call")
    )


def stale_verdicts(verdicts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the listwise verdicts whose matched master was changed or deleted after the call.

    A join would pair every verdict with every change for a hot key. Instead, both are unioned and
    sorted newest first per master, and each verdict aggregates the changes sorted before it.
    """
    calls = verdicts.select(
        F.col("document_id").alias("matched_id"),
        F.col("called_at").alias("at"),
        "record_id",
    )
    commits = changes.select(
        F.col("id").alias("matched_id"),
        F.col("committed_at").alias("at"),
        F.struct("commit_version", "change_type").alias("change"),
    ).distinct()
    timeline = aggregate_preceding(
        pin_if_large(calls.unionByName(commits, allowMissingColumns=True)),
        ["matched_id"],
        [F.desc("at"), F.asc_nulls_first("change"), "record_id"],
        n_changes=(F.sum, F.isnotnull("change").cast("int")),
        last=(F.max, F.col("change")),
    )
    status = F.when(F.col("last.change_type") == "delete", "deleted").otherwise(
        "changed"
    )
    return timeline.filter(F.isnull("change") & (F.col("n_changes") > 0)).select(
        "record_id",
        "matched_id",
        "n_changes",
        F.col("last.commit_version").alias("last_version"),
        status.alias("status"),
    )
