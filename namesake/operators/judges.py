"""Judges select each record's match from its candidates.

They take the output of `join_documents`. A match has the columns `record_id` and `MATCH_COLUMNS`,
where `source` is the master record's content and `similarity_score` is the retrieval score. A
candidate is selected however low it scores, so callers should filter on `confidence_score`.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.functions import prompts
from namesake.functions.scores import round_score
from namesake.models.chat import ChatModel
from namesake.operators.agreement import with_agreement
from namesake.operators.candidates import (
    PAIR_KEY,
    collect_in_retrieval_order,
    retrieval_order,
)
from namesake.operators.skew import first_per_group
from namesake.operators.verdicts import (
    LISTWISE,
    NO_REPLY,
    PAIRWISE,
    attach_match,
    infer_structured,
    with_match_columns,
)
from namesake.runtime import pin

MATCH_COLUMNS = (
    "matched_id",
    "source",
    "similarity_score",
    "confidence_score",
    "reason",
    "error",
)


class Judge(Protocol):
    """`name` identifies the judge and its settings; changing it invalidates stored results."""

    name: str

    def rate(self, pairs: DataFrame) -> DataFrame:
        """Score each pair independently, adding `confidence_score`, `reason` and `error`."""

    def pick(self, pairs: DataFrame) -> DataFrame:
        """Evaluate each record's candidates together and return one match per record."""


def confidence_order() -> list[Column]:
    return [F.desc_nulls_last("confidence_score"), *retrieval_order()]


def combined_score() -> Column:
    """Return the built-in judge's listwise ranking score: confidence plus retrieval score."""
    return round_score(F.col("confidence_score") + F.col("score"))


def best_match(scored_pairs: DataFrame) -> DataFrame:
    """Select each record's highest-confidence pair as its match, breaking ties by retrieval order.

    A record stays unmatched while any of its pairs has no reply, since that pair might be the best.
    """
    return _select_top_matches(
        scored_pairs,
        [F.desc(F.equal_null("error", F.lit(NO_REPLY))), *confidence_order()],
    )


def listwise_prompts(
    pairs: DataFrame, template: str = prompts.LISTWISE_TEMPLATE
) -> DataFrame:
    """Build one `context` and `prompt` per record, containing the record and all its candidates."""
    section = prompts.candidate_section("master_id", "score", "master_metadata")
    sections = collect_in_retrieval_order(section)
    return (
        pairs.groupBy("record_id")
        .agg(prompts.listwise_context(F.first("metadata"), sections).alias("context"))
        .withColumn("prompt", prompts.fill_template(template, "context"))
    )


def pairwise_prompts(
    pairs: DataFrame, template: str = prompts.PAIRWISE_TEMPLATE
) -> DataFrame:
    """Add a `context` and `prompt` to each pair, containing both records."""
    context = prompts.pairwise_context(
        "master_id", "score", "metadata", "master_metadata"
    )
    return pairs.withColumn("context", context).withColumn(
        "prompt", prompts.fill_template(template, "context")
    )


@dataclass(frozen=True)
class AgreementJudge:
    """The built-in judge, which uses field agreement as the confidence score.

    `renamed` maps master attributes to incoming column names where the two differ.
    """

    renamed: Mapping[str, str] | None = None

    @property
    def name(self) -> str:
        return (
            f"agreement{sorted(self.renamed.items())}" if self.renamed else "agreement"
        )

    def rate(self, pairs: DataFrame) -> DataFrame:
        equal_fields = F.col("equal_fields")
        reason = F.when(equal_fields == "", "No attribute is equal.").otherwise(
            F.concat(F.lit("Equal: "), equal_fields, F.lit("."))
        )
        return with_agreement(pairs, self.renamed).withColumns(
            {
                "confidence_score": F.col("agreement"),
                "reason": reason,
                "error": F.lit(None).cast("string"),
            }
        )

    def pick(self, pairs: DataFrame) -> DataFrame:
        return _select_top_matches(
            self.rate(pairs), [combined_score().desc(), *retrieval_order()]
        )


@dataclass(frozen=True)
class ChatJudge:
    """A judge that calls a chat model once per record (listwise) or once per pair (pairwise)."""

    model: ChatModel
    listwise_template: str = prompts.LISTWISE_TEMPLATE
    pairwise_template: str = prompts.PAIRWISE_TEMPLATE

    @property
    def name(self) -> str:
        template_hash = zlib.crc32(
            (self.listwise_template + self.pairwise_template).encode()
        )
        return f"{self.model.name}-{template_hash:08x}"

    def rate(self, pairs: DataFrame) -> DataFrame:
        requests = pairwise_prompts(pairs, self.pairwise_template)
        passthrough_columns = (*PAIR_KEY, "score", "master_content")
        verdicts = infer_structured(
            requests.select(*passthrough_columns, "prompt"), self.model
        )
        return verdicts.select(
            *passthrough_columns, "confidence_score", "reason", "error"
        )

    def pick(self, pairs: DataFrame) -> DataFrame:
        pairs = pin(pairs.drop("content"))
        requests = listwise_prompts(pairs, self.listwise_template).drop("context")
        matches = attach_match(infer_structured(requests, self.model), pairs)
        return matches.select("record_id", *MATCH_COLUMNS)


DEFAULT_JUDGE = AgreementJudge()


def judge_candidates(
    pairs: DataFrame, mode: str, judge: Judge = DEFAULT_JUDGE
) -> DataFrame:
    """Return one match per record that has candidates, using `listwise` or `pairwise` mode."""
    if mode not in (LISTWISE, PAIRWISE):
        raise ValueError(f"The mode must be {LISTWISE} or {PAIRWISE}, not {mode}.")
    matches = judge.pick(pairs) if mode == LISTWISE else best_match(judge.rate(pairs))
    return matches.select("record_id", *MATCH_COLUMNS)


def _select_top_matches(scored_pairs: DataFrame, order_by: list[Column]) -> DataFrame:
    """Select each record's top-ranked pair as its match, or no match if that pair has an error."""
    return with_match_columns(
        first_per_group(scored_pairs, ["record_id"], order_by), F.isnull("error")
    )
