"""Entity resolution jobs that match incoming records to master records."""

from pyspark.sql import DataFrame, SparkSession

from namesake.jobs.inputs import JobInputs, postal_blocking_key
from namesake.learning.labels import apply_decisions
from namesake.models.chat import ChatModel
from namesake.models.embedders import DEFAULT_EMBEDDER, Embedder
from namesake.operators import components
from namesake.operators.assignment import assign_one_to_one
from namesake.operators.candidates import rank_candidates
from namesake.operators.documents import prepare_records, to_documents
from namesake.operators.judges import DEFAULT_JUDGE, ChatJudge, Judge
from namesake.operators.keys import assign_ids
from namesake.operators.matches import triage
from namesake.operators.verdicts import LISTWISE, PAIRWISE
from namesake.plans import resolution
from namesake.plans.pipeline import Pipeline
from namesake.plans.results import BlockedMatches, ResumableRun
from namesake.plans.search import EXACT
from namesake.plans.settings import Settings, require
from namesake.runtime import pin
from namesake.sources import csv_files
from namesake.sources.datasets import ATTRIBUTES, table_path
from namesake.sources.deliveries import LINE_KEY
from namesake.sources.tables import VersionedTable

_FROM_TO = {"content": "from_text", "source": "to_text"}


def resolve_listwise(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    judge: Judge = DEFAULT_JUDGE,
) -> DataFrame:
    """Resolve each incoming record by judging its three nearest masters listwise."""
    inputs = JobInputs(spark, data_dir, work_dir)
    index = inputs.master_index()
    resolved = resolution.resolve_from_index(
        inputs.incoming(), index, judge=judge, n_probe=EXACT
    )
    return _flatten_match_result(resolved, "record_id")


def resolve_listwise_approx(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    judge: Judge = DEFAULT_JUDGE,
    n_probe: int | None = None,
) -> DataFrame:
    """Resolve listwise by probing index cells, for a master table too large for exact search."""
    inputs = JobInputs(spark, data_dir, work_dir)
    index = inputs.master_index(approximate=True)
    resolved = resolution.resolve_from_index(
        inputs.incoming(), index, judge=judge, n_probe=n_probe
    )
    return _flatten_match_result(resolved, "record_id")


def resolve_pairwise(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = DEFAULT_EMBEDDER,
    judge: Judge = DEFAULT_JUDGE,
) -> DataFrame:
    """Resolve pairwise with no stored index, keeping the most confident of the top three masters."""
    inputs = JobInputs(spark, data_dir)
    resolved = resolution.resolve_without_index(
        inputs.incoming(), inputs.masters(), judge=judge, embedder=embedder
    )
    return _flatten_match_result(resolved, "record_id").withColumnsRenamed(_FROM_TO)


def resolve_with_hosted_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mode: str = LISTWISE,
    *,
    embedder: Embedder,
    chat: ChatModel,
) -> DataFrame:
    """Resolve with the caller's embedding and chat models.

    The `error` column explains why the chat model returned no valid verdict for a record.
    """
    inputs = JobInputs(spark, data_dir, work_dir)
    index = inputs.master_index(approximate=True, embedder=embedder)
    resolved = resolution.resolve_from_index(
        inputs.incoming(), index, mode, ChatJudge(chat)
    )
    return resolved.select("record_id", "content", "match_result.*")


def resolve_by_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_probe: int | None = None,
) -> DataFrame:
    """Retrieve candidates by ANN search on precomputed embeddings, then judge their attributes."""
    inputs = JobInputs(spark, data_dir, work_dir)
    records = inputs.records()
    masters = inputs.masters()
    index = inputs.dense_index(
        inputs.embeddings("master_vectors").join(masters, "id", "left_semi")
    )
    query_embeddings = inputs.embeddings("incoming_vectors").join(
        records, "id", "left_semi"
    )
    hits = index.open().knn_join(query_embeddings, n_probe=n_probe, source="embedding")
    matches = resolution.match_documents(records, masters, hits, PAIRWISE)
    return matches.select(
        "record_id", "matched_id", "similarity_score", "confidence_score"
    )


def resolve_csv_listwise(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    judge: Judge = DEFAULT_JUDGE,
) -> DataFrame:
    """Resolve incoming CSV files with arbitrary schemas against the master index."""
    require(data_dir=data_dir, judge=judge)
    inputs = JobInputs(spark, data_dir, work_dir)
    lines = inputs.incoming_lines()
    index = inputs.master_index()
    resolved = resolution.resolve_from_index(lines, index, judge=judge, n_probe=EXACT)
    return _flatten_match_result(resolved, *LINE_KEY)


def resolve_csv_pairwise(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    judge: Judge = DEFAULT_JUDGE,
) -> DataFrame:
    """Resolve incoming CSV files against master CSV files with no index, and export the matches."""
    inputs = JobInputs(spark, data_dir, work_dir)
    # Ids are assigned in file and line order, so similarity ties go to the earlier master line.
    masters = to_documents(pin(assign_ids(inputs.master_lines())), "id", ATTRIBUTES)
    resolved = resolution.resolve_without_index(
        inputs.incoming_lines(), masters, judge=judge
    )
    resolved = pin(resolved.drop("metadata"))
    csv_files.export_matches(resolved, inputs.folder("export"))
    return (
        _flatten_match_result(resolved, *LINE_KEY)
        .drop("matched_id")
        .withColumnsRenamed(_FROM_TO)
    )


def ingest_index_resolve(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, **settings
) -> DataFrame:
    """Run ingestion, indexing and listwise resolution as one restartable pipeline.

    Additional keyword arguments are passed to `Settings`.
    """
    default_settings = {
        "work_dir": JobInputs(spark, data_dir, work_dir).folder("pipeline"),
        "master_path": table_path(data_dir, "master_csv"),
        "incoming_path": table_path(data_dir, "incoming_csv"),
        "input_format": "lines",
        "attributes": ATTRIBUTES,
    }
    resolved = Pipeline(spark, Settings(**default_settings | settings)).run()
    return _flatten_match_result(resolved, *LINE_KEY).drop("matched_id")


def resolve_exact_first(
    spark: SparkSession, data_dir: str, judge: Judge = DEFAULT_JUDGE
) -> DataFrame:
    """Resolve exact matches, ignoring case and punctuation, then judge the remaining records."""
    inputs = JobInputs(spark, data_dir)
    return resolution.resolve_exact_first(
        inputs.records(), inputs.masters(), inputs.candidates(), judge
    )


def resume_resolution(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    judge: Judge = DEFAULT_JUDGE,
) -> DataFrame:
    """Resume an interrupted listwise run, reusing stored verdicts to avoid repeating paid calls."""
    inputs = JobInputs(spark, data_dir, work_dir)
    results = ResumableRun(spark, inputs.folder("resumed_results")).finish(
        inputs.records(),
        inputs.masters(),
        inputs.candidates(),
        inputs.verdicts(LISTWISE),
        judge,
    )
    return results.select("record_id", "origin", "matched_id", "confidence_score")


def refresh_matches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Re-resolve only the records affected by master changes and return the changed matches."""
    inputs = JobInputs(spark, data_dir, work_dir)
    stored_matches = BlockedMatches(
        spark, inputs.folder("blocked_results"), postal_blocking_key()
    )
    if not stored_matches.results.exists():
        stored_matches.resolve(inputs.records(), inputs.masters())
    change_feed = prepare_records(inputs.table("master_changes"), ATTRIBUTES)
    return stored_matches.refresh(inputs.records(), inputs.masters(), change_feed)


def export_matches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export each record's match to CSV for downstream tools, and read the files back."""
    inputs = JobInputs(spark, data_dir, work_dir)
    matches = resolution.with_match_result(inputs.matches())
    resolved = inputs.incoming().join(matches, "record_id", "left")
    export = csv_files.export_matches(
        resolved, inputs.folder("export"), keys=("record_id",)
    )
    return export.read().withColumnsRenamed({"from": "from_text", "to": "to_text"})


def triage_matches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify matches as accept, review or reject, and write them partitioned by `decision`."""
    inputs = JobInputs(spark, data_dir, work_dir)
    table = VersionedTable(spark, inputs.folder("triage"))
    decisions = triage(inputs.table("incoming_records"), inputs.rated())
    table.replace(decisions, partition_by=["decision"])
    return table.read()


def apply_review_decisions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Override the judge's matches with manual labels and store each record's final match."""
    inputs = JobInputs(spark, data_dir, work_dir)
    table = VersionedTable(spark, inputs.folder("final_matches"))
    labels = inputs.table("match_labels")
    candidates = inputs.table("candidate_pairs")
    table.replace(
        apply_decisions(inputs.records(), inputs.masters(), candidates, labels)
    )
    return table.read()


def entity_clusters(
    spark: SparkSession, data_dir: str, min_score: float = 0.8
) -> DataFrame:
    """Find likely entities as connected components of the pairs scoring at least `min_score`."""
    return components.entity_clusters(
        JobInputs(spark, data_dir).table("candidate_pairs"), min_score
    )


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match records to masters one-to-one, taking the highest-scoring pairs first."""
    return assign_one_to_one(rank_candidates(JobInputs(spark, data_dir).candidates()))


def _flatten_match_result(resolved: DataFrame, *keys: str) -> DataFrame:
    return resolved.select(*keys, "content", "match_result.*").drop("error")
