"""Tests for the built-in jobs and the full pipeline, using sample tables plus edge-case rows."""

import os
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from namesake.llm import jobs, jobs_sql
from namesake.llm.datasets import SCHEMAS, read_table
from namesake.sources.datasets import table_path
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    records,
    table,
    tokenize_texts,
)
from tests.support import Stopped, rows

EXTRA_ROWS = {
    "documents": [
        {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS[:7]
    ],
    "pages": [
        {"page_id": -1},
        {"page_id": -2, "url": "http://Example.NET/en/?next=/de/"},
    ],
    "labels": [{"doc_id": 9001}],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    output_dir = str(tmp_path_factory.mktemp("texts"))
    for name in SCHEMAS:
        sample_table = pq.read_table(table_path(sample_dir, name))
        extra_table = pa.Table.from_pylist(
            EXTRA_ROWS.get(name, []), sample_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, extra_table]), table_path(output_dir, name)
        )
    return output_dir


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.group_near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.filter_urls, jobs_sql.URL_VERDICTS),
    ],
    ids=["groups", "urls"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    result = job(spark, data_dir)
    expected = connection.sql(statement)
    assert (result.columns, rows(result)) == (
        expected.columns,
        rows(expected.fetchall()),
    )


def test_shard_manifest_covers_every_document(spark, data_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in stored(data_dir, "documents")
    }
    manifest = records(jobs.shard_documents(spark, data_dir))
    assert rows(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in manifest
    ) == rows(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {row["shard"] for row in manifest} == set(range(24))
    assert {
        row["grown_shard"] for row in manifest if row["grown_shard"] != row["shard"]
    } == {24}


@pytest.mark.parametrize(
    ("job", "label"), [(jobs.score_quality, "quality"), (jobs.score_toxicity, "toxic")]
)
def test_classifier_predicts_held_out_labels(spark, data_dir, job, label):
    scored = {row["doc_id"]: row for row in records(job(spark, data_dir))}
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1
    labeled = [
        (scored[row["doc_id"]], row[label]) for row in stored(data_dir, "labels")
    ]
    is_correct = [
        row["predicted"] == expected for row, expected in labeled if row["held_out"]
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_class_bigram_model_beats_unigram_baseline_on_held_out_text(spark, data_dir):
    held_out = jobs.score_fluency(spark, data_dir).toPandas().query("held_out")
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.8


def test_pipeline_filters_and_packs_clean_documents(spark, data_dir, tmp_path):
    texts = {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
    benchmark_items = [row["text"] for row in stored(data_dir, "benchmark")]
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in stored(data_dir, "labels")
    }
    chunks = records(
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).orderBy("doc_id", "piece")
    )
    packed_ids = sorted({chunk["doc_id"] for chunk in chunks})

    encoded = tokenize_texts("byte_bpe_50k.json", map(texts.get, packed_ids), 2)
    assert [n for chunk in chunks for n in chunk["ids"]] == [
        n for ids in encoded for n in ids
    ]
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    assert not any(
        item in texts[doc_id] for doc_id in packed_ids for item in benchmark_items
    )
    clean_ids = {doc_id for doc_id, label in labels.items() if label == (1, 0)}
    assert len(clean_ids.intersection(packed_ids)) >= 0.75 * len(clean_ids)
    assert len((labels.keys() - clean_ids).intersection(packed_ids)) <= 0.15 * (
        len(labels) - len(clean_ids)
    )
    schema = read_table(spark, data_dir, "documents").schema
    for name, _ in corpus_pipeline.STAGES[:-1]:
        (stage_dir,) = tmp_path.glob(f"{name}-*")
        assert spark.read.parquet(str(stage_dir)).schema == schema


@pytest.mark.parametrize("documents", [[], EDGE_CASE_ROWS * 2], ids=["empty", "odd"])
def test_every_stage_handles_empty_and_edge_case_input(spark, data_dir, documents):
    *filters, (_, pack) = corpus_pipeline.STAGES
    input_df = table(spark, documents)
    for _, stage in filters:
        assert rows(stage(spark, input_df, data_dir)) <= rows(
            (*row, *CONFLICTING_COLUMNS) for row in documents
        )
    assert pack(spark, input_df, data_dir).where("piece = 0").count() == len(documents)


def test_pipeline_resumes_after_last_completed_stage(
    spark, data_dir, work_dir, monkeypatch
):
    def interrupt(*_):
        raise Stopped

    def halve_rows(spark, docs, data_dir):
        return docs.limit(docs.count() // 2)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", interrupt)]
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, work_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", interrupt), ("second", halve_rows)]
    )
    n_documents = len(stored(data_dir, "documents"))
    assert corpus_pipeline.run(spark, data_dir, work_dir).count() == n_documents // 4
