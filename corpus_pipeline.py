"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` holds the `labels` and `benchmark` tables,
and processes the full output of the previous stage. The four filters return rows of `docs`
unchanged, including any extra columns. Every stage accepts null ids, duplicate rows and empty
tables; see each stage for how it handles duplicates and texts without words.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from namesake.llm import jobs
from namesake.llm.datasets import read_table
from namesake.llm.decontamination import drop_contaminated
from namesake.llm.jaccard_join import drop_near_duplicates
from namesake.llm.packing import pack_documents
from namesake.llm.quality import drop_low_quality, fit_quality
from namesake.llm.toxicity import drop_toxic, fit_toxicity
from namesake.runtime import new_folder, scratch_scope
from namesake.sources import files


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Texts without words are kept."""
    model = fit_toxicity(docs, jobs.training_labels(spark, sf_dir, "toxic"))
    return drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null texts and texts without words."""
    model = fit_quality(docs, jobs.training_labels(spark, sf_dir, "quality"))
    return drop_low_quality(docs, model, jobs.QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    return pack_documents(docs, jobs.training_encoder(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet and reading it back.

    With a `work_dir`, an interrupted run resumes after the last stage committed there. Use a new
    directory when the input documents change.
    """
    work_dir = work_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    commit_log = files.JsonCommitLog(spark, f"{work_dir}/finished")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        if commit_log.count() < stage_number:
            output_dir = f"{work_dir}/{name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(output_dir)
            commit_log.add({"stage": name, "folder": output_dir})
        docs = spark.read.parquet(commit_log.read(stage_number)["folder"])
    return docs
