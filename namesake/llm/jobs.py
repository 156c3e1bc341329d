"""Predefined jobs over the text tables in a data directory. Each takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.llm.bm25 import Bm25Index
from namesake.llm.corpus import select_id_and_text, is_held_out
from namesake.llm.datasets import read_table
from namesake.llm.decontamination import find_contamination
from namesake.llm.jaccard_join import near_duplicate_groups
from namesake.llm.language_model import ClassBigramModel
from namesake.llm.packing import pack_documents
from namesake.llm.quality import fit_quality, quality_scores
from namesake.llm.sharding import assign_shards, shard_for_key
from namesake.llm.token_files import read_token_files, write_token_files
from namesake.llm.tokens import TokenEncoder, tokenizer_file
from namesake.llm.toxicity import fit_toxicity, toxicity_scores
from namesake.llm.url_filter import apply_url_rules
from namesake.runtime import new_folder, pin

SEQUENCE_TOKENS = 1024
N_SHARDS = 24
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
# One in every N documents is held out from training for evaluation.
LABEL_FOLDS, TEXT_FOLDS = 5, 10
# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def training_encoder() -> TokenEncoder:
    return TokenEncoder(tokenizer_file("byte_bpe_50k.json"), end_id=2)


def training_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(LABEL_FOLDS))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 1,024-token training sequences as possible."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(
        documents, training_encoder(), SEQUENCE_TOKENS, with_ids=False
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to seekable token files, then read them back and list their contents."""
    folder = folder or new_folder(spark, "tokens")
    encoder = TokenEncoder(tokenizer_file("word_bpe_49k.json"), end_id=1)
    write_token_files(read_table(spark, data_dir, "documents"), folder, encoder)
    return read_token_files(spark, folder, with_ids=False)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose five-word shingles have Jaccard similarity >= 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, even with different numbers, names or units."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's size, checksum, shard and slot, and its shard with `N_SHARDS + 1`."""
    text_bytes = F.col("text").cast("binary")
    manifest = select_id_and_text(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = shard_for_key(F.col("doc_id"), N_SHARDS + 1)
    return assign_shards(pin(manifest), N_SHARDS).withColumn("grown_shard", grown_shard)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.drop("url")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by nearest-neighbour voting over the labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, training_labels(spark, data_dir, "quality"))
    return _with_prediction(quality_scores(documents, model), QUALITY_THRESHOLD)


def search_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use every hundredth document as a query and return its top ten BM25 matches."""
    documents = read_table(spark, data_dir, "documents")
    queries = documents.filter(F.col("doc_id") % 100 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return Bm25Index.build(documents).search(queries)


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class bigram model on 90% of the documents, then score all documents with it."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(TEXT_FOLDS)
    scored = ClassBigramModel.fit(documents.filter(~held_out)).score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list the labelled documents that support the score."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    return _with_prediction(toxicity_scores(documents, model), TOXICITY_THRESHOLD)


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = is_held_out(LABEL_FOLDS).alias("held_out")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *scored.columns[2:])
