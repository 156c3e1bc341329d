"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from namesake.runtime import BATCH_BYTES

# Company attribute columns, in schema order.
ATTRIBUTES = ("company_name", "street", "city", "postal_code", "phone", "description")
# Embedding dimension of the three vector tables.
DENSE_DIMENSION = 64

_ATTRIBUTES_SCHEMA = ", ".join(f"{name} string" for name in ATTRIBUTES)
LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    "master_csv": LINES_SCHEMA,
    "incoming_csv": LINES_SCHEMA,
    "master_records": f"id bigint, {_ATTRIBUTES_SCHEMA}",
    "master_revision": f"id bigint, {_ATTRIBUTES_SCHEMA}",
    "master_changes": (
        "id bigint, commit_version bigint, change_type string, committed_at timestamp, "
        f"arrived_at timestamp, {_ATTRIBUTES_SCHEMA}"
    ),
    "incoming_records": (
        "record_id bigint, source_id bigint, sent_at timestamp, received_at timestamp, "
        f"{_ATTRIBUTES_SCHEMA}"
    ),
    "master_vectors": "id bigint, embedding array<float>",
    "incoming_vectors": "record_id bigint, embedding array<float>",
    "shifted_vectors": "record_id bigint, embedding array<float>",
    "candidate_pairs": "record_id bigint, master_id bigint, score double",
    "model_replies": (
        "call_id bigint, record_id bigint, judge_mode string, master_id bigint, attempt int, "
        "model_name string, called_at timestamp, latency_ms int, reply string"
    ),
    "match_labels": (
        "label_id bigint, record_id bigint, master_id bigint, is_match boolean, "
        "labelled_at timestamp"
    ),
    "search_requests": "request_id bigint, query_text string, num_results int, city string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream. New files in its directory are picked up by subsequent runs."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # A CSV file's lines may span multiple Parquet files and must stay in the same micro-batch.
    if SCHEMAS[name] != LINES_SCHEMA:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
