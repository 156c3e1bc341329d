"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from namesake.jobs import sql_parts as sql

STREAM_INGEST_MASTER = f"SELECT file_id, line_no, id, content FROM {sql.MASTER_LINES}"

STREAM_SYNC_INDEX = f"""
SELECT id, commit_version, content, sq_norm FROM {sql.with_vector_summary(sql.LIVE_MASTER)}
"""

_DISTINCT_TEXTS = f"""(
    SELECT min(record_id) AS id, {sql.CONTENT} AS content, count(*) AS n_records,
           max(sent_at) AT TIME ZONE 'UTC' AS last_sent_at
    FROM incoming_records GROUP BY content)"""

STREAM_EMBEDDING_CACHE = f"""
SELECT id AS first_record_id, content, n_records, last_sent_at, sq_norm
FROM {sql.with_vector_summary(_DISTINCT_TEXTS)}
"""

STREAM_BEST_MATCH = f"""
SELECT record_id, n_verdicts, master_id, confidence_score, call_id FROM {sql.BEST_PAIRWISE_VERDICTS}
"""

STREAM_REPLY_HEALTH = f"""
SELECT model_name, date_trunc('hour', called_at AT TIME ZONE 'UTC') AS hour_start,
       count(*) AS n_calls, count(*) - count(reply) AS n_failed,
       count(reply) - count(document_id) AS n_invalid, avg(confidence_score) AS mean_confidence,
       max(latency_ms) AS max_latency_ms
FROM {sql.PARSED_REPLIES} GROUP BY ALL
"""

STREAM_UNANSWERED_RECORDS = f"""
SELECT r.record_id, (received_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS deadline,
       count(call_id) AS n_calls
FROM incoming_records AS r LEFT JOIN {sql.PARSED_REPLIES} AS c
ON c.record_id = r.record_id AND epoch_us(called_at) - epoch_us(received_at) BETWEEN 0 AND 3.6e9
GROUP BY ALL HAVING count(document_id) = 0
"""
