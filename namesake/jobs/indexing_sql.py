"""DuckDB reference queries for the expected results of the indexing jobs."""

from namesake.jobs import sql_parts as sql

EMBED_TEXT = f"""
SELECT id AS record_id, bucket, n::INT AS n_trigrams FROM {sql.trigram_counts(sql.RECORDS)}
"""

BUILD_INDEX = f"""
SELECT id, content, sq_norm, n_buckets, top_bucket FROM {sql.with_vector_summary(sql.MASTERS)}
"""

SYNC_INDEX = f"""
SELECT id, commit_version, live.content, sq_norm,
       live.content IS DISTINCT FROM old.content AS text_changed
FROM {sql.with_vector_summary(sql.LIVE_MASTER)} AS live LEFT JOIN {sql.MASTERS} AS old USING (id)
"""

_SEARCH_TEXTS = "(SELECT request_id AS id, query_text AS content FROM search_requests)"

PROVISION_INDEX = f"""
SELECT record_id AS request_id, hit_rank, id, content, score AS similarity_score
FROM {sql.nearest_texts(_SEARCH_TEXTS, sql.LIVE_MASTER)} JOIN {sql.LIVE_MASTER} ON id = master_id
"""

RELOAD_MASTER = f"""
SELECT file_id, line_no, id, content, sq_norm,
       content IN (SELECT content FROM {sql.MASTERS}) AS reused
FROM {sql.with_vector_summary(sql.MASTER_LINES)}
"""

SWITCH_EMBEDDER = f"""
SELECT id, 1024 AS dimension, new.sq_norm, new.n_buckets, old.sq_norm AS old_sq_norm
FROM {sql.with_vector_summary(sql.MASTERS, 1024)} AS new
JOIN {sql.with_vector_summary(sql.MASTERS)} AS old USING (id)
"""

AUDIT_VECTOR_COVERAGE = """
SELECT id,
    CASE WHEN master_records.id IS NULL THEN 'orphan'
         WHEN master_vectors.id IS NULL THEN 'missing'
         WHEN embedding IS NULL THEN 'null_vector'
         WHEN len(embedding) <> 64 THEN 'wrong_length'
         WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'not_finite'
         WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero' END AS problem,
    company_name
FROM master_records FULL JOIN master_vectors USING (id) WHERE problem IS NOT NULL
"""
