"""DuckDB reference queries for the reporting jobs."""

from namesake.jobs import sql_parts as sql

# The profiling job uses approximate distinct counts; this query computes exact ones.
EXACT_ATTRIBUTE_PROFILE = f"""
SELECT side, attribute, count(*) AS n_rows, count(*) - count(v) AS n_null,
       count(*) FILTER (trim(v, ' ') = '') AS n_empty, max(length(v))::INT AS max_length,
       count(DISTINCT nullif(lower(trim(v, ' ')), '')) AS n_distinct
FROM (
    SELECT side, unnest({list(sql.ATTRIBUTE_NAMES)}) AS attribute, unnest([{sql.COLUMNS}]) AS v FROM (
        SELECT 'master' AS side, {sql.COLUMNS} FROM master_records
        UNION ALL SELECT 'incoming', {sql.COLUMNS} FROM incoming_records))
GROUP BY ALL
"""

RETRIEVAL_RECALL = f"""
WITH first_hits AS (
    SELECT record_id, min(hit_rank) AS first_hit
    FROM {sql.LABELS} LEFT JOIN {sql.rank_candidates(sql.CANDIDATES)} USING (record_id, master_id)
    WHERE is_match GROUP BY ALL)
SELECT k::INT AS k, count(record_id) AS n_records, count(*) FILTER (first_hit <= k) AS n_found,
       n_found / nullif(n_records, 0) AS recall,
       sum(if(first_hit <= k, 1 / first_hit, 0)) / nullif(n_records, 0) AS mean_reciprocal_rank
FROM range(1, 11) AS ks(k) LEFT JOIN first_hits ON true GROUP BY k
"""

THRESHOLD_SWEEP = f"""
SELECT pct::INT AS threshold_pct,
       count(*) FILTER (agreement >= pct / 100 AND is_match) AS true_pos,
       count(*) FILTER (agreement >= pct / 100 AND NOT is_match) AS false_pos,
       count(*) FILTER (agreement < pct / 100 AND is_match) AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS match_recall
FROM range(0, 101, 5) AS thresholds(pct) LEFT JOIN {sql.rated(sql.LABELS)} ON true GROUP BY pct
"""

MATCH_ACCURACY = f"""
WITH chosen AS (
    SELECT 'search only' AS method, record_id, master_id
    FROM {sql.rank_candidates(sql.KNOWN_CANDIDATES)} WHERE hit_rank = 1
    UNION ALL
    SELECT 'listwise', record_id, master_id FROM {sql.best_by_combined_score(sql.rated(sql.CANDIDATES))}
    UNION ALL SELECT 'pairwise', record_id, master_id FROM {sql.MATCHES})
SELECT method, count(record_id) AS n_records, count(*) FILTER (is_match) AS n_right,
       count(*) FILTER (NOT is_match) AS n_wrong, n_right / nullif(n_records, 0) AS accuracy
FROM unnest(['search only', 'listwise', 'pairwise']) AS methods(method)
LEFT JOIN (SELECT DISTINCT record_id FROM {sql.LABELS} WHERE is_match) ON true
LEFT JOIN chosen USING (method, record_id) LEFT JOIN {sql.LABELS} USING (record_id, master_id)
GROUP BY method
"""

AUDIT_MODEL_REPLIES = f"""
SELECT model_name, judge_mode, count(*) AS n_calls, count(*) - count(reply) AS n_failed,
       count(document_id) AS n_valid, count(document_id) - count(score) AS n_foreign_id,
       count(*) FILTER (round(abs(similarity_score - score), 12) > 1e-6) AS n_wrong_echo,
       avg(confidence_score) AS mean_confidence
FROM {sql.PARSED_REPLIES} AS r
LEFT JOIN {sql.CANDIDATES} AS c ON c.record_id = r.record_id AND c.master_id = r.document_id
GROUP BY ALL
"""

COMPARE_JUDGE_MODES = f"""
SELECT record_id, l.document_id AS listwise_id, p.master_id AS pairwise_id,
       l.confidence_score AS listwise_confidence, p.confidence_score AS pairwise_confidence,
       listwise_id = pairwise_id AS same_match
FROM {sql.LISTWISE_VERDICTS} AS l JOIN {sql.BEST_PAIRWISE_VERDICTS} AS p USING (record_id)
"""

MASTER_MATCH_ROLLUP = f"""
SELECT id, count(record_id) AS n_records, count(DISTINCT source_id) AS n_sources,
       count(DISTINCT company_name) AS n_names, avg(agreement) AS mean_confidence,
       max(received_at) AT TIME ZONE 'UTC' AS last_received_at
FROM (SELECT id FROM master_records)
LEFT JOIN (FROM {sql.MATCHES} JOIN incoming_records USING (record_id) WHERE agreement >= 0.8)
ON id = master_id GROUP BY id
"""

SOURCE_MATCH_REPORT = f"""
WITH daily AS (
    SELECT source_id, (received_at AT TIME ZONE 'UTC')::DATE AS received_date,
           count(*) AS n_records,
           count(*) FILTER (agreement >= 0.8) AS n_confident, avg(agreement) AS mean_confidence
    FROM incoming_records LEFT JOIN {sql.MATCHES} USING (record_id) GROUP BY ALL)
SELECT today.*, sum(week.n_confident) / sum(week.n_records) AS rate_7d
FROM daily AS today JOIN daily AS week
ON week.source_id = today.source_id AND today.received_date - week.received_date BETWEEN 0 AND 6
GROUP BY ALL
"""
