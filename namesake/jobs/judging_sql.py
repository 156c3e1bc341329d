"""DuckDB reference queries for the judging jobs."""

from namesake.functions.prompts import LISTWISE_TEMPLATE, PAIRWISE_TEMPLATE
from namesake.jobs import sql_parts as sql

JUDGE_PAIRWISE = f"""
SELECT record_id, master_id, score AS similarity_score, agreement AS confidence_score,
       list_count(similarities)::INT AS n_compared,
       len(list_filter(similarities, lambda s: s = 1))::INT AS n_equal, reason
FROM {sql.rated(sql.CANDIDATES)}
"""

JUDGE_LISTWISE = f"""
SELECT record_id, n_candidates, master_id AS document_id, hit_rank, score AS similarity_score,
       agreement AS confidence_score, reason
FROM {sql.best_by_combined_score(sql.rated(sql.rank_candidates(sql.KNOWN_CANDIDATES)))}
JOIN (SELECT record_id, count(*)::INT AS n_candidates FROM {sql.KNOWN_CANDIDATES} GROUP BY ALL)
USING (record_id)
"""

JUDGE_CANDIDATES = f"""
SELECT record_id, master_id AS matched_id, source, score AS similarity_score,
       agreement AS confidence_score, reason, NULL::VARCHAR AS error
FROM {sql.MATCHES}
"""

_METADATA = f"to_json(struct_pack({sql.COLUMNS}))::VARCHAR"
_PROMPT_PAIRS = f"""(
    SELECT record_id, master_id, hit_rank, own, other,
           concat_ws(chr(10), 'Document Id: ' || master_id, printf('Similarity Score: %.6f', score))
               AS heading
    FROM {sql.rank_candidates(sql.CANDIDATES)}
    JOIN (SELECT record_id, {_METADATA} AS own FROM incoming_records) USING (record_id)
    JOIN (SELECT id AS master_id, {_METADATA} AS other FROM master_records) USING (master_id))"""

LISTWISE_PROMPTS = f"""
SELECT record_id,
    concat_ws(chr(10), '<unresolved>', own, '</unresolved>', '<candidates>', string_agg(
        concat_ws(chr(10), '<candidate>', heading, 'Document Metadata: ' || other, '</candidate>'),
        chr(10) ORDER BY hit_rank), '</candidates>') AS context,
    replace($${LISTWISE_TEMPLATE}$$, '{{context}}', context) AS prompt
FROM {_PROMPT_PAIRS} GROUP BY record_id, own
"""

PAIRWISE_PROMPTS = f"""
SELECT record_id, master_id,
       concat_ws(chr(10), heading, 'Entity 1: ' || own, 'Entity 2: ' || other) AS context,
       replace($${PAIRWISE_TEMPLATE}$$, '{{context}}', context) AS prompt
FROM {_PROMPT_PAIRS}
"""

PARSE_REPLIES = f"""
SELECT call_id, document_id, similarity_score, confidence_score, reason, error
FROM {sql.PARSED_REPLIES}
"""

BEST_MATCH = f"""
SELECT record_id, n_verdicts, master_id, hit_rank, score AS similarity_score, confidence_score,
       reason
FROM {sql.BEST_PAIRWISE_VERDICTS}
"""

ATTACH_MATCH = f"""
SELECT record_id, master_id AS matched_id, content AS source, score AS similarity_score,
       confidence_score, reason
FROM (SELECT DISTINCT record_id FROM model_replies WHERE judge_mode = 'listwise')
LEFT JOIN {sql.LISTWISE_VERDICTS} USING (record_id)
LEFT JOIN (
    SELECT *, master_id AS document_id FROM {sql.CANDIDATES} JOIN {sql.MASTERS} ON id = master_id)
USING (record_id, document_id)
"""

STALE_MATCHES = f"""
SELECT record_id, id AS matched_id, count(*) AS n_changes, max(commit_version) AS last_version,
       if(arg_max(change_type, commit_version) = 'delete', 'deleted', 'changed') AS status
FROM {sql.LISTWISE_VERDICTS}
JOIN (SELECT DISTINCT * FROM master_changes) ON id = document_id AND committed_at > called_at
GROUP BY record_id, id
"""

REUSE_VERDICTS = f"""
WITH twins AS (
    SELECT id AS record_id, min(id) OVER (PARTITION BY fields) AS group_id,
           min(call_id) OVER (PARTITION BY fields) AS call_id
    FROM {sql.RECORDS} LEFT JOIN {sql.LISTWISE_VERDICTS} ON id = record_id)
SELECT twins.*, document_id, confidence_score,
       call_id IS NULL AND twins.record_id = group_id AS needs_call
FROM twins LEFT JOIN {sql.LISTWISE_VERDICTS} USING (call_id)
"""
