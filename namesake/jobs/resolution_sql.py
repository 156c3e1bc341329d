"""DuckDB reference queries for the resolution jobs."""

from namesake.jobs import sql_parts as sql

_SCORES = "score AS similarity_score, agreement AS confidence_score, reason"
_RATED_NEAREST = sql.rated(sql.nearest_texts(sql.RECORDS, sql.MASTERS))

RESOLVE_LISTWISE = f"""
SELECT id AS record_id, r.content, master_id AS matched_id, source, {_SCORES}
FROM {sql.RECORDS} AS r LEFT JOIN {sql.best_by_combined_score(_RATED_NEAREST)} ON id = record_id
"""

RESOLVE_PAIRWISE = f"""
SELECT id AS record_id, r.content AS from_text, master_id AS matched_id, source AS to_text,
       {_SCORES}
FROM {sql.RECORDS} AS r LEFT JOIN {sql.best_by_agreement(_RATED_NEAREST)} ON id = record_id
"""

_LINES = f"""(
    SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS id FROM {sql.INCOMING_LINES})"""
_NAMED_FIELDS = f"[line.fields[list_position(lowered, name)] FOR name IN {list(sql.ATTRIBUTE_NAMES)}]"
_WHOLE_TEXT = (
    f"[if(list_has_any(lowered, {list(sql.ATTRIBUTE_NAMES)}), NULL, line.content)]"
)


def _scored_lines(masters: str) -> str:
    pairs = f"""(
        SELECT hit.*, m.content AS source,
               {sql.normalize_values(f"{_NAMED_FIELDS} || {_WHOLE_TEXT}")} AS own,
               m.fields || {sql.normalize_values("[m.content]")} AS other
        FROM {sql.nearest_texts(_LINES, masters)} AS hit
        JOIN {_LINES} AS line ON line.id = record_id JOIN {masters} AS m ON m.id = master_id)"""
    reason = sql.reason((*sql.ATTRIBUTE_NAMES, "whole text"))
    return f"(SELECT *, {reason} AS reason FROM {sql.agreement(pairs)})"


RESOLVE_CSV_LISTWISE = f"""
SELECT file_id, line_no, content, master_id AS matched_id, source, {_SCORES}
FROM {_LINES} LEFT JOIN {sql.best_by_combined_score(_scored_lines(sql.MASTERS))} ON id = record_id
"""

_RATED_AGAINST_FILES = _scored_lines(sql.documents(sql.MASTER_LINES, "id"))

RESOLVE_CSV_PAIRWISE = f"""
SELECT file_id, line_no, content AS from_text, source AS to_text, {_SCORES}
FROM {_LINES} LEFT JOIN {sql.best_by_agreement(_RATED_AGAINST_FILES)} ON id = record_id
"""

APPLY_REVIEW_DECISIONS = f"""
WITH proposed AS MATERIALIZED {sql.rated(sql.CANDIDATES)},
decided AS (
    FROM match_labels
    QUALIFY row_number() OVER (PARTITION BY record_id, master_id ORDER BY label_id DESC) = 1),
confirmed AS (
    FROM {sql.rated("(FROM decided WHERE is_match)")}
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY label_id DESC) = 1)
SELECT record_id,
       CASE WHEN c.master_id IS NOT NULL THEN 'confirmed'
            WHEN a.master_id IS NOT NULL THEN 'automatic'
            WHEN p.master_id IS NOT NULL THEN 'rejected' ELSE 'unmatched' END AS status,
       coalesce(c.master_id, a.master_id) AS matched_id, p.master_id AS previous_id,
       coalesce(c.agreement, a.agreement) AS confidence_score
FROM incoming_records
LEFT JOIN confirmed AS c USING (record_id)
LEFT JOIN {sql.best_by_agreement("(FROM proposed ANTI JOIN decided USING (record_id, master_id))")} AS a
    USING (record_id)
LEFT JOIN {sql.best_by_agreement("proposed")} AS p USING (record_id)
"""

# The next two queries give the expected output of the approximate jobs when every cell is probed.
EXACT_PIPELINE_MATCHES = f"""
SELECT file_id, line_no, content, source, {_SCORES}
FROM {_LINES} LEFT JOIN {sql.best_by_combined_score(_RATED_AGAINST_FILES)} ON id = record_id
"""

_VECTOR_HITS = sql.nearest(
    sql.dense_vectors(
        "incoming_vectors SEMI JOIN incoming_records USING (record_id)", "record_id"
    ),
    sql.dense_vectors("master_vectors SEMI JOIN master_records USING (id)", "id"),
)

EXACT_VECTOR_MATCHES = f"""
SELECT record_id, master_id AS matched_id, score AS similarity_score, agreement AS confidence_score
FROM {sql.best_by_agreement(sql.rated(_VECTOR_HITS))}
"""

_PLAIN = f"nullif(array_to_string({sql.words('content')}, ' '), '') AS plain"

RESOLVE_EXACT_FIRST = f"""
SELECT record_id,
    CASE WHEN twin IS NOT NULL THEN 'exact' WHEN master_id IS NOT NULL THEN 'judged' ELSE 'none' END
        AS method,
    coalesce(twin, master_id) AS matched_id, if(twin IS NULL, agreement, 1) AS confidence_score
FROM (SELECT id AS record_id, {_PLAIN} FROM {sql.RECORDS})
LEFT JOIN (SELECT {_PLAIN}, min(id) AS twin FROM {sql.MASTERS} GROUP BY ALL) USING (plain)
LEFT JOIN {sql.MATCHES} USING (record_id)
"""

RESUME_RESOLUTION = f"""
SELECT record_id,
    CASE WHEN call_id IS NOT NULL THEN 'kept' WHEN master_id IS NOT NULL THEN 'judged'
         ELSE 'none' END AS origin,
    if(call_id IS NULL, master_id, chosen) AS matched_id,
    coalesce(verdict.confidence_score, agreement) AS confidence_score
FROM incoming_records
LEFT JOIN {sql.LISTWISE_VERDICTS} AS verdict USING (record_id)
LEFT JOIN (
    SELECT record_id, master_id AS document_id, master_id AS chosen FROM {sql.KNOWN_CANDIDATES})
    USING (record_id, document_id)
LEFT JOIN {sql.best_by_combined_score(sql.rated(sql.CANDIDATES))} USING (record_id)
"""


def _blocked_matches(masters: str) -> str:
    hits = sql.nearest_texts(sql.RECORDS, masters, "q.block = t.block")
    return sql.best_by_agreement(sql.rated(hits, masters))


REFRESH_MATCHES = f"""
SELECT record_id, old.master_id AS old_id, new.master_id AS new_id,
       old.agreement AS old_confidence, new.agreement AS new_confidence
FROM {_blocked_matches(sql.MASTERS)} AS old
FULL JOIN {_blocked_matches(sql.documents(sql.LIVE_MASTER, "id"))} AS new USING (record_id)
WHERE old_id IS DISTINCT FROM new_id OR old_confidence IS DISTINCT FROM new_confidence
"""

EXPORT_MATCHES = f"""
SELECT id AS record_id, r.content AS from_text, source AS to_text, {_SCORES}
FROM {sql.RECORDS} AS r LEFT JOIN {sql.MATCHES} ON id = record_id
"""

TRIAGE_MATCHES = f"""
WITH leaders AS (
    SELECT record_id, master_id AS matched_id, lead(master_id) OVER best AS runner_up_id,
           agreement AS confidence_score, round(agreement - lead(agreement) OVER best, 6) AS margin
    FROM {sql.rated(sql.CANDIDATES)}
    WINDOW best AS (PARTITION BY record_id ORDER BY agreement DESC, score DESC, master_id)
    QUALIFY row_number() OVER best = 1)
SELECT *,
    CASE WHEN matched_id IS NULL THEN 'unmatched' WHEN confidence_score < 0.5 THEN 'reject'
         WHEN confidence_score >= 0.8 AND coalesce(margin, 1) >= 0.05 THEN 'accept'
         ELSE 'review' END AS decision
FROM (SELECT record_id FROM incoming_records) LEFT JOIN leaders USING (record_id)
"""

ENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT record_id, master_id FROM candidate_pairs WHERE score >= 0.8),
steps AS MATERIALIZED (
    SELECT DISTINCT a.master_id AS a, b.master_id AS b FROM links a JOIN links b USING (record_id)),
reach AS (
    SELECT master_id, master_id AS reached FROM links
    UNION SELECT master_id, b FROM reach JOIN steps ON reached = a),
members AS (
    FROM links JOIN (SELECT master_id, min(reached) AS cluster_id FROM reach GROUP BY ALL)
    USING (master_id)),
sizes AS (
    SELECT cluster_id, count(DISTINCT record_id) AS records, count(DISTINCT master_id) AS masters
    FROM members GROUP BY ALL)
SELECT DISTINCT record_id, cluster_id, coalesce(records, 1) AS n_records,
       coalesce(masters, 0) AS n_masters
FROM candidate_pairs LEFT JOIN members USING (record_id) LEFT JOIN sizes USING (cluster_id)
"""
