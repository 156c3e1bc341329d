"""DuckDB reference queries for the search jobs."""

from namesake.jobs import sql_parts as sql

_HIT_COLUMNS = "record_id, hit_rank, master_id, score AS similarity_score"
_SINGLE_QUERY = "(SELECT 0 AS id, 'Copper Lantern Freight' AS content)"
_CITY = "nullif(lower(trim(city, ' ')), '') AS city"
_REQUESTS = f"""(
    SELECT request_id AS id, query_text AS content, num_results, {_CITY} FROM search_requests)"""
_MASTERS_WITH_CITY = (
    f"(SELECT id, {sql.CONTENT} AS content, {_CITY} FROM master_records)"
)
_SAME_CITY = "q.city IS NULL OR q.city = t.city"

SEARCH_INDEX = f"""
SELECT hit_rank, master_records.*, {sql.CONTENT} AS content, score AS similarity_score
FROM {sql.nearest_texts(_SINGLE_QUERY, sql.MASTERS)} JOIN master_records ON id = master_id
"""

SEARCH_BATCH = f"""
SELECT record_id AS request_id, hit_rank, id, content, score AS similarity_score
FROM {sql.nearest_texts(_REQUESTS, _MASTERS_WITH_CITY, _SAME_CITY, k="coalesce(num_results, 3)")}
JOIN {sql.MASTERS} ON id = master_id
"""

KNN_JOIN = f"SELECT {_HIT_COLUMNS} FROM {sql.nearest_texts(sql.RECORDS, sql.MASTERS)}"

KNN_JOIN_BLOCKED = f"""
SELECT {_HIT_COLUMNS} FROM {sql.nearest_texts(sql.RECORDS, sql.MASTERS, "q.block = t.block")}
"""

_INCOMING_VECTORS = sql.dense_vectors("incoming_vectors", "record_id")
_MASTER_VECTORS = sql.dense_vectors("master_vectors", "id")

VECTOR_KNN_JOIN = (
    f"SELECT {_HIT_COLUMNS} FROM {sql.nearest(_INCOMING_VECTORS, _MASTER_VECTORS)}"
)

FUSE_CANDIDATES = f"""
WITH fused AS (
    SELECT record_id, master_id, outside.hit_rank AS outside_rank, lexical.hit_rank AS lexical_rank,
           coalesce(1 / (60 + outside_rank), 0) + coalesce(1 / (60 + lexical_rank), 0) AS score
    FROM {sql.rank_candidates(sql.KNOWN_CANDIDATES)} AS outside
    FULL JOIN ({KNN_JOIN_BLOCKED}) AS lexical USING (record_id, master_id))
SELECT record_id, hit_rank, master_id, outside_rank, lexical_rank, score AS fused_score
FROM {sql.rank_candidates("fused")} WHERE hit_rank <= 3
"""

COLLECT_CANDIDATES = f"""
SELECT record_id, count(*)::INT AS n_candidates, list(master_id ORDER BY hit_rank) AS master_ids,
       list(score ORDER BY hit_rank) AS scores
FROM {sql.rank_candidates(sql.CANDIDATES)} GROUP BY record_id
"""

_WORD = f"unnest(list_distinct({sql.words('content')})) AS word"

RESCORE_BY_RARITY = f"""
WITH own AS (SELECT id AS record_id, {_WORD} FROM {sql.RECORDS}),
other AS (SELECT id AS master_id, {_WORD} FROM {sql.MASTERS}),
weights AS (
    SELECT word,
           (1 + ln(((SELECT count(*) FROM master_records) + 1) / (count(master_id) + 1))) ^ 2
               AS square
    FROM (FROM own UNION ALL BY NAME FROM other) GROUP BY word),
own_lengths AS (SELECT record_id, sum(square) AS a FROM own JOIN weights USING (word) GROUP BY ALL),
other_lengths AS (
    SELECT master_id, sum(square) AS b FROM other JOIN weights USING (word) GROUP BY ALL),
shared AS (
    SELECT record_id, master_id, sum(square) AS dot
    FROM {sql.CANDIDATES} JOIN own USING (record_id) JOIN other USING (master_id, word)
    JOIN weights USING (word) GROUP BY ALL)
SELECT record_id, master_id, coalesce({sql.round_score("dot / sqrt(a * b)")}, 0) AS rarity_score,
       row_number() OVER (
           PARTITION BY record_id ORDER BY rarity_score DESC, score DESC, master_id
       )::INT AS new_rank
FROM {sql.KNOWN_CANDIDATES} LEFT JOIN shared USING (record_id, master_id)
LEFT JOIN own_lengths USING (record_id) LEFT JOIN other_lengths USING (master_id)
"""
