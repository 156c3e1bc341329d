"""DuckDB reference queries for the master table maintenance jobs."""

from namesake.jobs import sql_parts as sql

_COMPARED_VERSIONS = f"""(
    SELECT id, old.fields AS before, new.fields AS after, variants,
           old.content AS old_content, new.content AS new_content
    FROM (SELECT id, [{sql.COLUMNS}] AS fields, {sql.CONTENT} AS content FROM master_records) AS old
    FULL JOIN (
        SELECT id, first([{sql.COLUMNS}]) AS fields, first({sql.CONTENT}) AS content,
               count(DISTINCT [{sql.COLUMNS}]) AS variants
        FROM master_revision WHERE id IS NOT NULL GROUP BY id) AS new USING (id))"""

TABLE_CHANGES = f"""
SELECT id,
    CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    if(change_type = 'update', array_to_string(list_filter(
        {list(sql.ATTRIBUTE_NAMES)}, lambda name, i: before[i] IS DISTINCT FROM after[i]), ','), NULL)
        AS changed_columns,
    coalesce(new_content, old_content) AS content
FROM {_COMPARED_VERSIONS} WHERE coalesce(variants, 1) = 1 AND before IS DISTINCT FROM after
"""

APPLY_MASTER_CHANGES = f"SELECT * FROM {sql.LIVE_MASTER}"

UPSERT_MASTER_REVISION = f"""
SELECT id, id AS given_id,
    CASE WHEN before IS NULL THEN 'inserted'
         WHEN variants = 1 AND before IS DISTINCT FROM after THEN 'updated'
         ELSE 'kept' END AS outcome,
    if(variants = 1, new_content, old_content) AS content
FROM {_COMPARED_VERSIONS} WHERE before IS NOT NULL OR variants = 1
UNION ALL
SELECT greatest({sql.MAX_MASTER_ID}, (SELECT max(id) FROM master_revision))
           + row_number() OVER (ORDER BY {", ".join(f"{name} NULLS FIRST" for name in sql.ATTRIBUTE_NAMES)}),
       NULL, 'inserted', {sql.CONTENT}
FROM (SELECT DISTINCT * FROM master_revision WHERE id IS NULL)
"""

MASTER_HISTORY = f"""
SELECT id, commit_version AS valid_from, lead(commit_version) OVER states AS valid_to,
       coalesce(lead(change_type) OVER states = 'delete', false) AS ended_by_delete,
       {sql.CONTENT} AS content
FROM (
    SELECT DISTINCT * FROM master_changes WHERE commit_version > 0
    UNION ALL BY NAME SELECT *, 0 AS commit_version, 'insert' AS change_type FROM master_records)
WINDOW states AS (PARTITION BY id ORDER BY commit_version)
QUALIFY change_type <> 'delete'
"""

PROMOTE_UNMATCHED = f"""
WITH firms AS (
    SELECT *, count(*) OVER firm AS n_records FROM incoming_records
    WHERE trim(company_name, ' ') <> ''
      AND record_id NOT IN (SELECT record_id FROM {sql.MATCHES} WHERE agreement >= 0.5)
    WINDOW firm AS (PARTITION BY {sql.normalize_values("[company_name, city]")})
    QUALIFY row_number() OVER (firm ORDER BY {sql.N_NON_BLANK} DESC, record_id) = 1)
SELECT record_id, {sql.MAX_MASTER_ID} + row_number() OVER (ORDER BY record_id) AS id,
       n_records, {sql.COLUMNS}
FROM firms
"""

ENRICH_MASTER = f"""
WITH ballots AS (
    SELECT master_id AS id, record_id, unnest({list(sql.ATTRIBUTE_NAMES)}) AS attribute,
           trim(unnest([{sql.COLUMNS}]), ' ') AS proposed_value, unnest(other) AS stored_value
    FROM {sql.MATCHES} JOIN incoming_records USING (record_id) WHERE agreement >= 0.8)
SELECT id, attribute, proposed_value, count(*) AS n_votes,
       sum(count(*)) OVER (PARTITION BY id, attribute)::BIGINT AS n_voters
FROM ballots WHERE stored_value IS NULL AND proposed_value <> ''
GROUP BY id, attribute, proposed_value
QUALIFY row_number() OVER (PARTITION BY id, attribute ORDER BY count(*) DESC, min(record_id)) = 1
"""

_SAME_BLOCK = f"""(
    SELECT a.id AS a, b.id AS b, a.fields AS own, b.fields AS other
    FROM {sql.MASTERS} AS a JOIN {sql.MASTERS} AS b ON a.block = b.block AND a.id <> b.id)"""

MASTER_DUPLICATE_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a, b FROM {sql.agreement(_SAME_BLOCK)} WHERE agreement >= 0.85),
reach AS (
    SELECT id, id AS reached FROM master_records
    UNION SELECT id, b FROM reach JOIN links ON reached = a)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       first(id) OVER (PARTITION BY group_id ORDER BY {sql.N_NON_BLANK} DESC, id) AS survivor_id
FROM (SELECT id, min(reached) AS group_id FROM reach GROUP BY id) JOIN master_records USING (id)
"""

_COALESCED_COLUMNS = ", ".join(
    f"""coalesce(
        first({name} ORDER BY id <> survivor_id, id) FILTER (trim({name}, ' ') <> ''),
        first({name} ORDER BY id <> survivor_id)) AS {name}"""
    for name in sql.ATTRIBUTE_NAMES
)

MERGE_MASTER_DUPLICATES = f"""
WITH merged AS MATERIALIZED (
    SELECT survivor_id AS id, *, {sql.CONTENT} AS content FROM (
        SELECT survivor_id, {_COALESCED_COLUMNS},
               coalesce(list(id ORDER BY id) FILTER (id <> survivor_id), []) AS retired_ids
        FROM ({MASTER_DUPLICATE_GROUPS}) JOIN master_records USING (id) GROUP BY survivor_id))
SELECT id, {sql.COLUMNS}, content, retired_ids, sq_norm FROM {sql.with_vector_summary("merged")}
"""

# The exact result set. The near-duplicate search is approximate and returns a subset of it.
ALL_NEAR_DUPLICATES = f"""
SELECT record_id AS id_a, master_id AS id_b, score AS similarity_score
FROM {sql.nearest_texts(sql.MASTERS, sql.MASTERS, "q.id < t.id", k="1e18")} WHERE score >= 0.9
"""
