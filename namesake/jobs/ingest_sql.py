"""DuckDB reference queries for the expected results of the ingest jobs."""

from namesake.jobs import sql_parts as sql

READ_RECORDS = f"""
SELECT file_id, line_no, list_count(fields)::INT AS n_values, content FROM {sql.INCOMING_LINES}
"""

INFER_CSV_TYPES = rf"""
WITH cells AS (
    SELECT file_id, generate_subscripts(fields, 1) - 1 AS column_no, unnest(fields) AS v, line_no
    FROM {sql.INCOMING_LINES}),
columns AS (
    SELECT file_id, generate_subscripts(names, 1) - 1 AS column_no, unnest(names) AS column_name
    FROM {sql.csv_headers("incoming_csv")} WHERE accepted)
SELECT file_id, column_no::INT AS column_no, column_name,
    CASE WHEN count(v) = 0 THEN 'string'
         WHEN bool_and(v ~ '^[+-]?\d+$') AND count(try_cast(v AS INT)) = count(v) THEN 'int'
         WHEN bool_and(v ~ '^[+-]?\d+$') AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
         WHEN bool_and(v ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN 'double'
         WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
         WHEN count(try_strptime(v, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])) < count(v) THEN 'string'
         WHEN bool_and(v ~ '^\d{{4}}-\d\d-\d\d$') THEN 'date'
         WHEN bool_and(v ~ '^\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?$') THEN 'timestamp'
         ELSE 'string' END AS inferred_type,
    count(v) AS n_values, count(line_no) - count(v) AS n_nulls
FROM columns LEFT JOIN cells USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
"""

CLEAN_COLUMN_NAMES = f"""
SELECT side, file_id, (i - 1)::INT AS column_no, raw_names[i] AS raw_name, names[i] AS clean_name,
       lowered[i] IN ('id', 'content')
           OR count(*) OVER (PARTITION BY side, file_id, lowered[i]) > 1 AS clash
FROM (
    SELECT *, generate_subscripts(names, 1) AS i FROM (
        SELECT 'master' AS side, * FROM {sql.csv_headers("master_csv")}
        UNION ALL SELECT 'incoming', * FROM {sql.csv_headers("incoming_csv")}))
"""

QUARANTINE_CSV_LINES = f"""
SELECT side, file_id, line_no, problem, line_text FROM (
    SELECT 'master' AS side, * FROM {sql.csv_lines("master_csv")}
    UNION ALL SELECT 'incoming', * FROM {sql.csv_lines("incoming_csv")})
WHERE problem IS NOT NULL
"""

INGEST_MASTER_CSV = f"SELECT * FROM {sql.MASTER_LINES}"

SERIALIZE_RECORDS = f"SELECT *, {sql.CONTENT} AS content FROM master_records"

WRITE_MASTER = SERIALIZE_RECORDS

APPEND_MASTER = f"""
SELECT id + {sql.MAX_MASTER_ID} AS id, NULL::BIGINT AS previous_id, file_id, line_no, content
FROM {sql.MASTER_LINES}
UNION ALL SELECT id, id, NULL, NULL, {sql.CONTENT} FROM master_records
"""

ASSIGN_IDS = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{name} NULLS FIRST" for name in sql.ATTRIBUTE_NAMES)})
           AS new_id, {sql.COLUMNS}
FROM master_revision
"""

CHECK_PRIMARY_KEY = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT [{sql.COLUMNS}]) AS n_variants,
       CASE WHEN id IS NULL THEN 'null_key' WHEN n_variants = 1 THEN 'repeated'
            ELSE 'conflict' END AS problem
FROM master_revision GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

TO_DOCUMENTS = f"""
SELECT record_id, {sql.CONTENT} AS content, to_json(struct_pack({sql.COLUMNS}))::VARCHAR AS metadata
FROM incoming_records
"""
