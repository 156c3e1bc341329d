"""DuckDB SQL fragments that form a brute-force reference implementation of the library.

They share no code with the Spark implementation, so the two can be cross-checked.
"""

ATTRIBUTE_NAMES = (
    "company_name",
    "street",
    "city",
    "postal_code",
    "phone",
    "description",
)
COLUMNS = ", ".join(ATTRIBUTE_NAMES)
CONTENT = f"concat_ws(' | ', {COLUMNS})"
BLOCKING_KEY = "nullif(ltrim(trim(postal_code, ' '), '0'), '')"
N_NON_BLANK = f"len(list_filter([{COLUMNS}], lambda v: trim(v, ' ') <> ''))"


def normalize_values(values: str) -> str:
    return f"list_transform({values}, lambda v: nullif(lower(trim(v, ' ')), ''))"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def round_score(value: str) -> str:
    return f"round(({value}) * (1 + 1e-14), 6)"


def documents(table: str, key: str) -> str:
    return f"""(
        SELECT {key} AS id, {CONTENT} AS content, {BLOCKING_KEY} AS block,
               {normalize_values(f"[{COLUMNS}]")} AS fields
        FROM {table})"""


RECORDS = documents("incoming_records", "record_id")
MASTERS = documents("master_records", "id")

LIVE_MASTER = f"""(
    SELECT id, {COLUMNS}, {CONTENT} AS content, coalesce(commit_version, 0) AS commit_version
    FROM (FROM master_records UNION ALL BY NAME FROM master_changes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_version DESC NULLS LAST) = 1
        AND change_type IS DISTINCT FROM 'delete')"""

LABELS = """(
    SELECT record_id, master_id, arg_max(is_match, label_id) AS is_match
    FROM match_labels GROUP BY ALL)"""

CANDIDATES = "(SELECT DISTINCT * FROM candidate_pairs)"
KNOWN_CANDIDATES = f"""(
    FROM {CANDIDATES}
    WHERE master_id IN (SELECT id FROM master_records)
      AND record_id IN (SELECT record_id FROM incoming_records))"""


def rank_candidates(candidates: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY record_id ORDER BY score DESC, master_id)::INT AS hit_rank
        FROM {candidates})"""


def trigram_counts(texts: str, dimension: int = 256) -> str:
    """Return hashed trigram counts (`id`, `bucket`, `n`) for a relation of (`id`, `content`)."""
    return f"""(
        SELECT id, (('0x' || left(md5(gram), 8))::BIGINT % {dimension})::INT AS bucket,
               count(*) AS n
        FROM (
            SELECT id, unnest([substr(padded, i, 3) FOR i IN range(1, length(padded) - 1)]) AS gram
            FROM (
                SELECT id, ' ' || array_to_string({words("content")}, ' ') || ' ' AS padded
                FROM {texts}))
        GROUP BY ALL)"""


def with_vector_summary(texts: str, dimension: int = 256) -> str:
    return f"""(
        SELECT texts.*, coalesce(sq_norm, 0)::BIGINT AS sq_norm,
               coalesce(n_buckets, 0)::INT AS n_buckets, top_bucket
        FROM {texts} AS texts LEFT JOIN (
            SELECT id, sum(n * n) AS sq_norm, count(*) AS n_buckets,
                   first(bucket ORDER BY n DESC, bucket) AS top_bucket
            FROM {trigram_counts(texts, dimension)} GROUP BY id) USING (id))"""


def lexical_vectors(texts: str) -> str:
    return f"""(
        SELECT texts.*, [coalesce(counts[b], 0) FOR b IN range(256)]::DOUBLE[256] AS vector
        FROM {texts} AS texts JOIN (
            SELECT id, map(list(bucket::BIGINT), list(n)) AS counts
            FROM {trigram_counts(texts)} GROUP BY id) USING (id))"""


def dense_vectors(table: str, key: str) -> str:
    return f"""(
        SELECT {key} AS id, list_resize(embedding, 64)::DOUBLE[64] AS vector FROM {table}
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0)"""


def nearest(queries: str, targets: str, condition: str = "true", k: str = "3") -> str:
    """Return the top `k` targets for each query, ranked by cosine similarity.

    Both relations have (`id`, `vector`) and are aliased as q and t in the join `condition`.
    """
    scored = f"""(
        WITH q AS MATERIALIZED {queries}, t AS MATERIALIZED {targets}
        SELECT q.id AS record_id, t.id AS master_id, {k} AS k,
               {round_score("array_cosine_similarity(q.vector, t.vector)")} AS score
        FROM q JOIN t ON {condition})"""
    return f"(SELECT * EXCLUDE (k) FROM {rank_candidates(scored)} WHERE hit_rank <= k)"


def nearest_texts(
    records: str, masters: str, condition: str = "true", k: str = "3"
) -> str:
    return nearest(lexical_vectors(records), lexical_vectors(masters), condition, k)


def agreement(pairs: str) -> str:
    """Add `agreement` and `similarities` to a relation with the list columns `own` and `other`.

    DuckDB's edit distance counts bytes, so each pair's characters are first mapped to ASCII.
    """
    alphabet = (
        "array_to_string(list_sort(list_distinct(string_split(p[1] || p[2], ''))), '')"
    )
    ascii_codes = "array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')"
    left, right = (
        f"translate(p[{side}], {alphabet}, {ascii_codes})" for side in (1, 2)
    )
    return f"""(
        SELECT *, {round_score("coalesce(list_avg(similarities), 0)")} AS agreement FROM (
            SELECT *, list_transform(list_zip(own, other), lambda p:
                1 - levenshtein({left}, {right}) / greatest(length(p[1]), length(p[2]))
            ) AS similarities
            FROM {pairs}))"""


def rated(candidates: str, masters: str = MASTERS) -> str:
    """Inner join candidates to records and masters, adding both texts, `agreement` and `reason`."""
    pairs = f"""(
        SELECT c.*, r.content, m.content AS source, r.fields AS own, m.fields AS other
        FROM {candidates} AS c
        JOIN {RECORDS} AS r ON r.id = c.record_id JOIN {masters} AS m ON m.id = c.master_id)"""
    return f"(SELECT *, {reason(ATTRIBUTE_NAMES)} AS reason FROM {agreement(pairs)})"


def reason(attribute_names: tuple[str, ...]) -> str:
    equal_names = (
        f"list_filter({list(attribute_names)}, lambda name, i: similarities[i] = 1)"
    )
    return f"""CASE WHEN len({equal_names}) = 0 THEN 'No attribute is equal.'
               ELSE 'Equal: ' || array_to_string({equal_names}, ', ') || '.' END"""


def best_by_agreement(scored_pairs: str) -> str:
    return _first_per_record(scored_pairs, "agreement")


def best_by_combined_score(scored_pairs: str) -> str:
    return _first_per_record(scored_pairs, round_score("agreement + score"))


def _first_per_record(scored_pairs: str, order_by: str) -> str:
    return f"""(
        FROM {scored_pairs} QUALIFY row_number() OVER (
            PARTITION BY record_id ORDER BY {order_by} DESC, score DESC, master_id) = 1)"""


MATCHES = best_by_agreement(rated(CANDIDATES))

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

PARSED_REPLIES = rf"""(
    SELECT * EXCLUDE (body, id, similarity, confidence, why),
           if(error IS NULL, id, NULL) AS document_id,
           if(error IS NULL, similarity, NULL) AS similarity_score,
           if(error IS NULL, confidence, NULL) AS confidence_score,
           if(error IS NULL, why, NULL) AS reason
    FROM (
        SELECT *,
            try_cast(regexp_extract(body ->> 'document_id', '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS id,
            if(json_type(body -> 'similarity_score') IN {_NUMERIC_TYPES},
               try_cast(body ->> 'similarity_score' AS DOUBLE), NULL) AS similarity,
            if(json_type(body -> 'confidence_score') IN {_NUMERIC_TYPES},
               try_cast(body ->> 'confidence_score' AS DOUBLE), NULL) AS confidence,
            if(json_type(body -> 'reason') = 'VARCHAR', body ->> 'reason', NULL) AS why,
            CASE WHEN reply IS NULL THEN 'no_reply'
                 WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                 WHEN id + similarity + confidence IS NULL OR why IS NULL THEN 'bad_field'
                 WHEN confidence NOT BETWEEN 0 AND 1 THEN 'out_of_range' END AS error
        FROM (SELECT DISTINCT *, try_cast(reply AS JSON) AS body FROM model_replies)))"""

LISTWISE_VERDICTS = f"""(
    SELECT * EXCLUDE (master_id) FROM {PARSED_REPLIES}
    WHERE judge_mode = 'listwise' AND error IS NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY call_id) = 1)"""

BEST_PAIRWISE_VERDICTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY record_id)::INT AS n_verdicts
    FROM (
        FROM {PARSED_REPLIES} WHERE judge_mode = 'pairwise' AND error IS NULL
        QUALIFY row_number() OVER (PARTITION BY record_id, master_id ORDER BY call_id) = 1)
    JOIN {rank_candidates(CANDIDATES)} USING (record_id, master_id)
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY confidence_score DESC, hit_rank) = 1)"""

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_CSV_FIELDS = f"""
    CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') THEN [
        nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(',' || line_text, ',({_CSV_FIELD})', 1)] END"""


def csv_headers(table: str) -> str:
    schema_check = (
        f"lowered = {list(ATTRIBUTE_NAMES)}" if table == "master_csv" else "true"
    )
    return rf"""(
        SELECT *, len(list_distinct(lowered)) = len(names) AND {schema_check} AS accepted
        FROM (SELECT *, [lower(name) FOR name IN names] AS lowered FROM (
            SELECT *, list_transform(raw_names, lambda name, i: coalesce(nullif(regexp_replace(
                regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[^\pL\pN_]+', '_', 'g'), ''),
                '_c' || (i - 1))) AS names
            FROM (
                SELECT file_id, [coalesce(name, '') FOR name IN {_CSV_FIELDS}] AS raw_names
                FROM {table} WHERE line_no = 0))))"""


def csv_lines(table: str) -> str:
    """Return the CSV data lines with their parsed `fields`, header, `content` and `problem`."""
    return f"""(
        SELECT *, coalesce(array_to_string(fields, ' | '), '') AS content,
            CASE WHEN accepted IS NOT TRUE THEN 'refused_file'
                 WHEN line_text = '' THEN 'empty'
                 WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed' END AS problem
        FROM (SELECT *, {_CSV_FIELDS} AS fields FROM {table} WHERE line_no > 0)
        LEFT JOIN {csv_headers(table)} USING (file_id))"""


INCOMING_LINES = f"(FROM {csv_lines('incoming_csv')} WHERE problem IS NULL)"

MASTER_LINES = f"""(
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS id, file_id, line_no,
           {", ".join(f"fields[{i}] AS {name}" for i, name in enumerate(ATTRIBUTE_NAMES, 1))}, content
    FROM {csv_lines("master_csv")} WHERE problem IS NULL)"""

MAX_MASTER_ID = "(SELECT greatest(max(id), 0) FROM master_records)"
