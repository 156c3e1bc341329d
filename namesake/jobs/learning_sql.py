"""DuckDB reference queries for the learning jobs that have a closed-form solution."""

from namesake.jobs import sql_parts as sql

# Isotonic regression by the max-min formula: fit(i) = max over a <= i of min over b >= i of mean(a..b).
CALIBRATE_CONFIDENCE = f"""
WITH levels AS (
    SELECT model_name,
           round(confidence_score::VARCHAR::DECIMAL(30, 20) * 100)::INT AS confidence_pct,
           count(*) AS n_examples, count(*) FILTER (is_match) AS n_true
    FROM {sql.PARSED_REPLIES} JOIN {sql.LABELS} USING (record_id, master_id)
    WHERE judge_mode = 'pairwise' AND error IS NULL GROUP BY ALL),
spans AS (
    SELECT model_name, a.confidence_pct AS low, b.confidence_pct AS high,
           sum(b.n_true) OVER span / sum(b.n_examples) OVER span AS rate
    FROM levels AS a JOIN levels AS b USING (model_name) WHERE low <= high
    WINDOW span AS (PARTITION BY model_name, a.confidence_pct ORDER BY b.confidence_pct)),
lowest AS (
    SELECT levels.*, low, min(rate) AS rate FROM levels JOIN spans USING (model_name)
    WHERE confidence_pct BETWEEN low AND high GROUP BY ALL)
SELECT model_name, confidence_pct, n_examples, n_true, max(rate) AS calibrated
FROM lowest GROUP BY ALL
"""

LEARN_ABBREVIATIONS = f"""
WITH texts AS (
    SELECT record_id, master_id, unnest(['company_name', 'street']) AS attribute,
           {sql.words("unnest([r.company_name, r.street])")} AS own,
           {sql.words("unnest([m.company_name, m.street])")} AS other
    FROM {sql.LABELS} JOIN incoming_records AS r USING (record_id)
    JOIN master_records AS m ON id = master_id WHERE is_match),
aligned AS (
    SELECT DISTINCT record_id, master_id, attribute, unnest(own) AS short_form,
           unnest(other) AS long_form
    FROM texts WHERE len(own) = len(other))
SELECT attribute, short_form, long_form, count(*) AS n_pairs, count(DISTINCT master_id) AS n_masters
FROM aligned
WHERE length(short_form) < length(long_form)
  AND long_form LIKE array_to_string(string_split(short_form, ''), '%') || '%'
GROUP BY ALL HAVING count(*) >= 2
"""
