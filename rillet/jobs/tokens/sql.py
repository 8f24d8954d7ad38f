"""DuckDB reference queries that define the expected output of the token jobs."""

from rillet.jobs.sql_parts import (
    DENSE_STORED_VECTORS,
    SPARSE_POINTS,
    elements,
    is_vector,
)

_COUNTS = f"""
points AS (SELECT * FROM labeled_points WHERE isfinite(label) AND {is_vector("features", 16)}),
probes AS (SELECT * FROM probe_points WHERE {is_vector("features", 16)}),
probe_tokens AS (SELECT probe_id, batch_id, pos, x AS token_value FROM {elements("probes")}),
labels AS (SELECT label, count(*) AS n FROM points GROUP BY label),
counts AS (
    SELECT label, pos, x AS token_value, count(*) AS token_count
    FROM {elements("points")} GROUP BY ALL)"""

TOKEN_COUNTS = f"WITH {_COUNTS} SELECT * FROM counts"

STORED_TOKENS = f"""
WITH {DENSE_STORED_VECTORS}
SELECT vector_id, pos, label, x AS token_value FROM {elements("stored")} WHERE label IS NOT NULL"""

LABEL_TOTALS = f"""
WITH {_COUNTS}
SELECT label, sum(token_count)::BIGINT AS label_total, count(*) AS n_tokens
FROM counts GROUP BY label"""

COUNTS_NEEDED_BY_PROBES = f"""
WITH {_COUNTS}
SELECT * FROM counts SEMI JOIN probe_tokens USING (pos, token_value)"""

PROBE_LOOKUPS = f"""
WITH {_COUNTS}
SELECT probe_id, label, list(coalesce(token_count, 0) ORDER BY pos) AS token_counts,
    16 * any_value(n) AS label_total
FROM (SELECT * FROM probe_tokens, labels) LEFT JOIN counts USING (label, pos, token_value)
GROUP BY probe_id, label"""

PROBE_LOOKUPS_ON_ARRIVAL = f"""
WITH {_COUNTS},
visible AS (
    SELECT asked.batch_id, label, features
    FROM (SELECT DISTINCT batch_id FROM probes) asked
    JOIN points ON points.batch_id <= asked.batch_id),
labels_then AS (SELECT batch_id, label, count(*) AS n FROM visible GROUP BY ALL),
counts_then AS (
    SELECT batch_id, label, pos, x AS token_value, count(*) AS token_count
    FROM {elements("visible")} GROUP BY ALL)
SELECT probe_id, label, list(coalesce(token_count, 0) ORDER BY pos) AS token_counts,
    16 * any_value(n) AS label_total
FROM probe_tokens JOIN labels_then USING (batch_id)
LEFT JOIN counts_then USING (batch_id, label, pos, token_value)
GROUP BY probe_id, label"""

CATEGORICAL_PREDICTIONS = f"""
WITH {_COUNTS},
positions AS (SELECT pos, count(DISTINCT token_value) AS v FROM counts GROUP BY pos),
scores AS (
    SELECT probe_id, label, ln(n + 1) + sum(ln((coalesce(token_count, 0) + 1) / (n + v))) AS score
    FROM (SELECT * FROM probe_tokens, labels) JOIN positions USING (pos)
    LEFT JOIN counts USING (label, pos, token_value)
    GROUP BY probe_id, label, n),
margins AS (SELECT *, score - max(score) OVER (PARTITION BY probe_id) AS margin FROM scores)
SELECT probe_id, min(label) FILTER (margin >= -1e-9) AS predicted_label,
    arg_min(exp(margin), label) FILTER (margin >= -1e-9) / sum(exp(margin)) AS probability
FROM margins GROUP BY probe_id"""

FEATURE_INFORMATION = f"""
WITH {_COUNTS},
cells AS (
    SELECT *, token_count::DOUBLE AS c, (SELECT count(*) FROM points) AS all_rows,
        sum(token_count) OVER (PARTITION BY pos, token_value) AS v
    FROM counts JOIN labels USING (label))
SELECT pos, count(DISTINCT token_value) AS n_values,
    sum(c / all_rows * ln(c * all_rows / (n * v))) AS mutual_information
FROM cells GROUP BY pos"""

VOCABULARY_COUNTS = """
WITH used AS (SELECT * FROM labeled_words JOIN vocabulary USING (word) WHERE isfinite(label)),
labels AS (SELECT label, count(*) AS label_total FROM used GROUP BY label)
SELECT label, word_index, word, coalesce(n, 0) AS token_count, label_total
FROM (SELECT * FROM labels, vocabulary)
LEFT JOIN (SELECT label, word_index, count(*) AS n FROM used GROUP BY ALL)
    USING (label, word_index)"""

SPARSE_TOKEN_COUNTS = f"""
WITH {SPARSE_POINTS},
labeled AS (SELECT * FROM entries JOIN sparse_labels USING (label))
SELECT label, j + 1 AS pos, x AS token_value, count(*) AS token_count FROM labeled GROUP BY ALL
UNION ALL
SELECT label, j + 1, 0, n - count(*) FROM labeled GROUP BY label, j, n HAVING count(*) < n"""

SPARSE_TOKEN_UPSERTS = f"""
WITH {SPARSE_POINTS}
SELECT batch_id, label, j + 1 AS pos, x AS token_value,
    (sum(count(*)) OVER so_far)::BIGINT AS token_count,
    if(row_number() OVER so_far = 1, 'inserted', 'updated') AS change_type
FROM entries WHERE isfinite(label) GROUP BY batch_id, label, j, x
WINDOW so_far AS (PARTITION BY label, j, x ORDER BY batch_id)"""

# Exact counts used as ground truth for the cardinality and frequent-word estimates.
EXACT_CARDINALITIES = f"""
WITH vectors AS (
    SELECT 'labeled_points' AS table_name, features
    FROM labeled_points WHERE {is_vector("features", 16)}
    UNION ALL
    SELECT 'unlabeled_points', features FROM unlabeled_points WHERE {is_vector("features", 5)})
SELECT table_name, pos, count(*) AS n_rows, count(DISTINCT x) AS n_values
FROM {elements("vectors")} GROUP BY ALL"""

EXACT_WORD_COUNTS = """
SELECT label, word, count(*) AS n, (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS label_total
FROM labeled_words WHERE isfinite(label) AND word IS NOT NULL GROUP BY label, word"""
