"""DuckDB reference queries for the expected output of the ingest jobs."""

from rillet.jobs.sql_parts import DENSE_STORED_VECTORS, PARSED_LINES, all_finite

DELIVERY_LOG = """
WITH marks AS (
    SELECT batch_id, max(max(event_ts)) OVER (
        ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM labeled_points GROUP BY batch_id)
SELECT batch_id, (row_number() OVER (ORDER BY batch_id) - 1)::INT AS batch_seq, count(*) AS n_rows,
    (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS rows_so_far,
    count(*) FILTER (event_ts < latest_before) AS n_late
FROM labeled_points JOIN marks USING (batch_id) GROUP BY batch_id"""

LINE_PARSE_RESULTS = f"""
WITH {PARSED_LINES}
SELECT line_id, accepted, CASE WHEN accepted THEN numbers[5] END AS label,
    CASE WHEN accepted THEN numbers[1:4] END AS features
FROM lines"""

QUARANTINED_POINTS = f"""
SELECT point_id, batch_id, CASE
        WHEN label IS NULL OR NOT isfinite(label) THEN 'bad_label'
        WHEN features IS NULL THEN 'no_features'
        WHEN len(features) <> 16 THEN 'wrong_length'
        WHEN NOT {all_finite("features")} THEN 'not_finite'
        WHEN list_min(features) < 0 THEN 'negative'
    END AS reason, count(*) AS n_copies
FROM labeled_points WHERE reason IS NOT NULL GROUP BY ALL"""

INDEXED_WORDS = """
SELECT message_id, word, word_index::DOUBLE AS word_index
FROM labeled_words JOIN vocabulary USING (word)"""

ASSEMBLED_LINE_ITEMS = f"""
SELECT * FROM (
    SELECT l_orderkey, l_linenumber, l_returnflag,
        [l_quantity, l_discount, l_tax, l_linenumber]::DOUBLE[] AS features
    FROM lineitem)
WHERE {all_finite("features")}"""

STORED_AS_LABELED_POINTS = f"""
WITH {DENSE_STORED_VECTORS}
SELECT vector_id, label, features FROM stored WHERE label IS NOT NULL"""

DOUBLED_WORDS = "SELECT message_id, word || ' ' || word AS doubled FROM labeled_words"

DOUBLED_WORDS_BY_BATCH = """
SELECT batch_id, message_id, word || ' ' || word AS doubled FROM labeled_words"""

DISTINCT_POINTS_PER_BATCH = """
SELECT batch_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct
FROM (SELECT batch_id, label, features, count(*) AS copies FROM labeled_points GROUP BY ALL)
GROUP BY batch_id"""

DISTINCT_VECTORS_PER_BATCH = f"""
WITH {DENSE_STORED_VECTORS}
SELECT batch_id, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(copies) AS n_distinct
FROM (SELECT DISTINCT batch_id FROM stored_vectors)
LEFT JOIN (SELECT batch_id, label, features, count(*) AS copies FROM stored GROUP BY ALL)
    USING (batch_id)
GROUP BY batch_id"""

# Exact baseline for the approximate distinct point counts.
EXACT_RUNNING_DISTINCT_POINTS = f"""
WITH firsts AS (SELECT min(batch_id) AS first_batch FROM labeled_points GROUP BY label, features)
SELECT batch_id, n_rows, n_distinct AS batch_distinct,
    (SELECT count(*) FROM firsts WHERE first_batch <= batch_id) AS total_distinct
FROM ({DISTINCT_POINTS_PER_BATCH})"""

EVENTS_PER_TYPE = (
    "SELECT event_type, count(*) AS n_events FROM events GROUP BY event_type"
)
