"""DuckDB reference queries for the expected output of the k-means jobs.

Centers have columns ``model, cluster_id, center, weight``. Points have columns ``id, features``.
"""

from rillet.jobs.sql_parts import all_finite, elements, is_vector


def _sq_dist(left: str, right: str) -> str:
    return f"list_sum(list_transform({left}, lambda x, j: (x - {right}[j]) * (x - {right}[j])))"


def _assign_clusters_sql(points: str, centers: str, on: str = "true") -> str:
    """Build a subquery that assigns each point to its nearest center in every model."""
    return f"""(
    SELECT p.*, model, cluster_id, {_sq_dist("p.features", "c.center")} AS sq_dist
    FROM {points} p JOIN {centers} c ON {on}
    QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY sq_dist, cluster_id) = 1)"""


def _update_centers_sql(
    points: str, centers: str, on: str = "true", weight: str = "weight"
) -> str:
    """Build a subquery returning the centers after one update step and the distance each moved."""
    return f"""(
    SELECT model, cluster_id, step + 1 AS step, new_center AS center, new_weight AS weight,
        coalesce(m, 0) AS n_points, sqrt({_sq_dist("new_center", "old_center")}) AS moved
    FROM (
        SELECT model, cluster_id, step, m, center AS old_center,
            {weight} + coalesce(m, 0) AS new_weight,
            if(m IS NULL, center, list_transform(
                center, lambda x, j: ({weight} * x + s[j]) / ({weight} + m))) AS new_center
        FROM {centers} LEFT JOIN (
            SELECT model, cluster_id, any_value(n) AS m, list(total ORDER BY pos) AS s
            FROM (
                SELECT model, cluster_id, pos, count(*) AS n, sum(x) AS total
                FROM {elements(_assign_clusters_sql(points, centers, on))} GROUP BY ALL)
            GROUP BY model, cluster_id) USING (model, cluster_id)))"""


def _start(condition: str) -> str:
    return f"""start AS (
    SELECT start_name AS model, (generate_subscripts(centers, 1) - 1)::INT AS cluster_id,
        0 AS step, unnest(centers) AS center, unnest(weights) AS weight, 0::BIGINT AS n_points,
        'inf'::DOUBLE AS moved
    FROM judged WHERE status = 'ok' AND {condition})"""


def _batch_kmeans_ctes(max_iter: int, tolerance: float) -> str:
    unconverged = (
        f"(FROM passes QUALIFY max(moved) OVER () > {tolerance} AND step < {max_iter})"
    )
    return f"""passes AS (FROM start UNION ALL FROM {_update_centers_sql("points", unconverged, weight="0")}),
settled AS (FROM passes QUALIFY step = max(step) OVER ())"""


def _embedding_init_ctes(k: int) -> str:
    return f"""points AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS features
    FROM embeddings WHERE {is_vector("embedding", 64)}),
start AS (
    SELECT 0 AS model, (row_number() OVER (ORDER BY id) - 1)::INT AS cluster_id, 0 AS step,
        features AS center, 1::DOUBLE AS weight, 0::BIGINT AS n_points, 'inf'::DOUBLE AS moved
    FROM points ORDER BY id LIMIT {k})"""


def _explode_coords_sql(centers: str) -> str:
    return f"(SELECT *, x AS coord FROM {elements(centers, 'center')})"


_VALIDATED_STARTS = f"""judged AS (
    SELECT *, CASE
        WHEN k < 1 THEN 'bad_k'
        WHEN len(weights) <> len(centers) THEN 'weight_count'
        WHEN len(centers) <> k THEN 'center_count'
        WHEN NOT {all_finite("weights", "x >= 0")} THEN 'bad_weight'
        WHEN len(list_filter(centers, lambda c: {is_vector("c", 5)})) <> k THEN 'bad_center'
        ELSE 'ok' END AS status
    FROM kmeans_starts)"""

_READINGS = f"""{_VALIDATED_STARTS},
batches AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS turn
    FROM unlabeled_points GROUP BY batch_id),
points AS (
    SELECT reading_id AS id, feed_id, batch_id, turn, features
    FROM unlabeled_points JOIN batches USING (batch_id) WHERE {is_vector("features", 5)})"""

_MAIN_START = f"""{_READINGS}, {_start("start_name = 'main'")}"""

_FINE_START = f"""{_READINGS}, {_start("start_name = 'fine'")}"""


def _streaming_kmeans_ctes(init_centers: str = "start", on: str = "true") -> str:
    """Build the ``versions`` and ``final`` CTEs for models initialized from ``init_centers``."""
    in_progress = "(SELECT * FROM versions WHERE step < (SELECT count(*) FROM batches))"
    return f"""versions AS (
    FROM {init_centers} UNION ALL FROM {_update_centers_sql("points", in_progress, f"turn = step + 1 AND {on}")}),
final AS (FROM versions WHERE step = (SELECT count(*) FROM batches))"""


_FINAL_ASSIGNMENT = f"{_MAIN_START}, {_streaming_kmeans_ctes()}, assigned AS {_assign_clusters_sql('points', 'final')}"

START_VALIDATION_RESULTS = f"""
WITH {_VALIDATED_STARTS}, {_start("true")}
SELECT model AS start_name, cluster_id, 'ok' AS status, center, weight FROM start
UNION ALL SELECT start_name, -1, status, NULL, NULL FROM judged WHERE status <> 'ok'"""

NEAREST_FINE_CENTERS = f"""
WITH {_FINE_START} SELECT id AS reading_id, cluster_id, sq_dist FROM {_assign_clusters_sql("points", "start")}"""

CLUSTER_SUMS = f"""
WITH {_MAIN_START}
SELECT cluster_id, pos, count(*) AS n_points, sum(x) AS feature_sum
FROM {elements(_assign_clusters_sql("points", "start"))} GROUP BY ALL"""

CENTERS_AFTER_ONE_UPDATE = f"""
WITH {_FINE_START}
SELECT cluster_id, pos, coord, weight, n_points FROM {_explode_coords_sql(_update_centers_sql("points", "start"))}"""

CONVERGED_CENTERS = f"""
WITH RECURSIVE {_MAIN_START}, {_batch_kmeans_ctes(20, 0.0001)}
SELECT cluster_id, pos, coord, n_points, step AS n_rounds,
    max(moved) OVER () <= 0.0001 AS converged
FROM {_explode_coords_sql("settled")}"""

STREAMED_CENTERS = f"""
WITH RECURSIVE {_MAIN_START}, {_streaming_kmeans_ctes()}
SELECT cluster_id, pos, coord, weight FROM {_explode_coords_sql("final")}"""

CENTER_SNAPSHOTS = f"""
WITH RECURSIVE {_MAIN_START}, {_streaming_kmeans_ctes()}
SELECT batch_id, cluster_id, pos, coord, weight, n_points
FROM {_explode_coords_sql("versions")} JOIN batches ON turn = step"""

STREAMED_CENTERS_PER_FEED = f"""
WITH RECURSIVE {_MAIN_START},
feed_starts AS (
    SELECT start.* REPLACE (feed_id AS model)
    FROM start, (SELECT DISTINCT feed_id FROM points WHERE feed_id IS NOT NULL)),
{_streaming_kmeans_ctes("feed_starts", "feed_id = model")}
SELECT model AS feed_id, cluster_id, pos, coord, weight FROM {_explode_coords_sql("final")}"""

FINAL_ASSIGNMENTS = f"""
WITH RECURSIVE {_FINAL_ASSIGNMENT}
SELECT id AS reading_id, cluster_id AS prediction FROM assigned"""

ASSIGNMENTS_ON_ARRIVAL = f"""
WITH RECURSIVE {_MAIN_START}, {_streaming_kmeans_ctes()}
SELECT id AS reading_id, batch_id, cluster_id AS prediction, sq_dist
FROM {_assign_clusters_sql("points", "versions", "turn = step + 1")}"""

REASSIGNMENTS = f"""
WITH RECURSIVE {_FINAL_ASSIGNMENT}
SELECT arrival.batch_id, arrival.cluster_id AS arrival_cluster,
    assigned.cluster_id AS final_cluster, count(*) AS n_points
FROM {_assign_clusters_sql("points", "versions", "turn = step + 1")} arrival JOIN assigned USING (id)
GROUP BY ALL"""

FARTHEST_POINTS = f"""
WITH RECURSIVE {_FINAL_ASSIGNMENT}
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY sq_dist DESC, id))::INT AS place,
    id AS reading_id, sq_dist
FROM assigned QUALIFY place <= 20"""

SILHOUETTES = f"""
WITH RECURSIVE {_FINAL_ASSIGNMENT},
moments AS (
    SELECT cluster_id AS other, pos, count(*) AS n, avg(x) AS mean, var_pop(x) AS variance
    FROM {elements("assigned")} GROUP BY ALL),
distances AS (
    SELECT id, cluster_id, other, n, sum((x - mean) * (x - mean) + variance) AS mean_sq_dist
    FROM {elements("assigned")} JOIN moments USING (pos) GROUP BY ALL),
sides AS (
    SELECT id, cluster_id, min(mean_sq_dist) FILTER (other <> cluster_id) AS b,
        min(mean_sq_dist * n / nullif(n - 1, 0)) FILTER (other = cluster_id) AS a
    FROM distances GROUP BY id, cluster_id)
SELECT cluster_id, count(*) AS n_points,
    avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM sides GROUP BY cluster_id"""

# Acceptable lower and upper bounds for each approximate percentile.
DISTANCE_PERCENTILE_BOUNDS = f"""
WITH RECURSIVE {_FINAL_ASSIGNMENT},
sorted AS (
    SELECT cluster_id, unnest([50, 90, 99]) AS pct, count(*) AS n_points,
        list(sq_dist ORDER BY sq_dist) AS ascending
    FROM assigned GROUP BY cluster_id)
SELECT cluster_id, pct, n_points,
    ascending[greatest(1, floor(n_points * (pct - 0.5) / 100))::BIGINT] AS lowest,
    ascending[ceil(n_points * (pct + 0.5) / 100)::BIGINT] AS highest
FROM sorted"""

STREAMING_VS_BATCH = f"""
WITH RECURSIVE {_FINAL_ASSIGNMENT}, {_batch_kmeans_ctes(10, -1)},
iterated AS {_assign_clusters_sql("points", "settled")},
counts AS (
    SELECT cluster_id, count(assigned.model) AS n_stream, count(iterated.model) AS n_batch,
        count(assigned.model || iterated.model) AS n_both
    FROM assigned FULL JOIN iterated USING (id, cluster_id)
    GROUP BY cluster_id)
SELECT cluster_id, sqrt({_sq_dist("final.center", "settled.center")}) AS center_gap,
    coalesce(n_stream, 0) AS n_stream, coalesce(n_batch, 0) AS n_batch,
    coalesce(n_both, 0) AS n_both
FROM final JOIN settled USING (cluster_id) LEFT JOIN counts USING (cluster_id)"""

COST_PER_START = f"""
WITH RECURSIVE {_READINGS}, {_start("true")}, {_streaming_kmeans_ctes()}
SELECT start_name, k, count(DISTINCT cluster_id)::INT AS n_used, coalesce(sum(sq_dist), 0) AS cost
FROM judged LEFT JOIN {_assign_clusters_sql("points", "final")} ON model = start_name
WHERE status = 'ok' GROUP BY start_name, k"""

FITTED_EMBEDDING_CENTERS = f"""
WITH {_embedding_init_ctes(4)}
SELECT cluster_id, pos, coord, weight FROM {_explode_coords_sql(_update_centers_sql("points", "start"))}"""

CLUSTER_TOKENS_PER_LABEL = f"""
WITH {_embedding_init_ctes(16)},
counts AS (
    SELECT label, cluster_id, count(*) AS n
    FROM {_assign_clusters_sql("points", _update_centers_sql("points", "start"))} GROUP BY ALL),
labels AS (SELECT label, count(*) AS label_total FROM points WHERE label IS NOT NULL GROUP BY label)
SELECT label, cluster_id, coalesce(n, 0) AS token_count, label_total
FROM (SELECT * FROM labels, start) LEFT JOIN counts USING (label, cluster_id)"""

# Baseline clustering. A learned clustering should have an equal or lower cost.
CLUSTERS_FROM_FIRST_EMBEDDINGS = f"""
WITH RECURSIVE {_embedding_init_ctes(10)}, {_batch_kmeans_ctes(20, 0)}
SELECT id AS vec_id, cluster_id AS prediction FROM {_assign_clusters_sql("points", "settled")}"""
