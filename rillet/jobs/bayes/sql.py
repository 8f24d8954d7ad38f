"""DuckDB reference queries for the expected output of the naive Bayes jobs.

The ``model_id`` column identifies the model in both the training rows and the scored rows.
"""

from rillet.jobs.sql_parts import (
    COUNT_POINTS,
    COUNT_PROBES,
    DENSE_STORED_VECTORS,
    PARSED_LINES,
    SPARSE_POINTS,
    elements,
    is_count_vector,
)


def _stats(training_query: str, name: str = "stats") -> str:
    """Build a CTE that aggregates the rows of ``training_query`` into class statistics."""
    return f"""{name} AS (
    SELECT model_id, label, pos, count(*) AS n_rows, sum(x) AS feature_sum
    FROM {elements(f"({training_query})")} GROUP BY ALL)"""


def _model(
    stats_table: str = "stats", smoothing: str = "1", name: str = "model"
) -> str:
    """Build a CTE that computes the log priors and log-likelihoods.

    Totals are summed in sorted order, so floating-point rounding cannot break ties between classes.
    """
    return f"""{name} AS (
    SELECT *, (dense_rank() OVER (PARTITION BY model_id ORDER BY label) - 1)::INT AS class_index,
        ln(n / list_sum(list_sort(list(n) OVER (PARTITION BY model_id, pos)))) AS pi,
        CASE WHEN s = 0 THEN '-inf'::DOUBLE
            ELSE ln(s / list_sum(list_sort(list(s) OVER (PARTITION BY model_id, label))))
        END AS theta
    FROM (SELECT *, n_rows + {smoothing} AS n, feature_sum + {smoothing} AS s FROM {stats_table}))"""


def _scores_cte(
    vectors_query: str, model_table: str = "model", name: str = "scores"
) -> str:
    """Build a CTE that scores each row of ``vectors_query`` against every class.

    The query must select ``model_id, id, features``.
    """
    return f"""{name} AS (
    SELECT *, margin - ln(sum(exp(margin)) OVER vector) AS log_probability,
        exp(margin) / sum(exp(margin)) OVER vector AS probability,
        row_number() OVER (vector ORDER BY raw_score DESC, label) = 1 AS wins
    FROM (
        SELECT model_id, id, label, class_index,
            first(pi ORDER BY pos) + sum(if(x > 0, x * theta, 0) ORDER BY pos) AS raw_score,
            raw_score - max(raw_score) OVER (PARTITION BY model_id, id) AS margin
        FROM {elements(f"({vectors_query})")} JOIN {model_table} USING (model_id, pos)
        GROUP BY model_id, id, label, class_index)
    WINDOW vector AS (PARTITION BY model_id, id))"""


_PREDICTIONS_CTE = """winners AS (
    SELECT model_id, id, class_index::DOUBLE AS prediction, label AS predicted_label, probability
    FROM scores WHERE wins)"""

_GLOBAL_MODEL = (
    f"{COUNT_POINTS}, {_stats('SELECT 0 AS model_id, * FROM points')}, {_model()}"
)

_ALL_PROBES = "SELECT 0 AS model_id, probe_id AS id, features FROM probes"

_PROBE_SCORES = f"{_GLOBAL_MODEL}, {COUNT_PROBES}, {_scores_cte(_ALL_PROBES)}"

_HELD_OUT_SCORES = f"""{COUNT_POINTS},
{_stats("SELECT 0 AS model_id, * FROM points WHERE fold <> 0")}, {_model()},
{_scores_cte("SELECT 0 AS model_id, row_id AS id, features FROM points WHERE fold = 0")},
truth AS (SELECT row_id AS id, label AS true_label FROM points WHERE fold = 0)"""

_CUMULATIVE_ROWS = """SELECT model_id, label, features
        FROM batches JOIN points ON points.batch_id <= model_id"""

_HISTORY = f"""{COUNT_POINTS},
batches AS (
    SELECT batch_id AS model_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous
    FROM points GROUP BY batch_id),
{_stats(_CUMULATIVE_ROWS)}, {_model()}"""

_DELTAS = f"""deltas AS (
    SELECT DISTINCT delta_id, label, n_rows, sums FROM class_deltas
    WHERE isfinite(label) AND n_rows >= 1 AND {is_count_vector("sums")}),
merged AS (
    SELECT label, pos, count(*) AS n_deltas, sum(n_rows)::BIGINT AS n_rows, sum(x) AS feature_sum
    FROM {elements("deltas", "sums")} GROUP BY label, pos)"""

MODEL = (
    f"WITH {_GLOBAL_MODEL} SELECT label, pos, class_index, n_rows, pi, theta FROM model"
)

LOG_PRIORS = f"WITH {_GLOBAL_MODEL} SELECT label, class_index, n_rows, pi FROM model WHERE pos = 1"

LOG_LIKELIHOODS = (
    f"WITH {_GLOBAL_MODEL} SELECT label, pos, class_index, theta FROM model"
)

_STORED_COUNTS = f"""SELECT 0 AS model_id, label, features FROM stored
        WHERE label IS NOT NULL AND {is_count_vector("features")}"""

MODEL_FROM_STORED_VECTORS = f"""
WITH {DENSE_STORED_VECTORS}, {_stats(_STORED_COUNTS)}, {_model()}
SELECT label, pos, class_index, pi, theta FROM model"""

MODEL_FROM_BOTH_STREAMS = f"""
WITH {COUNT_POINTS}, {DENSE_STORED_VECTORS},
{_stats(f"{_STORED_COUNTS} UNION ALL SELECT 0, label, features FROM points")}, {_model()}
SELECT label, pos, n_rows, pi, theta FROM model"""

MODEL_FROM_TEXT_LINES = f"""
WITH {PARSED_LINES},
good AS (SELECT numbers[5] AS label, numbers[1:4] AS features FROM lines WHERE accepted),
{_stats("SELECT 0 AS model_id, * FROM good WHERE list_min(features) >= 0")}, {_model()}
SELECT label, pos, n_rows, pi, theta FROM model"""

MODEL_FROM_DEDUPLICATED_POINTS = f"""
WITH {COUNT_POINTS},
firsts AS (
    SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY batch_id) = 1),
{_stats("SELECT 0 AS model_id, * FROM firsts")}, {_model()}
SELECT label, pos, n_rows, pi, theta FROM model"""

MODEL_SNAPSHOTS = f"""
WITH {COUNT_POINTS}, batches AS (SELECT DISTINCT batch_id AS model_id FROM labeled_points),
{_stats(_CUMULATIVE_ROWS)}, {_model()}
SELECT model_id AS batch_id, label, pos, class_index, n_rows, pi, theta FROM model"""

MODELS_PER_FEED = f"""
WITH {COUNT_POINTS},
{_stats("SELECT feed_id AS model_id, * FROM points WHERE feed_id IS NOT NULL")}, {_model()}
SELECT model_id AS feed_id, label, pos, n_rows, pi, theta FROM model"""

CLASS_STATS_PER_BATCH = f"""
WITH {COUNT_POINTS}, {_stats("SELECT batch_id AS model_id, * FROM points")}
SELECT model_id AS batch_id, label, pos, n_rows, feature_sum FROM stats"""

MERGED_DELTAS = f"WITH {_DELTAS} SELECT * FROM merged"

UPDATED_STATE = f"""
WITH {_GLOBAL_MODEL}, {_DELTAS}
SELECT label, pos, coalesce(stats.n_rows, 0) + coalesce(merged.n_rows, 0) AS n_rows,
    coalesce(stats.feature_sum, 0) + coalesce(merged.feature_sum, 0) AS feature_sum,
    CASE WHEN merged.n_rows IS NULL THEN 'inserted' WHEN stats.n_rows IS NULL THEN 'unchanged'
        ELSE 'updated' END AS change_type
FROM stats FULL JOIN merged USING (label, pos)"""

MODELS_PER_SMOOTHING = f"""
WITH {_DELTAS},
stats AS (SELECT *, unnest([0, 0.5, 1, 10]::DOUBLE[]) AS model_id FROM merged),
{_model(smoothing="model_id")}
SELECT model_id AS smoothing, label, pos, class_index, pi, theta FROM model"""


def _self_training_step(step: int) -> str:
    previous_model = f"model{step - 1}" if step else "model"
    return f"""{_scores_cte(_ALL_PROBES, previous_model, f"scores{step}")},
stats{step} AS (
    SELECT model_id, label, pos, sum(n_rows ORDER BY n_rows) AS n_rows,
        sum(feature_sum ORDER BY feature_sum) AS feature_sum
    FROM (
        SELECT * FROM stats UNION ALL
        SELECT 0, label, pos, probability, probability * x
        FROM scores{step} JOIN {elements("probes")} ON id = probe_id)
    GROUP BY model_id, label, pos),
{_model(f"stats{step}", name=f"model{step}")}"""


SELF_TRAINED_MODEL = f"""
WITH {_GLOBAL_MODEL}, {COUNT_PROBES}, {", ".join(map(_self_training_step, range(5)))}
SELECT label, pos, n_rows AS class_weight, pi, theta FROM model4"""

RAW_SCORES = f"""
WITH {_PROBE_SCORES} SELECT id AS probe_id, label, class_index, raw_score FROM scores"""

CLASS_PROBABILITIES = f"""
WITH {_PROBE_SCORES}
SELECT id AS probe_id, label, class_index, raw_score, probability FROM scores"""

PREDICTIONS = f"""
WITH {_PROBE_SCORES}, {_PREDICTIONS_CTE}
SELECT id AS probe_id, prediction, predicted_label, probability FROM winners"""

_STORED_COUNTS = f"""SELECT 0 AS model_id, vector_id AS id, features
        FROM stored WHERE {is_count_vector("features")}"""

SCORES_BY_IMPORTED_MODEL = f"""
WITH {_DELTAS}, stats AS (SELECT 0 AS model_id, * FROM merged), {_model()},
{DENSE_STORED_VECTORS}, {_scores_cte(_STORED_COUNTS)}
SELECT id AS vector_id, class_index::DOUBLE AS prediction, label AS predicted_label, raw_score,
    probability
FROM scores WHERE wins"""

PREDICTIONS_PER_RULE_SET = f"""
WITH {_PROBE_SCORES},
ratios AS (
    SELECT *, if(isfinite(threshold) AND threshold >= 0, threshold, 1) AS used,
        if(used = 0, 'inf'::DOUBLE, probability / used) AS ratio
    FROM (SELECT * FROM scores, (SELECT DISTINCT rule_set FROM class_thresholds))
    LEFT JOIN class_thresholds USING (rule_set, label))
SELECT id AS probe_id, rule_set, class_index::DOUBLE AS prediction, label AS predicted_label
FROM ratios QUALIFY row_number() OVER (PARTITION BY id, rule_set ORDER BY ratio DESC, label) = 1"""

UNSMOOTHED_PREDICTIONS = f"""
WITH {COUNT_POINTS}, {COUNT_PROBES}, {_stats("SELECT 0 AS model_id, * FROM points")},
{_model(smoothing="0")}, {_scores_cte(_ALL_PROBES)}
SELECT id AS probe_id, (count(*) FILTER (isfinite(raw_score)))::INT AS n_possible,
    any_value(label) FILTER (wins) AS predicted_label,
    any_value(probability) FILTER (wins AND isfinite(raw_score)) AS probability
FROM scores GROUP BY id"""

PREDICTIONS_PER_FEED = f"""
WITH {COUNT_POINTS}, {COUNT_PROBES},
training AS (
    SELECT feed_id::TEXT AS model_id, label, features FROM points WHERE feed_id IS NOT NULL
    UNION ALL SELECT 'overall', label, features FROM points),
routed AS (
    SELECT coalesce(model_id, 'overall') AS model_id, probe_id AS id, features
    FROM probes LEFT JOIN (SELECT DISTINCT model_id FROM training) ON model_id = feed_id::TEXT),
{_stats("FROM training")}, {_model()}, {_scores_cte("FROM routed")}
SELECT id AS probe_id, model_id <> 'overall' AS own_model, min(label) AS predicted_label,
    arg_min(probability, label) AS probability
FROM scores WHERE margin >= -1e-9 GROUP BY id, model_id"""

PREDICTIONS_ON_ARRIVAL = f"""
WITH {_HISTORY}, {COUNT_PROBES},
routed AS (
    SELECT model_id, probe_id AS id, features
    FROM probes ASOF JOIN batches ON probes.batch_id >= batches.model_id),
{_scores_cte("FROM routed")}, {_PREDICTIONS_CTE}
SELECT id AS probe_id, model_id AS model_batch_id, prediction, predicted_label, probability
FROM winners"""

HELD_OUT_CONFUSION = f"""
WITH {_HELD_OUT_SCORES}, {_PREDICTIONS_CTE}
SELECT true_label AS label, predicted_label, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY true_label) AS label_share,
    n_rows / sum(n_rows) OVER (PARTITION BY predicted_label) AS predicted_share
FROM winners JOIN truth USING (id) GROUP BY true_label, predicted_label"""

HITS_PER_CUTOFF = f"""
WITH {_HELD_OUT_SCORES},
grid AS (SELECT DISTINCT label, unnest(range(5, 100, 5))::INT AS cutoff_pct FROM model)
SELECT label, cutoff_pct,
    count(*) FILTER (probability >= cutoff_pct / 100 AND true_label = label) AS true_pos,
    count(*) FILTER (probability >= cutoff_pct / 100 AND true_label <> label) AS false_pos,
    count(*) FILTER (probability < cutoff_pct / 100 AND true_label = label) AS false_neg
FROM grid LEFT JOIN (scores JOIN truth USING (id)) USING (label) GROUP BY label, cutoff_pct"""

# Exact ROC AUC values, as a reference for the job's approximation.
EXACT_CLASS_AUC = f"""
WITH {_HELD_OUT_SCORES},
levels AS (
    SELECT label, count(*) FILTER (true_label = label) AS pos,
        count(*) FILTER (true_label <> label) AS neg,
        sum(neg) OVER (PARTITION BY label ORDER BY probability) - neg / 2 AS beaten
    FROM scores JOIN truth USING (id) GROUP BY label, probability)
SELECT label, coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg,
    sum(pos * beaten) / nullif(sum(pos) * sum(neg), 0) AS auc
FROM (SELECT DISTINCT label FROM model) LEFT JOIN levels USING (label) GROUP BY label"""

CORRECT_PER_SMOOTHING_AND_FOLD = f"""
WITH {COUNT_POINTS},
trials AS (
    SELECT *, row_number() OVER (ORDER BY fold, smoothing) AS model_id
    FROM (
        SELECT DISTINCT fold, unnest([0.01, 0.1, 1, 10, 100]::DOUBLE[]) AS smoothing FROM points)),
{_stats("SELECT fold AS model_id, * FROM points", "fold_stats")},
stats AS (
    SELECT trials.model_id, smoothing, label, pos, sum(n_rows) AS n_rows,
        sum(feature_sum) AS feature_sum
    FROM trials JOIN fold_stats ON fold_stats.model_id <> trials.fold GROUP BY ALL),
tested AS (
    SELECT model_id, row_id AS id, smoothing, fold, label, features
    FROM trials JOIN points USING (fold)),
{_model(smoothing="smoothing")}, {_scores_cte("SELECT model_id, id, features FROM tested")}, {_PREDICTIONS_CTE},
report AS (
    SELECT smoothing, fold::INT AS fold, count(*) AS n_tested,
        count(*) FILTER (predicted_label = label) AS n_correct
    FROM tested LEFT JOIN winners USING (model_id, id) GROUP BY ALL)
SELECT *, smoothing = (
    SELECT smoothing FROM report GROUP BY smoothing ORDER BY sum(n_correct) DESC, smoothing LIMIT 1
    ) AS is_best
FROM report"""

PREDICTION_CHURN = f"""
WITH {_HISTORY}, {COUNT_PROBES},
{_scores_cte("SELECT model_id, probe_id AS id, features FROM probes, batches")}, {_PREDICTIONS_CTE}
SELECT batches.model_id AS batch_id, earlier.predicted_label AS old_label,
    later.predicted_label AS new_label, count(*) AS n_probes
FROM batches JOIN winners later USING (model_id)
JOIN winners earlier ON earlier.model_id = previous AND earlier.id = later.id GROUP BY ALL"""

PREQUENTIAL_ACCURACY = f"""
WITH {_HISTORY},
tested AS (
    SELECT previous AS model_id, row_id AS id, batch_id, label, features
    FROM points JOIN batches ON batch_id = batches.model_id WHERE previous IS NOT NULL),
{_scores_cte("SELECT model_id, id, features FROM tested")}
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (wins) AS n_correct,
    count(*) FILTER (wins IS NULL) AS n_unknown, avg(-log_probability) AS log_loss
FROM tested LEFT JOIN scores USING (model_id, id, label) GROUP BY batch_id"""

DRIFT_PER_BATCH = f"""
WITH {COUNT_POINTS}, {_stats("SELECT batch_id AS model_id, * FROM points")},
with_earlier AS (
    SELECT *, coalesce(sum(n_rows) OVER earlier, 0)::BIGINT AS n_before,
        sum(feature_sum) OVER earlier AS sum_before
    FROM stats
    WINDOW earlier AS (
        PARTITION BY label, pos ORDER BY model_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
shares AS (
    SELECT *, (feature_sum + 1) / sum(feature_sum + 1) OVER class AS p,
        (sum_before + 1) / sum(sum_before + 1) OVER class AS q
    FROM with_earlier WINDOW class AS (PARTITION BY model_id, label))
SELECT model_id AS batch_id, label, n_rows, n_before, sum(p * ln(p / q)) AS divergence
FROM shares GROUP BY ALL"""

SNAPSHOT_AGREEMENT = f"""
WITH {_HISTORY},
checked AS (
    SELECT model_id, row_id AS id, label, features FROM points, batches
    WHERE batch_id = (SELECT max(batch_id) FROM points)),
{_scores_cte("SELECT model_id, id, features FROM checked")}, {_PREDICTIONS_CTE},
sizes AS (SELECT model_id, sum(n_rows)::BIGINT AS n_trained FROM stats WHERE pos = 1 GROUP BY ALL)
SELECT model_id AS batch_id, n_trained, count(*) AS n_checked,
    count(*) FILTER (predicted_label = label) AS n_correct, 0::BIGINT AS n_disagree,
    0::DOUBLE AS max_gap
FROM checked JOIN winners USING (model_id, id) JOIN sizes USING (model_id)
GROUP BY model_id, n_trained"""

CONSUMER_RECONCILIATION = f"""
WITH {COUNT_POINTS},
batches AS (SELECT DISTINCT batch_id AS model_id FROM labeled_points),
own AS (
    SELECT batch_id AS model_id, count(*) AS n_rows, count(DISTINCT (label, features)) AS n_distinct
    FROM points GROUP BY ALL),
so_far AS (
    SELECT model_id, count(DISTINCT label) AS n_classes, sum(x) AS feature_total,
        count(DISTINCT (label, pos, x)) AS token_entries, count(*) AS token_total
    FROM {elements(f"({_CUMULATIVE_ROWS})")} GROUP BY ALL)
SELECT model_id AS batch_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_distinct, 0) AS n_distinct,
    coalesce(n_classes, 0)::INT AS n_classes, coalesce(token_total, 0) // 16 AS model_rows,
    coalesce(feature_total, 0) AS feature_total, coalesce(token_entries, 0) AS token_entries,
    coalesce(token_total, 0) AS token_total
FROM batches LEFT JOIN own USING (model_id) LEFT JOIN so_far USING (model_id)"""

_SPARSE_MODEL = f"""{SPARSE_POINTS},
sums AS (SELECT label, j, sum(x) AS s FROM entries WHERE isfinite(label) GROUP BY ALL),
classes AS (
    SELECT label, n, coalesce(sum(s), 0) AS total, ln((n + 1) / sum(n + 1) OVER ()) AS pi
    FROM sparse_labels LEFT JOIN sums USING (label) GROUP BY label, n)"""

SPARSE_MODEL = f"""
WITH {_SPARSE_MODEL}
SELECT label, j AS feature_index, n AS n_rows, s AS feature_sum, pi,
    ln((s + 1) / (total + 262144)) AS theta
FROM (SELECT * FROM sums UNION ALL SELECT label, -1, 0 FROM classes) JOIN classes USING (label)"""

SPARSE_PREDICTIONS = f"""
WITH {_SPARSE_MODEL},
asked AS (
    SELECT sample_id, j, coalesce(x, 0) AS x
    FROM sparse LEFT JOIN entries USING (sample_id) WHERE sparse.label IS NULL),
scores AS (
    SELECT sample_id, label, pi + sum(x * ln((coalesce(s, 0) + 1) / (total + 262144))) AS score,
        score - max(score) OVER (PARTITION BY sample_id) AS margin
    FROM (SELECT * FROM asked, classes) LEFT JOIN sums USING (label, j)
    GROUP BY sample_id, label, pi)
SELECT sample_id, min(label) FILTER (margin >= -1e-9) AS predicted_label,
    arg_min(exp(margin), label) FILTER (margin >= -1e-9) / sum(exp(margin)) AS probability
FROM scores GROUP BY sample_id"""

SPARSE_TOP_FEATURES = f"""
WITH {_SPARSE_MODEL},
ratios AS (
    SELECT *, (s + 1) / (1 + coalesce(sum(s) OVER (PARTITION BY j
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 0)) AS ratio
    FROM sums)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY ratio DESC, j))::INT AS place,
    j AS feature_index, s AS feature_sum,
    ratio * ((SELECT sum(total) FROM classes) - total + 262144) / (total + 262144) AS lift
FROM ratios JOIN classes USING (label) QUALIFY place <= 20"""

LANGUAGE_CONFUSION = f"""
WITH texts AS (
    SELECT doc_id, lang, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z]+') AS words
    FROM documents WHERE text IS NOT NULL AND lang IN ('de', 'en', 'es', 'fr')),
counted AS (
    SELECT 0 AS model_id, doc_id AS id, lang AS label, list_transform(
        string_split('der die und das the of and to el los que y le les des et', ' '),
        lambda marker: len(list_filter(words, lambda word: word = marker))) AS features
    FROM texts),
{_stats("FROM counted WHERE id % 5 <> 0")}, {_model()},
{_scores_cte("SELECT model_id, id, features FROM counted WHERE id % 5 = 0")}, {_PREDICTIONS_CTE}
SELECT label AS lang, predicted_label AS predicted_lang, count(*) AS n_docs
FROM counted JOIN winners USING (id) GROUP BY ALL"""

# Baseline predictions without feature hashing. The hashed model should match their accuracy.
LANGUAGES_BY_EXACT_WORDS = r"""
WITH texts AS (SELECT * FROM documents WHERE text IS NOT NULL AND lang IS NOT NULL),
words AS (SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM texts),
sums AS (SELECT lang AS label, word, count(*) AS s FROM words WHERE doc_id % 5 <> 0 GROUP BY ALL),
classes AS (
    SELECT label, n, coalesce(sum(s), 0) + (SELECT count(DISTINCT word) FROM sums) AS mass
    FROM (SELECT lang AS label, count(*) AS n FROM texts WHERE doc_id % 5 <> 0 GROUP BY ALL)
    LEFT JOIN sums USING (label) GROUP BY label, n),
asked AS (
    SELECT doc_id, lang, word FROM texts
    LEFT JOIN (SELECT doc_id, word FROM words SEMI JOIN sums USING (word)) USING (doc_id)
    WHERE doc_id % 5 = 0),
scores AS (
    SELECT doc_id, lang, label,
        ln(n + 1) + sum(if(word IS NULL, 0, ln((coalesce(s, 0) + 1) / mass))) AS score
    FROM (SELECT * FROM asked, classes) LEFT JOIN sums USING (label, word)
    GROUP BY doc_id, lang, label, n)
SELECT doc_id, lang, first(label ORDER BY score DESC, label) AS predicted_lang
FROM scores GROUP BY doc_id, lang"""
