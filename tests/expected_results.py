"""Reference SQL queries that define the expected result of each deterministic job."""

from rillet.jobs.bayes import sql as bayes_sql
from rillet.jobs.ingest import sql as ingest_sql
from rillet.jobs.kmeans import sql as kmeans_sql
from rillet.jobs.tokens import sql as tokens_sql

EXPECTED = {
    "source_micro_batches": ingest_sql.DELIVERY_LOG,
    "source_labeled_csv": ingest_sql.LINE_PARSE_RESULTS,
    "source_quarantine_points": ingest_sql.QUARANTINED_POINTS,
    "feature_string_index": ingest_sql.INDEXED_WORDS,
    "feature_assemble": ingest_sql.ASSEMBLED_LINE_ITEMS,
    "feature_labeled_point": ingest_sql.STORED_AS_LABELED_POINTS,
    "stream_map_concat": ingest_sql.DOUBLED_WORDS,
    "sink_foreach_batch": ingest_sql.DOUBLED_WORDS_BY_BATCH,
    "sink_batch_distinct_count": ingest_sql.DISTINCT_POINTS_PER_BATCH,
    "sink_batch_distinct_vectors": ingest_sql.DISTINCT_VECTORS_PER_BATCH,
    "sink_live_table": ingest_sql.EVENTS_PER_TYPE,
    "nb_stream_train": bayes_sql.MODEL,
    "nb_shared_model_train": bayes_sql.MODEL_FROM_BOTH_STREAMS,
    "nb_csv_stream_train": bayes_sql.MODEL_FROM_TEXT_LINES,
    "nb_stream_train_once": bayes_sql.MODEL_FROM_DEDUPLICATED_POINTS,
    "nb_model_snapshots": bayes_sql.MODEL_SNAPSHOTS,
    "nb_per_feed_train": bayes_sql.MODELS_PER_FEED,
    "nb_score_latest": bayes_sql.PREDICTIONS_ON_ARRIVAL,
    "stream_fanout_train": bayes_sql.CONSUMER_RECONCILIATION,
    "nb_class_stats": bayes_sql.CLASS_STATS_PER_BATCH,
    "nb_merge_stats": bayes_sql.MERGED_DELTAS,
    "nb_update": bayes_sql.UPDATED_STATE,
    "nb_resmooth_model": bayes_sql.MODELS_PER_SMOOTHING,
    "nb_fit": bayes_sql.MODEL_FROM_STORED_VECTORS,
    "nb_log_priors": bayes_sql.LOG_PRIORS,
    "nb_log_likelihoods": bayes_sql.LOG_LIKELIHOODS,
    "nb_self_train": bayes_sql.SELF_TRAINED_MODEL,
    "nb_raw_scores": bayes_sql.RAW_SCORES,
    "nb_probabilities": bayes_sql.CLASS_PROBABILITIES,
    "nb_predict": bayes_sql.PREDICTIONS,
    "nb_imported_model_score": bayes_sql.SCORES_BY_IMPORTED_MODEL,
    "nb_predict_thresholds": bayes_sql.PREDICTIONS_PER_RULE_SET,
    "nb_predict_unsmoothed": bayes_sql.UNSMOOTHED_PREDICTIONS,
    "nb_per_feed_predict": bayes_sql.PREDICTIONS_PER_FEED,
    "nb_holdout_confusion": bayes_sql.HELD_OUT_CONFUSION,
    "nb_threshold_sweep": bayes_sql.HITS_PER_CUTOFF,
    "nb_smoothing_cross_validation": bayes_sql.CORRECT_PER_SMOOTHING_AND_FOLD,
    "nb_prediction_churn": bayes_sql.PREDICTION_CHURN,
    "nb_prequential_accuracy": bayes_sql.PREQUENTIAL_ACCURACY,
    "nb_batch_drift": bayes_sql.DRIFT_PER_BATCH,
    "nb_stream_batch_agreement": bayes_sql.SNAPSHOT_AGREEMENT,
    "nb_sparse_stream_train": bayes_sql.SPARSE_MODEL,
    "nb_sparse_predict": bayes_sql.SPARSE_PREDICTIONS,
    "nb_sparse_top_features": bayes_sql.SPARSE_TOP_FEATURES,
    "document_language_confusion": bayes_sql.LANGUAGE_CONFUSION,
    "token_stream_counts": tokens_sql.TOKEN_COUNTS,
    "token_lookup": tokens_sql.PROBE_LOOKUPS,
    "token_live_lookup": tokens_sql.PROBE_LOOKUPS_ON_ARRIVAL,
    "word_token_stream_train": tokens_sql.VOCABULARY_COUNTS,
    "token_counts_upsert": tokens_sql.SPARSE_TOKEN_UPSERTS,
    "token_explode": tokens_sql.STORED_TOKENS,
    "token_label_totals": tokens_sql.LABEL_TOTALS,
    "token_filter": tokens_sql.COUNTS_NEEDED_BY_PROBES,
    "token_classify": tokens_sql.CATEGORICAL_PREDICTIONS,
    "token_feature_information": tokens_sql.FEATURE_INFORMATION,
    "token_sparse_counts": tokens_sql.SPARSE_TOKEN_COUNTS,
    "kmeans_stream_train": kmeans_sql.STREAMED_CENTERS,
    "kmeans_model_snapshots": kmeans_sql.CENTER_SNAPSHOTS,
    "kmeans_predict": kmeans_sql.FINAL_ASSIGNMENTS,
    "kmeans_score_latest": kmeans_sql.ASSIGNMENTS_ON_ARRIVAL,
    "kmeans_per_feed_train": kmeans_sql.STREAMED_CENTERS_PER_FEED,
    "kmeans_init_explicit": kmeans_sql.START_VALIDATION_RESULTS,
    "kmeans_nearest": kmeans_sql.NEAREST_FINE_CENTERS,
    "kmeans_cluster_stats": kmeans_sql.CLUSTER_SUMS,
    "kmeans_update": kmeans_sql.CENTERS_AFTER_ONE_UPDATE,
    "kmeans_converge": kmeans_sql.CONVERGED_CENTERS,
    "kmeans_outliers": kmeans_sql.FARTHEST_POINTS,
    "kmeans_silhouette": kmeans_sql.SILHOUETTES,
    "kmeans_reassignment": kmeans_sql.REASSIGNMENTS,
    "kmeans_stream_vs_batch": kmeans_sql.STREAMING_VS_BATCH,
    "kmeans_compare_starts": kmeans_sql.COST_PER_START,
    "kmeans_fit": kmeans_sql.FITTED_EMBEDDING_CENTERS,
    "kmeans_label_tokens": kmeans_sql.CLUSTER_TOKENS_PER_LABEL,
}
