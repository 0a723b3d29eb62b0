"""Jobs compared with their reference SQL, run by DuckDB over the same tables (sf0.01)."""

import pytest

from helpers import assert_same
from scorelane.plans import credit, features, hydraulic, loans, monitoring, profiling, readings

CASES = [
    (loans.loan_update_scores, loans.LOAN_UPDATE_SCORES_SQL),
    (loans.loan_update_one_column, loans.LOAN_UPDATE_ONE_COLUMN_SQL),
    (loans.loan_scores_in_sql, loans.LOAN_UPDATE_SCORES_SQL),
    (loans.loan_select, loans.LOAN_SELECT_SQL),
    (loans.scoring_run_stats, loans.SCORING_RUN_STATS_SQL),
    (loans.normalize_missing_markers, loans.NORMALIZE_MISSING_SQL),
    (hydraulic.drop_header_lines, hydraulic.DROP_HEADER_LINES_SQL),
    (hydraulic.file_manifest, hydraulic.FILE_MANIFEST_SQL),
    (credit.shape_output_names, credit.SHAPE_OUTPUT_NAMES_SQL),
    (credit.feature_conformance_report, credit.FEATURE_CONFORMANCE_SQL),
    (profiling.dataset_profile, profiling.DATASET_PROFILE_SQL),
    (profiling.column_top_values, profiling.COLUMN_TOP_VALUES_SQL),
    (profiling.feature_correlations, profiling.FEATURE_CORRELATIONS_SQL),
    (profiling.column_histograms, profiling.COLUMN_HISTOGRAMS_SQL),
    (monitoring.metric_confusion, monitoring.METRIC_CONFUSION_SQL),
    (monitoring.metric_logloss, monitoring.METRIC_LOGLOSS_SQL),
    (monitoring.metric_auc_gini, monitoring.METRIC_AUC_GINI_SQL),
    (monitoring.metric_aucpr, monitoring.METRIC_AUCPR_SQL),
    (monitoring.metric_macro_auc, monitoring.METRIC_MACRO_AUC_SQL),
    (monitoring.metric_regression, monitoring.METRIC_REGRESSION_SQL),
    (monitoring.metric_relative_error, monitoring.METRIC_RELATIVE_ERROR_SQL),
    (monitoring.metric_regression_gini, monitoring.METRIC_REGRESSION_GINI_SQL),
    (monitoring.model_monitoring_daily, monitoring.MODEL_MONITORING_DAILY_SQL),
    (features.target_encoding_out_of_fold, features.TARGET_ENCODING_SQL),
    (features.weight_of_evidence_bins, features.WEIGHT_OF_EVIDENCE_SQL),
    (features.category_encodings, features.CATEGORY_ENCODINGS_SQL),
    (features.date_calendar_features, features.DATE_CALENDAR_SQL),
    (features.text_tfidf_features, features.TEXT_TFIDF_SQL),
    (loans.loan_insert_scores, loans.LOAN_INSERT_SCORES_SQL),
    (loans.loan_merge_scores, loans.LOAN_MERGE_SCORES_SQL),
    (loans.linear_contributions, loans.LINEAR_CONTRIBUTIONS_SQL),
    (loans.feature_importance, loans.FEATURE_IMPORTANCE_SQL),
    (loans.top_reasons, loans.TOP_REASONS_SQL),
    (loans.rate_partial_dependence, loans.PARTIAL_DEPENDENCE_SQL),
    (readings.score_rows_expression, readings.SCORE_ROWS_SQL),
    (readings.score_rows_python, readings.SCORE_ROWS_SQL),
    (readings.join_scores_by_position, readings.SCORE_ROWS_SQL),
    (readings.relabel_outputs, readings.RELABEL_OUTPUTS_SQL),
    (readings.predicted_class_argmax, readings.PREDICTED_CLASS_SQL),
    (readings.rig_daily_condition_summary, readings.RIG_DAILY_SUMMARY_SQL),
    (readings.model_version_agreement, readings.MODEL_VERSION_AGREEMENT_SQL),
    (readings.sensor_channel_drift, readings.SENSOR_CHANNEL_DRIFT_SQL),
    (readings.lag_features, readings.LAG_FEATURES_SQL),
    (readings.rolling_features, readings.ROLLING_FEATURES_SQL),
    (readings.time_series_error_by_rig_week, readings.TIME_SERIES_ERROR_SQL),
    (hydraulic.bind_lines_by_position, hydraulic.BIND_LINES_BY_POSITION_SQL),
    (hydraulic.bind_records_by_name, hydraulic.BIND_RECORDS_BY_NAME_SQL),
    (hydraulic.bind_auto_names, hydraulic.BIND_AUTO_NAMES_SQL),
    (hydraulic.reject_unconvertible_values, hydraulic.REJECT_UNCONVERTIBLE_SQL),
    (hydraulic.route_files_all_or_nothing, hydraulic.ROUTE_FILES_SQL),
    (hydraulic.csv_inferred_read, hydraulic.CSV_INFERRED_READ_SQL),
    (loans.format_keyed_line, loans.FORMAT_KEYED_LINE_SQL),
    (loans.reject_wrong_arity, loans.REJECT_WRONG_ARITY_SQL),
    (readings.format_score_line, readings.FORMAT_SCORE_LINE_SQL),
    (readings.key_score_line, readings.KEY_SCORE_LINE_SQL),
    (hydraulic.batch_line_scores, hydraulic.BATCH_LINE_SCORES_SQL),
    (hydraulic.prepend_header_line, hydraulic.PREPEND_HEADER_LINE_SQL),
    (hydraulic.realtime_line_scores, hydraulic.REALTIME_LINE_SCORES_SQL),
    (hydraulic.score_lines_to_topic, hydraulic.SCORE_LINES_TO_TOPIC_SQL),
    (hydraulic.realtime_first_row_scores, hydraulic.REALTIME_FIRST_ROW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, duck, job, sql):
    assert_same(job(spark, sf), duck.execute(sql).df())
