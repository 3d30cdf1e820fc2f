"""Registry of the jobs exposed by the CLI."""

from vigilmesh.plans.archive import audit
from vigilmesh.plans.archive import jobs as archive
from vigilmesh.plans.evaluation import logged_outputs, runs, saved_models, sites
from vigilmesh.plans.federation import jobs as federation
from vigilmesh.plans.ingest import jobs as ingest
from vigilmesh.plans.logins import log as login_log
from vigilmesh.plans.logins import model as login_model
from vigilmesh.plans.partitioning import jobs as partitioning
from vigilmesh.plans.preparation import daily_scaler
from vigilmesh.plans.preparation import jobs as preparation
from vigilmesh.plans.profiling import drift, report
from vigilmesh.plans.profiling import jobs as profiling
from vigilmesh.plans.scoring import comparison
from vigilmesh.plans.scoring import jobs as scoring
from vigilmesh.plans.training import from_files, sweep
from vigilmesh.plans.training import jobs as training
from vigilmesh.streaming import counts as count_streams
from vigilmesh.streaming import federation as federation_streams
from vigilmesh.streaming import records as record_streams

# Jobs whose only required input is the directory of input tables.
TABLE_JOBS = (
    ingest.load_connection_files,
    ingest.validate_connection_files,
    preparation.prepare_datasets,
    preparation.unmapped_labels,
    preparation.attack_category_counts,
    preparation.fit_vocabularies,
    preparation.vocabulary_refresh,
    preparation.fit_scaler,
    daily_scaler.incremental_scaler_merge,
    preparation.scaled_test_shift,
    preparation.class_weights,
    partitioning.label_skew_partition,
    partitioning.uniform_partition,
    partitioning.client_partition_summary,
    partitioning.shuffled_training_batches,
    partitioning.site_label_skew,
    training.federated_training,
    training.client_epoch_losses,
    training.federated_training_resume,
    training.federated_training_uniform,
    training.rare_attack_training,
    training.federated_site_training,
    training.centralized_training,
    training.federated_linear_training,
    training.site_local_training,
    training.site_epoch_losses,
    from_files.train_and_score_from_files,
    sweep.federated_settings_sweep,
    scoring.score_uploads,
    scoring.score_headed_uploads,
    scoring.validate_uploads,
    scoring.upload_threat_summary,
    scoring.network_logits,
    comparison.compare_models_on_uploads,
    saved_models.evaluate_saved_models,
    saved_models.attack_detection_rates,
    saved_models.site_model_accuracy,
    saved_models.prediction_changes,
    runs.train_and_evaluate_run,
    runs.backtest_run_on_deliveries,
    sites.site_federation_gain,
    logged_outputs.predict_classes,
    logged_outputs.evaluation_accuracy,
    logged_outputs.confusion_matrices,
    logged_outputs.cross_entropy_losses,
    logged_outputs.classification_report,
    logged_outputs.attack_alarm_quality,
    federation.validate_client_updates,
    federation.aggregate_client_updates,
    federation.aggregate_client_evaluations,
    federation.client_update_divergence,
    federation.round_participation,
    federation.run_progress,
    archive.model_checkpoint_store,
    archive.confusion_file_upsert,
    archive.write_accuracy_histories,
    archive.read_accuracy_histories,
    archive.client_class_accuracy_report,
    archive.archived_run_summary,
    audit.audit_run_folders,
    login_log.load_login_csv,
    login_log.export_login_csv,
    login_log.login_preview,
    login_log.first_seen_values,
    login_log.login_value_counts,
    login_log.approx_frequent_logins,
    login_log.login_outcomes_by_address,
    login_log.holdout_split,
    login_log.stable_holdout_split,
    login_model.clean_login_log,
    login_model.login_logistic_fit,
    login_model.login_success_classifier,
    login_model.login_classification_report,
    profiling.table_info,
    profiling.duplicate_row_counts,
    profiling.approx_distinct_counts,
    profiling.numeric_profile,
    profiling.top_values,
    profiling.uncertainty_coefficients,
    profiling.correlation_ratios,
    profiling.feature_histograms,
    profiling.approx_feature_quantiles,
    profiling.feature_correlations,
    profiling.feature_class_relevance,
    profiling.profile_csv_exports,
    profiling.load_session_csv,
    report.automatic_profile_report,
    drift.session_drift_report,
    record_streams.stream_ingest_connection_lines,
    record_streams.stream_score_connections,
    count_streams.stream_hourly_attack_counts,
    count_streams.stream_confusion_counts,
    count_streams.stream_login_outcomes,
    federation_streams.stream_federated_average,
    federation_streams.stream_round_metrics,
)

# Jobs that read directories of raw files or the outputs of earlier jobs.
FOLDER_JOBS = (
    ingest.load_connection_folders,
    from_files.train_and_score_folders,
    scoring.score_upload_folder,
    comparison.compare_runs_on_folder,
    runs.evaluate_run_folder,
    runs.backtest_folder,
    archive.run_folder_report,
    audit.audit_runs_on_disk,
    login_log.load_login_folder,
    login_model.decode_login_folder,
    profiling.profile_csv_folder,
    report.csv_profile_report,
)
