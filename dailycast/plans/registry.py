"""Job names mapped to the library's jobs, for the command line."""

from __future__ import annotations

from dailycast.plans import backfill, forecast, history, ledger, quality, series, training
from dailycast.streaming import arrival_stream, feed_stream, forecast_stream, stall_stream

JOBS = {
    "census_backfill_ingest": backfill.census_backfill_ingest,
    "census_csv_ingest": backfill.census_csv_ingest,
    "annual_indicator_build": backfill.annual_indicator_build,
    "annual_dimension_reload": backfill.annual_dimension_reload,
    "feature_table_backfill": backfill.feature_table_backfill,
    "point_in_time_feature_version": backfill.point_in_time_feature_version,
    "series_row_lags": series.series_row_lags,
    "calendar_day_lags": series.calendar_day_lags,
    "annual_enrich_join": series.annual_enrich_join,
    "series_summary": series.series_summary,
    "series_gap_report": series.series_gap_report,
    "lag_calendar_mismatch": series.lag_calendar_mismatch,
    "feature_row_loss": series.feature_row_loss,
    "indicator_year_coverage": series.indicator_year_coverage,
    "latest_observation_per_shelter": series.latest_observation_per_shelter,
    "citywide_daily_series": series.citywide_daily_series,
    "citywide_feature_table": series.citywide_feature_table,
    "census_duplicate_report": quality.census_duplicate_report,
    "census_quarantine_summary": quality.census_quarantine_summary,
    "late_load_report": quality.late_load_report,
    "indicator_year_stats": quality.indicator_year_stats,
    "indicator_label_sanitize": quality.indicator_label_sanitize,
    "census_outlier_report": quality.census_outlier_report,
    "level_shift_report": quality.level_shift_report,
    "census_as_known_on": history.census_as_known_on,
    "scheduled_run_ledger": ledger.scheduled_run_ledger,
    "next_day_forecast": forecast.next_day_forecast,
    "multi_day_forecast": forecast.multi_day_forecast,
    "forecast_intervals": forecast.forecast_intervals,
    "reconciled_forecasts": forecast.reconciled_forecasts,
    "feature_drift_report": forecast.feature_drift_report,
    "holdout_split": training.holdout_split,
    "split_row_counts": training.split_row_counts,
    "feature_vectors": training.feature_vectors,
    "persistence_baseline_metrics": training.persistence_baseline_metrics,
    "mean_baseline_metrics": training.mean_baseline_metrics,
    "model_train_evaluate": training.model_train_evaluate,
    "feature_importance_top5": training.feature_importance_top5,
    "model_reload_scoring": training.model_reload_scoring,
    "feature_table_scoring": training.feature_table_scoring,
    "per_shelter_holdout_metrics": training.per_shelter_holdout_metrics,
    "model_run_log": training.model_run_log,
    "citywide_model_train": training.citywide_model_train,
    "walk_forward_backtest": training.walk_forward_backtest,
}

#: Jobs over a folder of landed files; they keep their progress in a warehouse.
STREAMS = {
    "feed_stream_validate": feed_stream.validate_stream,
    "daily_update_stream": feed_stream.update_stream,
    "arrival_totals_stream": arrival_stream.arrival_totals_stream,
    "stalled_series_stream": stall_stream.stall_alert_stream,
    "stream_latest_forecast": forecast_stream.latest_forecast_stream,
}
