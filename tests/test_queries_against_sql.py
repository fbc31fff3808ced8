"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from hourcast.inspection import (
    counting,
    counting_sql,
    encoding,
    encoding_sql,
    modelling,
    modelling_sql,
    storage,
    storage_sql,
)
from hourcast.plans import (
    backtests,
    backtests_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    examples,
    examples_sql,
    forecasting,
    forecasting_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    metadata,
    metadata_sql,
    publishing,
    publishing_sql,
    series,
    series_sql,
    serving,
    serving_sql,
    validation,
    validation_sql,
)
from hourcast.streaming import (
    closing,
    closing_sql,
    counts,
    counts_sql,
    scoring,
    scoring_sql,
)
from tests.support.comparing import assert_same_rows

CASES = [
    (metadata.build_area_metadata, metadata_sql.AREA_METADATA),
    (datasets.build_training_datasets, datasets_sql.TRAINING_DATASETS),
    (validation.validate_holdout_dataset, validation_sql.HOLDOUT_PROFILE),
    (publishing.publish_model_versions, publishing_sql.PUBLISHED_VERSIONS),
    (evaluation.evaluate_forecasts, evaluation_sql.RUN_METRICS),
    (evaluation.forecast_series, evaluation_sql.FORECAST_SERIES),
    (series.hourly_counts, series_sql.HOURLY_COUNTS),
    (series.zero_filled_grid, series_sql.ZERO_FILLED_GRID),
    (ingest.merge_fleet_counts, ingest_sql.FLEET_COUNTS),
    (series.hourly_feature_table, series_sql.HOURLY_FEATURE_TABLE),
    (series.sliding_windows, series_sql.SLIDING_WINDOWS),
    (series.inference_windows, series_sql.INFERENCE_WINDOWS),
    (series.corrected_windows, series_sql.CORRECTED_WINDOWS),
    (datasets.dataset_manifest, datasets_sql.DATASET_MANIFEST),
    (series.series_coverage, series_sql.SERIES_COVERAGE),
    (ingest.ingest_trip_messages, ingest_sql.MESSAGE_OUTCOMES),
    (examples.export_example_shards, examples_sql.RAW_HOLDOUT_EXAMPLES),
    (serving.apply_saved_transform, serving_sql.TRANSFORMED_REQUESTS),
    (serving.assemble_model_inputs, serving_sql.MODEL_INPUTS),
    (validation.check_request_shapes, validation_sql.REQUEST_PROBLEMS),
    (validation.infer_request_schema, validation_sql.REQUEST_SCHEMA),
    (validation.feature_histograms, validation_sql.FEATURE_HISTOGRAMS),
    (validation.feature_quantiles, validation_sql.FEATURE_QUANTILES),
    (validation.schema_anomalies, validation_sql.SCHEMA_ANOMALIES),
    (validation.train_holdout_skew, validation_sql.TRAIN_HOLDOUT_SKEW),
    (validation.serving_drift_by_day, validation_sql.SERVING_DRIFT),
    (backtests.baseline_backtest, backtests_sql.BASELINE_ERRORS),
    (evaluation.worst_forecast_areas, evaluation_sql.WORST_AREAS),
    (forecasting.event_series_forecast, forecasting_sql.EVENT_FORECASTS),
    (backtests.route_series_backtest, backtests_sql.ROUTE_ERRORS),
    (incremental.merge_daily_loads, incremental_sql.COUNTS_BY_LOAD),
    (incremental.upsert_trip_corrections, incremental_sql.CORRECTED_COUNTS),
    (incremental.refresh_area_stats, incremental_sql.ROLLING_STATS),
    (incremental.refresh_changed_windows, incremental_sql.CHANGED_WINDOWS),
    (incremental.upsert_latest_forecasts, incremental_sql.LATEST_FORECASTS),
    (ingest.combine_count_sources, ingest_sql.COMBINED_COUNTS),
    (counts.stream_hourly_counts, counts_sql.COUNTS_WITH_LATE_RIDES),
    (counts.stream_ingest_messages, counts_sql.MESSAGE_COUNTS),
    (counts.stream_area_stats, counts_sql.AREA_STATS),
    (closing.stream_sliding_windows, closing_sql.ON_TIME_WINDOWS),
    (scoring.stream_error_monitor, scoring_sql.SLIDING_ERRORS),
    (counting.scan_trips, counting_sql.RIDES),
    (counting.filter_time_range, counting_sql.RIDES_IN_RANGE),
    (counting.filter_not_null, counting_sql.USABLE_RIDES),
    (counting.temporal_split, counting_sql.RIDES_BY_SPLIT),
    (counting.extract_date_hour, counting_sql.RIDE_HOURS),
    (counting.date_arithmetic, counting_sql.RIDE_DATES),
    (counting.cast_rows, counting_sql.COUNTS_AS_TEXT),
    (counting.ordered_counts, counting_sql.ORDERED_COUNTS),
    (counting.per_key_series, counting_sql.NUMBERED_SERIES),
    (counting.merge_counts, counting_sql.ALL_COUNTS),
    (counting.distinct_keys, counting_sql.VOCABULARY),
    (counting.znorm_stats, counting_sql.STATS),
    (counting.lookup_stats_default, counting_sql.HOLDOUT_COUNTS_WITH_STATS),
    (counting.lookup_stats_strict, counting_sql.TRAINING_COUNTS_WITH_STATS),
    (counting.dense_grid, counting_sql.TRAINING_GRID),
    (counting.zero_fill, counting_sql.FILLED_TRAINING_GRID),
    (encoding.calendar_features, encoding_sql.CALENDAR_FIELDS),
    (encoding.scale_by_period, encoding_sql.CALENDAR_PHASES),
    (encoding.cyclic_sin, encoding_sql.CALENDAR_SINES),
    (encoding.cyclic_cos, encoding_sql.CALENDAR_COSINES),
    (encoding.next_step_target, encoding_sql.TRAINING_TARGETS),
    (encoding.repeat_key, encoding_sql.REPEATED_AREAS),
    (encoding.reshuffle, encoding_sql.RAW_HOLDOUT),
    (encoding.fit_transform_train, encoding_sql.ENCODED_TRAINING),
    (encoding.transform_eval, encoding_sql.ENCODED_HOLDOUT),
    (encoding.znorm_window, encoding_sql.NORMALIZED_COUNTS),
    (encoding.znorm_target, encoding_sql.NORMALIZED_TARGETS),
    (encoding.split_features_label, encoding_sql.FEATURES_AND_LABEL),
    (encoding.assemble_tensor, encoding_sql.STEP_MATRICES),
    (storage.collect_vocabulary, storage_sql.VOCABULARY_LIST),
    (storage.vocabulary_roundtrip, counting_sql.VOCABULARY),
    (storage.pack_stats, storage_sql.STATS_LISTS),
    (storage.unpack_stats, counting_sql.STATS),
    (storage.stats_json_roundtrip, counting_sql.STATS),
    (storage.transform_roundtrip, storage_sql.SAVED_TRANSFORM),
    (storage.model_roundtrip, storage_sql.SAVED_MODEL),
    (storage.export_examples, storage_sql.DATASET_TARGETS),
    (storage.scan_examples, storage_sql.ENCODED_HOLDOUT_EXAMPLES),
    (storage.predictions_csv_roundtrip, storage_sql.LOGGED_PREDICTIONS),
    (storage.metrics_json, storage_sql.METRIC_ENTRIES),
    (modelling.feature_profile, modelling_sql.TRAINING_PROFILE),
    (modelling.infer_schema, modelling_sql.HOLDOUT_SCHEMA),
    (modelling.shape_check, modelling_sql.PROBLEM_COUNTS),
    (modelling.key_embedding, modelling_sql.AREA_VECTORS),
    (modelling.backtest, modelling_sql.LAST_VALUE_METRICS),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    expected = tables.query(sql)
    assert len(expected) > 0
    assert_same_rows(query(spark, tables.folder), expected, check_types=True)
