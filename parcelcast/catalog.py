"""Every job of the library by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelcast.plans import lines, model_jobs, reports, requests, retraining, streams, zones

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # zones
    "clean_events": zones.clean_events,
    "build_training_features": zones.build_training_features,
    "build_labeled_dataset": zones.build_labeled_dataset,
    "complete_events": zones.complete_events,
    "dedupe_shipment_events": zones.dedupe_shipment_events,
    "curate_events": zones.curate_events,
    "clean_landed_lines": zones.clean_landed_lines,
    # landed lines
    "parse_event_lines": lines.parse_event_lines,
    "event_line_quality_by_file": lines.event_line_quality_by_file,
    "json_field_inventory": lines.json_field_inventory,
    "infer_raw_schema": lines.infer_raw_schema,
    # reports and profiles
    "delivery_days_by_carrier_bucket": reports.delivery_days_by_carrier_bucket,
    "daily_volume": reports.daily_volume,
    "hour_weekday_volume": reports.hour_weekday_volume,
    "zip_prefix_volume": reports.zip_prefix_volume,
    "carrier_mix_by_warehouse": reports.carrier_mix_by_warehouse,
    "label_by_distance_band": reports.label_by_distance_band,
    "table_shape": reports.table_shape,
    "column_info": reports.column_info,
    "null_counts": reports.null_counts,
    "describe_numeric": reports.describe_numeric,
    "describe_all_columns": reports.describe_all_columns,
    "describe_label_rescaled": reports.describe_label_rescaled,
    "distinct_values": reports.distinct_values,
    "encoding_pairs": reports.encoding_pairs,
    "weight_bucket_counts": reports.weight_bucket_counts,
    "label_value_distribution": reports.label_value_distribution,
    "preview_rows": reports.preview_rows,
    "label_distance_slope": reports.label_distance_slope,
    "label_terms": reports.label_terms,
    "approx_label_quantiles": reports.approx_label_quantiles,
    "approx_distinct_orders": reports.approx_distinct_orders,
    "weight_profile_by_carrier": reports.weight_profile_by_carrier,
    "fill_default_counts": reports.fill_default_counts,
    "bad_value_counts": reports.bad_value_counts,
    "event_time_format_counts": reports.event_time_format_counts,
    "unknown_category_counts": reports.unknown_category_counts,
    "event_lateness_profile": reports.event_lateness_profile,
    "duplicate_event_report": reports.duplicate_event_report,
    "order_event_summary": reports.order_event_summary,
    "top_orders": reports.top_orders,
    # requests
    "validate_requests": requests.validate_requests,
    "build_serving_features": requests.build_serving_features,
    "feature_set_disagreement": requests.feature_set_disagreement,
    "reject_reason_counts": requests.reject_reason_counts,
    "training_serving_skew_by_segment": requests.training_serving_skew_by_segment,
    "score_shipments": requests.score_shipments,
    "score_shipments_serving": requests.score_shipments_serving,
    "feature_set_prediction_gap": requests.feature_set_prediction_gap,
    "predicted_days_by_segment": requests.predicted_days_by_segment,
    "compare_carriers": requests.compare_carriers,
    "explain_predictions": requests.explain_predictions,
    "predict_delivery_range": requests.predict_delivery_range,
    "input_drift_by_week": requests.input_drift_by_week,
    # model
    "model_input_matrix": model_jobs.model_input_matrix,
    "holdout_split": model_jobs.holdout_split,
    "train_and_select_model": model_jobs.train_and_select_model,
    "model_accuracy_in_range": model_jobs.model_accuracy_in_range,
    "metrics_json_export": model_jobs.metrics_json_export,
    "fit_linear_model": model_jobs.fit_linear_model,
    "fit_tree_model": model_jobs.fit_tree_model,
    "fit_forest_model": model_jobs.fit_forest_model,
    "holdout_error_by_segment": model_jobs.holdout_error_by_segment,
    "model_roundtrip": model_jobs.model_roundtrip,
    "model_drift_by_week": model_jobs.model_drift_by_week,
    "retrain_weekly": retraining.retrain_weekly,
    "check_past_predictions": retraining.check_past_predictions,
    # streams
    "land_event_stream": streams.land_event_stream,
    "clean_raw_zone": streams.clean_raw_zone,
    "repair_raw_zone": streams.repair_raw_zone,
    "refresh_zones_incremental": streams.refresh_zones_incremental,
    "stream_landed_counts": streams.stream_landed_counts,
    "latest_event_per_order": streams.latest_event_per_order,
    "score_request_stream": streams.score_request_stream,
}
