"""Jobs whose results SQL can state are compared with their reference SQL,
run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from callscope.plans import deliveries, reports, signals, tables
from tables_and_rows import assert_same_rows, duck, table_folder

CASES = {
    "table_scan": (tables.table_scan, tables.TABLE_SCAN_SQL),
    "table_append_evolve": (tables.table_append_evolve, tables.TABLE_APPEND_EVOLVE_SQL),
    "table_create_guarded": (tables.table_create_guarded, tables.TABLE_CREATE_GUARDED_SQL),
    "merge_latest_calls": (tables.merge_latest_calls, tables.CURRENT_CALLS_SQL),
    "table_overwrite": (tables.table_overwrite, tables.OVERWRITTEN_PROJECTION_SQL),
    "require_columns": (tables.require_columns, tables.COLUMN_PRESENCE_SQL),
    "null_text_audit": (tables.null_text_audit, tables.NULL_TEXT_AUDIT_SQL),
    "table_shape": (tables.table_shape, tables.TABLE_SHAPE_SQL),
    "text_preview": (tables.text_preview, tables.TEXT_PREVIEW_SQL),
    "quarantine_invalid_calls": (tables.quarantine_invalid_calls, tables.QUARANTINE_REASONS_SQL),
    "late_arrival_report": (deliveries.late_arrival_report, deliveries.LATE_ARRIVAL_SQL),
    "delivery_reconciliation": (deliveries.delivery_reconciliation, deliveries.RECONCILIATION_SQL),
    "duplicate_call_report": (deliveries.duplicate_call_report, deliveries.DUPLICATE_CALLS_SQL),
    "signal_failure_report": (signals.signal_failure_report, signals.FAILURE_REPORT_SQL),
    "score_drift_by_model_version": (signals.score_drift_by_model_version, signals.DRIFT_SQL),
    "hourly_anomaly_share": (reports.hourly_anomaly_share, reports.HOURLY_ANOMALY_SHARE_SQL),
    "anomaly_breakdown": (reports.anomaly_breakdown, reports.ANOMALY_BREAKDOWN_SQL),
    "affected_ids": (reports.affected_ids, reports.AFFECTED_IDS_SQL),
    "site_team_breakdown": (reports.site_team_breakdown, reports.SITE_TEAM_SQL),
    "hourly_call_volume": (reports.hourly_call_volume, reports.HOURLY_CALL_VOLUME_SQL),
    "phrase_hits_by_hour": (reports.phrase_hits_by_hour, reports.PHRASE_HITS_SQL),
    "normalize_app_tags": (reports.normalize_app_tags, reports.NORMAL_TAGS_SQL),
    "normalize_member_numbers": (reports.normalize_member_numbers, reports.MEMBER_STATUS_SQL),
    "daily_theme_summary": (reports.daily_theme_summary, reports.DAILY_THEME_SQL),
    "repeat_callers": (reports.repeat_callers, reports.REPEAT_CALLERS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = table_folder(scale)
    df = fn(spark, folder)
    expected = duck(folder).execute(sql)
    assert [c for c in df.columns] == [d[0] for d in expected.description]
    assert_same_rows([tuple(r) for r in df.collect()], expected.fetchall())
