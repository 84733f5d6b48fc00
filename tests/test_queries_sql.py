"""Each library query equals its DuckDB statement over the same tables (smallest scale)."""

import os

import pytest

from compare import assert_same_bag
from qualitygate.plans import (
    handover_queries,
    identity_queries,
    multi_run,
    payroll_queries,
    record_queries,
    report_queries,
    rule_queries,
    run_queries,
    split_queries,
    upsert_queries,
)

CASES = [
    (split_queries.distinct_rows, split_queries.DISTINCT_RECORDS_SQL),
    (split_queries.first_row_per_key, split_queries.FIRST_RECORD_PER_ID_SQL),
    (split_queries.surplus_rows_per_key, split_queries.SURPLUS_RECORDS_SQL),
    (split_queries.surplus_row_count, split_queries.SURPLUS_COUNT_SQL),
    (split_queries.unique_keys_anti_join, split_queries.UNIQUE_FIRST_RECORDS_SQL),
    (split_queries.repeated_keys_semi_join, split_queries.REPEATED_FIRST_RECORDS_SQL),
    (split_queries.duplicate_groups_union, split_queries.DUPLICATE_GROUPS_SQL),
    (split_queries.split_duplicates, split_queries.SPLIT_SIDES_SQL),
    (split_queries.lineitem_composite_split, split_queries.LINEITEM_SPLIT_SQL),
    (rule_queries.rule_not_null, rule_queries.NOT_NULL_PER_FIELD_SQL),
    (rule_queries.rule_not_blank, rule_queries.NOT_BLANK_PER_FIELD_SQL),
    (rule_queries.rule_not_invalid_value, rule_queries.NOT_INVALID_VALUE_PER_FIELD_SQL),
    (rule_queries.rule_not_blank_keyword, rule_queries.NOT_BLANK_KEYWORD_PER_FIELD_SQL),
    (rule_queries.field_verdict, rule_queries.FIELD_VERDICTS_SQL),
    (rule_queries.field_failed_rules, rule_queries.FIELD_FAILED_RULES_SQL),
    (rule_queries.pass_fail_status, rule_queries.PASS_FAIL_SQL),
    (rule_queries.failure_reason, rule_queries.FAILURE_REASONS_SQL),
    (rule_queries.compact_reason_array, rule_queries.FAILED_FIELDS_SQL),
    (rule_queries.run_date_stamp, rule_queries.RUN_DATE_STAMP_SQL),
    (rule_queries.validate_table, rule_queries.PAYROLL_VALIDATED_SQL),
    (rule_queries.field_toggle, rule_queries.FIELD_TOGGLE_SQL),
    (run_queries.employee_quality_run, run_queries.EMPLOYEE_STATUS_SQL),
    (run_queries.payroll_quality_run, run_queries.PAYROLL_STATUS_SQL),
    (run_queries.status_sink, run_queries.EMPLOYEE_STATUS_READ_BACK_SQL),
    (run_queries.duplicate_sink, run_queries.DUPLICATE_READ_BACK_SQL),
    (run_queries.non_duplicate_sink, run_queries.NON_DUPLICATE_READ_BACK_SQL),
    (run_queries.partitioned_parquet_write, run_queries.STAMPED_RECORDS_READ_BACK_SQL),
    (run_queries.external_table, run_queries.EMPLOYEE_STATUS_READ_BACK_SQL),
    (run_queries.partition_row_counts, run_queries.PARTITION_ROW_COUNTS_SQL),
    (run_queries.output_consistency_check, run_queries.OUTPUT_CONSISTENCY_SQL),
    (multi_run.multi_table_quality_run, multi_run.ROWS_WRITTEN_SQL),
    (multi_run.run_report, multi_run.RUN_REPORT_SQL),
    (multi_run.rule_spec_check, multi_run.RULE_SPEC_PROBLEMS_SQL),
    (report_queries.extract_date_quality_trend, report_queries.DAILY_TREND_SQL),
    (report_queries.file_quality_summary, report_queries.FILE_SUMMARY_SQL),
    (report_queries.late_file_report, report_queries.LATE_DELIVERIES_SQL),
    (report_queries.replayed_file_report, report_queries.REPLAYED_FILES_SQL),
    (report_queries.payroll_employee_mismatch, report_queries.PAYROLL_MISMATCH_SQL),
    (report_queries.review_vs_rules_confusion, report_queries.REVIEW_CONFUSION_SQL),
    (report_queries.status_run_diff, report_queries.RUN_DIFF_SQL),
    (report_queries.key_conflict_groups, report_queries.CONFLICT_GROUPS_SQL),
    (report_queries.key_conflict_column_diff, report_queries.CONFLICT_FIELD_DIFF_SQL),
    (report_queries.padded_key_collisions, report_queries.PADDED_COLLISIONS_SQL),
    (report_queries.field_invalid_counts, report_queries.INVALID_COUNTS_SQL),
    (report_queries.invalid_rows_long, report_queries.INVALID_FIELDS_LONG_SQL),
    (report_queries.clean_rows_extract, report_queries.CLEAN_ROWS_SQL),
    (report_queries.invalid_share_by_partition, report_queries.INVALID_SHARE_SQL),
    (report_queries.field_value_profile, report_queries.VALUE_PROFILE_SQL),
    (report_queries.near_miss_values, report_queries.NEAR_MISS_SQL),
    (report_queries.hot_keys_top20, report_queries.HOT_KEYS_SQL),
    (identity_queries.id_alias_components, identity_queries.ALIAS_COMPONENTS_SQL),
    (upsert_queries.employee_current_upsert, upsert_queries.CURRENT_EMPLOYEE_SQL),
    (payroll_queries.payroll_period_quality_trend, payroll_queries.PERIOD_TREND_SQL),
    (payroll_queries.payroll_field_value_profile, payroll_queries.PAYROLL_PROFILE_SQL),
    (payroll_queries.payroll_key_conflict_groups, payroll_queries.PAYROLL_CONFLICTS_SQL),
    (payroll_queries.payroll_conflict_amounts, payroll_queries.PAYROLL_AMOUNTS_SQL),
    (report_queries.rule_failures_by_file, report_queries.RULE_FAILURES_SQL),
    (record_queries.employee_version_history, record_queries.EMPLOYEE_VERSIONS_SQL),
    (record_queries.defect_episodes, record_queries.DEFECT_EPISODES_SQL),
    (record_queries.golden_employee_run, record_queries.GOLDEN_EMPLOYEES_SQL),
    (record_queries.field_drift_alerts, record_queries.FIELD_DRIFT_SQL),
    (record_queries.department_payroll_run, record_queries.DEPARTMENT_PAYROLL_SQL),
    (handover_queries.quality_backfill_run, handover_queries.BACKFILL_SQL),
    (handover_queries.typed_employee_run, handover_queries.TYPED_EMPLOYEES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_statement(spark, sf001, query, sql):
    assert_same_bag(query(spark, sf001), sql, sf001)


def test_odd_tables_split_matches(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_bag(split_queries.split_duplicates(spark, odd), split_queries.SPLIT_SIDES_SQL, odd)
    assert_same_bag(run_queries.employee_quality_run(spark, odd), run_queries.EMPLOYEE_STATUS_SQL, odd)
