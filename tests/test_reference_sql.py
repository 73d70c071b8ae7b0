import collections

import duckdb
import pytest

from payforge import jobs
from payforge.operators import cleaning_sql
from payforge.plans import reports_sql

CASES = {
    "change_log": (jobs.change_log, cleaning_sql.CHANGE_LOG_SQL),
    "drop_sparse_nulls": (jobs.drop_sparse_nulls, cleaning_sql.DROP_SPARSE_NULLS_SQL),
    "fill_unknown_strings": (jobs.fill_unknown_strings, cleaning_sql.FILL_UNKNOWN_STRINGS_SQL),
    "replace_outlier_measures": (jobs.replace_outlier_measures, cleaning_sql.REPLACE_OUTLIER_MEASURES_SQL),
    "agency_name_conflicts": (jobs.agency_name_conflicts, reports_sql.AGENCY_NAME_CONFLICTS_SQL),
    "employee_attribute_conflicts": (jobs.employee_attribute_conflicts, reports_sql.EMPLOYEE_ATTRIBUTE_CONFLICTS_SQL),
    "leave_status_changes": (jobs.leave_status_changes, reports_sql.LEAVE_STATUS_CHANGES_SQL),
    "restated_agency_years": (jobs.restated_agency_years, reports_sql.RESTATED_AGENCY_YEARS_SQL),
    "master_coverage": (jobs.master_coverage, reports_sql.MASTER_COVERAGE_SQL),
    "cross_file_duplicates": (jobs.cross_file_duplicates, reports_sql.CROSS_FILE_DUPLICATES_SQL),
    "measure_stats": (jobs.measure_stats, reports_sql.MEASURE_STATS_SQL),
    "run_metrics": (jobs.run_metrics, reports_sql.RUN_METRICS_SQL),
    "fill_numeric_means": (jobs.fill_numeric_means, cleaning_sql.FILL_NUMERIC_MEANS_SQL),
    "repair_fiscal_year": (jobs.repair_fiscal_year, cleaning_sql.REPAIR_FISCAL_YEAR_SQL),
    "file_verdicts": (jobs.file_verdicts, cleaning_sql.FILE_VERDICTS_SQL),
    "quality_alerts": (jobs.quality_alerts, cleaning_sql.QUALITY_ALERTS_SQL),
    "null_tier_profile": (jobs.null_tier_profile, cleaning_sql.NULL_TIER_PROFILE_SQL),
    "split_star": (jobs.split_star, cleaning_sql.SPLIT_STAR_SQL),
    "cleaning_summary": (jobs.cleaning_summary, cleaning_sql.CLEANING_SUMMARY_SQL),
    "sequential_payroll_id": (jobs.sequential_payroll_id, cleaning_sql.SEQUENTIAL_PAYROLL_ID_SQL),
    "headcount_by_agency_year": (jobs.headcount_by_agency_year, reports_sql.HEADCOUNT_BY_AGENCY_YEAR_SQL),
    "pay_basis_mix": (jobs.pay_basis_mix, reports_sql.PAY_BASIS_MIX_SQL),
    "coerce_numeric_keys": (jobs.coerce_numeric_keys, reports_sql.COERCE_NUMERIC_KEYS_SQL),
    "distinct_records": (jobs.distinct_records, reports_sql.DISTINCT_RECORDS_SQL),
    "fiscal_year_mode": (jobs.fiscal_year_mode, reports_sql.FISCAL_YEAR_MODE_SQL),
    "file_row_counts": (jobs.file_row_counts, reports_sql.FILE_ROW_COUNTS_SQL),
    "truncate_varchar": (jobs.truncate_varchar, reports_sql.TRUNCATE_VARCHAR_SQL),
    "na_token_scan": (jobs.na_token_scan, reports_sql.NA_TOKEN_SCAN_SQL),
    "abs_measures": (jobs.abs_measures, reports_sql.ABS_MEASURES_SQL),
    "title_case_names": (jobs.title_case_names, reports_sql.TITLE_CASE_NAMES_SQL),
    "initcap_names": (jobs.initcap_names, reports_sql.INITCAP_NAMES_SQL),
    "parse_start_dates": (jobs.parse_start_dates, reports_sql.PARSE_START_DATES_SQL),
    "header_drift_report": (jobs.header_drift_report, reports_sql.HEADER_DRIFT_REPORT_SQL),
    "route_master_files": (jobs.route_master_files_job, reports_sql.ROUTE_MASTER_FILES_SQL),
    "duplicate_master_keys": (jobs.duplicate_master_keys, reports_sql.DUPLICATE_MASTER_KEYS_SQL),
    "dedup_master_keep_first": (jobs.dedup_master_keep_first, reports_sql.DEDUP_MASTER_KEEP_FIRST_SQL),
    "clean_employee_master": (jobs.clean_employee_master, reports_sql.CLEAN_EMPLOYEE_MASTER_SQL),
    "null_profile": (jobs.null_profile, reports_sql.NULL_PROFILE_SQL),
}
TABLES = ("pay_records", "pay_files", "employee_master", "agency_master", "title_master")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]

    def norm(r):
        # Doubles are compared to nine significant digits; everything else as text.
        return tuple(None if v is None else ("%.9g" % v if isinstance(v, float) else str(v)) for v in r)

    assert collections.Counter(map(norm, got)) == collections.Counter(map(norm, want))
