import collections

import duckdb
import pytest

from payforge import jobs
from payforge.plans import warehouse_sql as W

CASES = {
    "build_employee_history": (jobs.build_employee_history, W.BUILD_EMPLOYEE_HISTORY_SQL),
    "trace_payroll_lines": (jobs.trace_payroll_lines, W.TRACE_PAYROLL_LINES_SQL),
    "payroll_cost_by_title_year": (jobs.payroll_cost_by_title_year, W.PAYROLL_COST_BY_TITLE_YEAR_SQL),
    "build_dim_employee": (jobs.build_dim_employee, W.BUILD_DIM_EMPLOYEE_SQL),
    "ingest_payroll_files": (jobs.ingest_payroll_files, W.INGEST_PAYROLL_FILES_SQL),
    "fact_table_layout": (jobs.fact_table_layout, W.FACT_TABLE_LAYOUT_SQL),
    "new_keys_not_exists": (jobs.new_keys_not_exists, W.NEW_KEYS_NOT_EXISTS_SQL),
    "new_keys_not_in": (jobs.new_keys_not_in, W.NEW_KEYS_NOT_IN_SQL),
    "merge_employee_upsert": (jobs.merge_employee_upsert, W.MERGE_EMPLOYEE_UPSERT_SQL),
    "merge_agency_totals": (jobs.merge_agency_totals, W.MERGE_AGENCY_TOTALS_SQL),
    "incremental_dim_load": (jobs.incremental_dim_load, W.INCREMENTAL_DIM_LOAD_SQL),
    "check_not_null": (jobs.check_not_null, W.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, W.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, W.CHECK_FOREIGN_KEYS_SQL),
    "overtime_outlier_records": (jobs.overtime_outlier_records, W.OVERTIME_OUTLIER_RECORDS_SQL),
    "ingest_master_files": (jobs.ingest_master_files, W.INGEST_MASTER_FILES_SQL),
    "stage_append": (jobs.stage_append, W.STAGE_APPEND_SQL),
    "stage_replace": (jobs.stage_replace, W.STAGE_REPLACE_SQL),
    "run_payroll_etl": (jobs.run_payroll_etl, W.RUN_PAYROLL_ETL_SQL),
    "build_dim_agency": (jobs.build_dim_agency, W.BUILD_DIM_AGENCY_SQL),
    "build_dim_title": (jobs.build_dim_title, W.BUILD_DIM_TITLE_SQL),
    "title_overtime_summary": (jobs.title_overtime_summary, W.TITLE_OVERTIME_SUMMARY_SQL),
    "agency_overtime_yoy": (jobs.agency_overtime_yoy, W.AGENCY_OVERTIME_YOY_SQL),
    "fiscal_year_date_lookup": (jobs.fiscal_year_date_lookup, W.FISCAL_YEAR_DATE_LOOKUP_SQL),
    "fact_content_key": (jobs.fact_content_key, W.FACT_CONTENT_KEY_SQL),
    "payroll_by_agency_mart": (jobs.payroll_by_agency_mart, W.PAYROLL_BY_AGENCY_MART_SQL),
    "filter_fiscal_year": (jobs.filter_fiscal_year, W.FILTER_FISCAL_YEAR_SQL),
    "overtime_share_report": (jobs.overtime_share_report, W.OVERTIME_SHARE_REPORT_SQL),
    "check_accepted_years": (jobs.check_accepted_years, W.CHECK_ACCEPTED_YEARS_SQL),
    "build_fact_payroll": (jobs.build_fact_payroll, W.BUILD_FACT_PAYROLL_SQL),
    "overtime_by_employee_mart": (jobs.overtime_by_employee_mart, W.OVERTIME_BY_EMPLOYEE_MART_SQL),
    "employee_year_pay": (jobs.employee_year_pay, W.EMPLOYEE_YEAR_PAY_SQL),
    "borough_payroll_summary": (jobs.borough_payroll_summary, W.BOROUGH_PAYROLL_SUMMARY_SQL),
    "payroll_number_summary": (jobs.payroll_number_summary, W.PAYROLL_NUMBER_SUMMARY_SQL),
    "top_overtime_earners": (jobs.top_overtime_earners, W.TOP_OVERTIME_EARNERS_SQL),
    "multi_agency_employees": (jobs.multi_agency_employees, W.MULTI_AGENCY_EMPLOYEES_SQL),
}
TABLES = ("pay_records", "pay_files", "employee_master", "agency_master", "title_master", "prior_employees", "prior_agency_totals")


def norm(r):
    out = []
    for v in r:
        if isinstance(v, float):
            v = "%.9g" % v
        out.append(None if v is None else str(v))
    return tuple(out)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert collections.Counter(map(norm, got)) == collections.Counter(map(norm, want))
