import pytest

from payforge import jobs
from payforge.operators.joins import materialize
from payforge.schemas import MASTER_LAYOUTS
from payforge.sources.landed import LandedTables
from tests.helpers import landed_tables, line, payroll_file

JOBS = [
    "clean_payroll_records",
    "overtime_share_report",
    "top_overtime_earners",
    "sequential_payroll_id",
    "employee_year_pay",
    "cross_file_duplicates",
    "approx_headcount_by_agency",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_no_single_partition_step(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_cleaning_broadcasts_per_file_plan_and_shuffles_rows_once(spark, data_dir):
    plan = plan_of(jobs.clean_payroll_records(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One shuffle of the rows, hashed on the whole cleaned row (file plus 19
    # columns), never on the file alone.
    assert len(exchanges) == 1
    keys = exchanges[0].split("hashpartitioning(", 1)[1]
    assert keys.count("#") >= 20


def test_top_earners_limit_runs_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.top_overtime_earners(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["distinct_records", "cross_file_duplicates"])
def test_duplicate_lines_are_found_without_moving_whole_lines(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("employee_id" in line for line in exchanges)


def test_shared_feeds_clean_the_payroll_lines_once(spark, tmp_path, monkeypatch):
    records, files = landed_tables(spark, [payroll_file("a.csv", [line(), line(EmployeeID="2"), line()])])
    records.write.parquet(str(tmp_path / "pay_records.parquet"))
    masters = {
        k: spark.createDataFrame([], ", ".join(["src_file string", "line_no bigint", *[f"{c} string" for c in v["raw"]]]))
        for k, v in MASTER_LAYOUTS.items()
    }
    batch = jobs.Batch(spark, str(tmp_path))
    batch.landed = LandedTables({"pay_records": batch.landed.pay_records, "pay_files": files, **masters})
    reads = []

    def recorded(df):
        reads.append(any("pay_records" in f for f in df.inputFiles()))
        return materialize(df)

    monkeypatch.setattr(jobs, "materialize", recorded)
    batch.save_shared()
    assert reads.count(True) == 1
    assert {name: feed.count() for name, feed in batch.payroll.feeds.items()} == {"employee": 2, "agency": 1, "title": 1, "fact": 2}
