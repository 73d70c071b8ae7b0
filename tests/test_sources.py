import csv
import datetime as dt

from payforge.plans.warehouse import WAREHOUSE_DDL
from payforge.sources.warehouse import Warehouse, create_tables

HEADER = ["FiscalYear", "PayrollNumber", "AgencyID", "AgencyName", "EmployeeID", "LastName", "FirstName",
          "AgencyStartDate", "WorkLocationBorough", "TitleCode", "TitleDescription", "LeaveStatusasofJune30",
          "BaseSalary", "PayBasis", "RegularHours", "RegularGrossPaid", "OTHours", "TotalOTPaid", "TotalOtherPay"]


def write_csv(path, header, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, lineterminator="\r\n")
        w.writerow(header)
        w.writerows(rows)


def test_create_tables_is_idempotent(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    first = create_tables(wh, WAREHOUSE_DDL, partitioned=("fact_payroll",))
    assert create_tables(wh, WAREHOUSE_DDL, partitioned=("fact_payroll",)) == []
    assert sorted(first) == sorted(t for t in WAREHOUSE_DDL if t != "fact_payroll")
    for t in first:
        assert wh.exists(t) and wh.read(t).count() == 0
