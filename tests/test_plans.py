"""Physical plans: what Spark runs, not only what it returns."""

from __future__ import annotations

import re

from lendspark.operators import reports, staging
from lendspark.plans import catalog
from lendspark.sources.inputs import loan_extract


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_run_without_python(spark, small):
    raw = loan_extract(spark, small)
    for build in (reports.default_rate_by_grade, reports.risk_segmentation, reports.loss_provision_by_grade,
                  reports.default_timing_curve, reports.state_concentration_index):
        text = plan(build(reports.matured_loans(raw)))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_reports_read_only_the_columns_they_need(spark, small):
    text = plan(reports.default_rate_by_grade(reports.matured_loans(loan_extract(spark, small))))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", spark.sparkContext._jvm.PythonSQLUtils.explainString(
        reports.default_rate_by_grade(reports.matured_loans(loan_extract(spark, small)))._jdf.queryExecution(),
        "formatted")) or [text]
    for s in schemas:
        assert "desc" not in s and "emp_title" not in s


def test_numbering_is_salted_and_never_gathers_a_key(spark, small):
    text = optimized(staging.stage_loans(loan_extract(spark, small)))
    windows = [line for line in text.splitlines() if "Window [" in line]
    over_records = [w for w in windows if "_digest" in w]
    assert over_records, text
    assert all("_salt" in w for w in over_records)
    assert "row_number()" not in text


def test_headline_report_is_one_scan_per_input(spark, small):
    df = catalog.default_rate_by_grade(spark, small)
    scans = set(re.findall(r"FileScan parquet \[([^\]]*)\]", plan(df)))
    # the loans' three columns, and the scalar cutoff, which reads issue_d alone
    assert len(scans) == 2
    assert any(re.fullmatch(r"issue_d#\d+", s) for s in scans)
