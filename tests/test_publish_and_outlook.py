"""Published layouts, copies at a second destination, and outlook reports with figures worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendspark.operators import outlook, publish, reports, scorecard
from lendspark.plans import catalog
from lendspark.sources.inputs import loan_extract
from lendspark.sources.store import TableStore
from test_staging_and_extract import raw_rows


@pytest.mark.parametrize("prefix", [1, 3])
def test_files_of_a_month_hold_their_own_ranges(spark, tmp_path, prefix):
    fact = spark.range(1000).select(F.md5(F.col("id").cast("string")).alias("loan_id"), F.col("id").alias("n"),
                                    F.when(F.col("id") < 700, "2018-01").when(F.col("id") < 750, "2018-02").alias("year_month"))
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):  # publishing again replaces the table
        report = publish.publish_clustered(store, fact, max_file_rows=64, prefix=prefix)
        assert sorted(map(tuple, report.collect()), key=str) == [("2018-01", 700, 11, 0), ("2018-02", 50, 1, 0), (None, 250, 4, 0)]
    assert store.read(publish.CLUSTERED_FACT).select("n").distinct().count() == 1000


def test_overlapping_files_are_counted(spark, tmp_path):
    rows = spark.createDataFrame([("a", "m"), ("d", "m"), ("b", "m"), ("c", "m"), ("x", "m")], "loan_id string, year_month string")
    for part in ("loan_id IN ('a', 'd')", "loan_id IN ('b', 'c')", "loan_id = 'x'"):
        rows.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path))
    assert [tuple(r) for r in publish.clustering_report(spark.read.parquet(str(tmp_path)), "year_month", "loan_id").collect()] == [("m", 5, 3, 2)]


def test_cube_adds_up_to_the_matured_loans(spark, odd):
    cube = catalog.dashboard_cube(spark, odd)
    loans = reports.matured_loans(loan_extract(spark, odd))
    assert cube.agg(F.sum("n_loans")).first()[0] == loans.count()
    got = {r.grade: (r.a, r.b) for r in cube.groupBy("grade").agg(F.sum("n_defaults").alias("a"), F.sum("net_loss").alias("b")).collect()}
    for r in reports.loss_provision_by_grade(loans).collect():
        assert got[r.grade][1] == pytest.approx(r.net_loss)
    assert {r.grade: r.n_defaults for r in reports.default_rate_by_grade(loans).collect()} == {g: a for g, (a, _) in got.items()}


def test_cube_keeps_facts_without_a_dimension_row(spark):
    fact = spark.createDataFrame([("x", "x", "x", None, True, 5.0, 5.0, 1.0, 1.0, 0.0, None)], "borrower_id string, credit_profile_id string, "
                                 "product_id string, issue_date timestamp_ntz, is_default boolean, loan_amount double, funded_amount double, "
                                 "total_received_interest double, total_received_principal double, recoveries double, interest_rate double")
    empty = lambda schema: spark.createDataFrame([], schema)
    row = publish.dashboard_cube(fact, empty("borrower_id string, home_ownership string"),
                                 empty("credit_profile_id string, grade string, sub_grade string, dti_bucket string"),
                                 empty("product_id string, term_months int"), empty("date_day timestamp_ntz, year_month string")).first()
    assert tuple(row) == (None, None, None, None, None, None, 1, 1, 5.0, 5.0, 1.0, 4.0, 0.0, 0)


def test_without_a_destination_nothing_is_copied(spark, small):
    with pytest.warns(UserWarning, match="lendspark.export.path"):
        assert catalog.export_mart_tables(spark, small).count() == 0


def loan(status, issued, paid=None, **more):
    return {"grade": "A", "loan_status": status, "issue_d": issued, "last_pymnt_d": paid, **more}


def test_lifetime_curve_by_hand(spark):
    loans = reports.all_loans(raw_rows(spark, [
        loan("Charged Off", "Jan-2018", "Feb-2018"), loan("Fully Paid", "Jan-2018", "Feb-2018"), loan("Charged Off", "Jan-2018", "Mar-2018"),
        loan("Current", "Jan-2018"), loan("Current", "Mar-2018"), loan("Charged Off", None, "Mar-2018")]))
    rows = {r.month: r for r in outlook.lifetime_default_curve(loans).collect()}
    assert sorted(rows) == list(range(61))
    # Month 1: one of four defaults, one is repaid. Month 2: one of the two left defaults: 25 + 50 * 1/2.
    assert [tuple(rows[m])[2:5] for m in range(4)] == [(5, 0, 0), (4, 1, 1), (2, 1, 0), (0, 0, 0)]
    assert [rows[m].cum_default_pct for m in (0, 1, 2, 3, 60)] == pytest.approx([0, 25, 50, 50, 50])


def test_cash_flow_by_hand(spark):
    loans = reports.all_loans(raw_rows(spark, [
        loan("Current", "Dec-2018", out_prncp="1000.00", int_rate="12%", installment="510.00"),
        loan("Current", "Dec-2018", out_prncp="100.00", int_rate="12%", installment="1.00"),  # never pays anything back
        loan("Fully Paid", "Dec-2018", out_prncp="70.00", int_rate="12%", installment="50.00")]))
    rows = sorted(map(tuple, outlook.cash_flow_forecast(loans).collect()))
    assert [(r[0], str(r[1]), *r[2:]) for r in rows[:3]] == [
        (1, "2019-01-01", 10.0, 500.0, 600.0), (2, "2019-02-01", 5.0, 500.0, 100.0), (3, "2019-03-01", 0.0, 0.0, 100.0)]
    assert len(rows) == 60 and rows[-1][4] == 100.0


def test_annual_return_by_hand(spark):
    def paid(term, last, total, final):
        return loan("Fully Paid", "Jan-2012", last, term=f"{term} months", funded_amnt="100", total_pymnt=total, last_pymnt_amnt=final)
    loans = reports.all_loans(raw_rows(spark, [
        paid(36, "Jan-2013", "110", "110"), paid(60, "Mar-2012", "100", "50"), paid(12, None, "0", "0"), paid(24, "Mar-2012", "120", "60")]))
    got = {r.term_months: r.annual_return_pct for r in outlook.annual_return(loans, "grade", "term_months").collect()}
    # 60 after one month and 60 after two: v = (sqrt(1 + 4 * 100 / 60) - 1) / 2.
    v = ((1 + 400 / 60) ** 0.5 - 1) / 2
    assert got == {36: 10.0, 60: 0.0, 12: None, 24: round(100 * (v ** -12 - 1), 4)}


def test_drift_by_hand(spark):
    def loans(grades):
        return reports.all_loans(raw_rows(spark, [loan("Current", "Jan-2018") | {"grade": g} for g in grades]))
    new = loans("ABBB").withColumn("month", F.lit("2019-01")).unionByName(loans("AABB").withColumn("month", F.lit("2019-02")))
    got = {(r.month, r.feature): (r.n_loans, r.psi) for r in outlook.population_drift(loans("AB"), new, "month").collect()}
    from math import log
    assert got["2019-01", "grade"] == (4, pytest.approx(-0.25 * log(0.5) + 0.25 * log(1.5)))
    assert got["2019-02", "grade"][1] == got["2019-01", "home_ownership"][1] == 0 and len(got) == 12


def test_scorecard_by_hand(spark):
    from math import log
    loans = reports.all_loans(raw_rows(spark, [loan(s, "Jan-2018", emp_length=e) for e, s in [
        ("< 1 year", "Charged Off"), ("< 1 year", "Current"), ("5 years", "Charged Off"), ("5 years", "Current"), ("5 years", "Current"), ("n/a", "Current")]]))
    got = {r.bin: (r.n_loans, r.n_bad, r.woe) for r in scorecard.scorecard_woe_bins(loans).where("feature = 'employment_length_bucket'").collect()}
    assert got == {"0-1 years": (2, 1, pytest.approx(log(0.25 / 0.5))), "4-6 years": (3, 1, pytest.approx(0.0)), "unknown": (1, 0, None)}
    value = scorecard.information_value_by_feature(loans).where("feature = 'employment_length_bucket'").first()
    assert (value.n_bins, value.iv) == (3, pytest.approx(-0.25 * log(0.5)))
    rates = {r.employment_length_bucket: r.default_rate_pct for r in reports.employment_bucket_default_rate(loans).collect()}
    assert rates == {"0-1 years": 50.0, "4-6 years": pytest.approx(100 / 3), "unknown": 0.0}
