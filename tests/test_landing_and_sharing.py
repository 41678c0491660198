"""Loading landed files, loans that can be shared, quantiles and the provision, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from lendspark.operators import reports, sharing
from lendspark.plans import mart
from lendspark.sources.store import TableStore
from test_staging_and_extract import raw_rows

FILES = "file_id long, file_name string, received_at timestamp_ntz, body string"


def _files(spark, bodies):
    return spark.createDataFrame([(i, f"f{i}.csv", dt.datetime(2020, 1, 1), b) for i, b in enumerate(bodies)], FILES)


def test_every_landed_record_is_accounted_for(spark, tmp_path):
    # Made-up files: the second orders its columns differently, the third has no record, the fourth no text.
    good = "Jan-2012,1000,900,10%,Fully Paid"
    head = "issue_d,loan_amnt,funded_amnt,int_rate,loan_status\n"
    files = _files(spark, [
        head + f"{good}\n{good}\nJan-2012,1000,900\nJan-2012,1000,1100,10%,Current\n",
        "loan_status,int_rate,loan_amnt,funded_amnt,issue_d\nCurrent,5%,10,10,Jan-2019\nLost,5%,10,10,Feb-2019\nCurrent,5%,10,,Feb-2014\n",
        head, None])
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):  # a repeated run doubles nothing
        report = sorted(map(tuple, mart.load_landed_files(spark, store, files).collect()))
        assert report == [(0, "f0.csv", 4, 1, 1, 0, 2, 1800.0), (1, "f1.csv", 3, 0, 1, 1, 1, 0.0),
                          (2, "f2.csv", 0, 0, 0, 0, 0, 0.0), (3, "f3.csv", 0, 0, 0, 0, 0, 0.0)]
        assert store.read("fct_loans").count() == store.read("dim_borrowers").count() == 3
    assert [tuple(r) for r in store.read("landed_quarantine").collect()] == [(0, 3, "Jan-2012,1000,900")]
    assert sorted((r.file_id, r.record_no, *r.reasons) for r in store.read("quarantined_loans").collect()) == [
        (0, 4, "funded_above_request"), (1, 2, "unknown_status")]
    assert store.read("quality_report").count() == 17


def test_files_without_a_month_change_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(ValueError):
        mart.load_landed_files(spark, store, _files(spark, ["issue_d,loan_amnt\nsoon,5\n"]))
    assert not any(tmp_path.iterdir())


def test_loans_are_published_only_in_company(spark):
    def loans(n, **values):
        return [{"issue_d": "Jan-2015", "addr_state": "TX", "member_id": f"{values}{i}", **values} for i in range(n)]

    rows = loans(10, zip_code="1", annual_inc="12000") + loans(9, zip_code="2", annual_inc="60000")
    rows += loans(1, zip_code="3", annual_inc="99999") + loans(9, zip_code="4", annual_inc="5") * 2  # repeats are one loan
    rows += loans(1, zip_code=None, annual_inc="49999", addr_state="NY")
    got = sharing.shareable_loans(raw_rows(spark, rows), chunk=4).groupBy("level", "place", "issue_year", "income_from").count()
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "1", 2015, 10000.0, 10), (2, "TX", 2015, 50000.0, 10), (3, None, 2015, 0.0, 10)]


def test_quantiles_between_repeated_values(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 4.0), ("a", 8.0), ("a", None), (None, 3.0), ("b", None)], "g string, v double")
    got = reports.exact_quantiles(rows, "g", "v", {"low": 0.25, "mid": 0.5, "high": 0.9, "top": 1.0})
    assert {r.g: (r.n_values, r.low, r.mid, pytest.approx(r.high), r.top) for r in got.collect()} == {
        "a": (4, 1.0, 2.5, 6.8, 8.0), None: (1, 3.0, 3.0, 3.0, 3.0)}


def test_expected_loss_comes_from_earlier_years_only(spark):
    def loan(year, defaulted, funded, repaid):
        return (dt.datetime(year, 5, 1), "A", defaulted, funded, repaid, 0.0)

    loans = spark.createDataFrame(
        [loan(2012, True, 100.0, 60.0), loan(2012, False, 100.0, 100.0), loan(2013, False, 50.0, 50.0), loan(2014, True, 200.0, 0.0)],
        "issue_date timestamp_ntz, grade string, is_default boolean, funded_amount double, total_received_principal double, recoveries double")
    got = {r.issue_year: tuple(r)[3:] for r in reports.provision_backtest(loans).collect()}
    assert got[2012] == (200.0, None, 40.0, None)
    assert got[2013] == (50.0, pytest.approx(0.5 * 0.4 * 50), 0.0, None)
    assert got[2014] == (200.0, pytest.approx(0.4 * 200 / 3), 200.0, pytest.approx(0.4 / 3))
