"""Fact loads and data checks on rows built by the tests, including deliberately broken ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendspark.operators import loads, quality
from lendspark.sources.inputs import loan_extract
from lendspark.sources.store import TableStore
from test_staging_and_extract import raw_rows


def _dirty(spark, small):
    """The export with defects planted for each check family (made up for the test)."""
    raw = loan_extract(spark, small).withColumn("_k", F.monotonically_increasing_id())
    k = F.col("_k")
    return (raw.withColumn("loan_amnt", F.when(k % 211 == 0, F.lit("abc")).otherwise(F.col("loan_amnt")))
            .withColumn("loan_status", F.when(k % 223 == 0, F.lit(None)).when(k % 227 == 1, F.lit("Default"))
                        .otherwise(F.col("loan_status")))
            .withColumn("funded_amnt", F.when(k % 229 == 2, F.lit("999999")).otherwise(F.col("funded_amnt")))
            .withColumn("int_rate", F.when(k % 233 == 3, F.lit("40.5")).when(k % 233 == 4, F.lit("-1"))
                        .otherwise(F.col("int_rate")))
            .drop("_k"))


def test_quarantine_lists_every_reason(spark):
    df = raw_rows(spark, [
        {"issue_d": "n/a", "loan_amnt": "abc", "int_rate": None, "loan_status": None},
        {"issue_d": "Dec-2015", "loan_amnt": "100", "funded_amnt": "200", "int_rate": "41%", "loan_status": "Default"},
        {"issue_d": "Dec-2015", "loan_amnt": "100", "funded_amnt": "100", "int_rate": "10%", "loan_status": "Current"},
    ])
    got = [r.reasons for r in quality.tag_rejections(df).collect()]
    assert got == [["no_interest_rate", "no_issue_date", "no_loan_amount", "no_loan_status"],
                   ["funded_above_request", "rate_out_of_range", "unknown_status"], []]


def test_mart_rerun_adds_nothing_and_a_failed_run_writes_nothing(spark, small, tmp_path):
    from lendspark.plans import mart
    store = TableStore(spark, str(tmp_path / "wh"))
    raw = loan_extract(spark, small)
    first = {r.check_name: r.failures for r in mart.refresh_loan_mart(spark, raw, store).collect()}
    facts = store.read("fct_loans").count()
    again = {r.check_name: r.failures for r in mart.refresh_loan_mart(spark, raw, store).collect()}
    assert store.read("fct_loans").count() == facts and again == first
    before = store.live_segments("raw_loans")
    # made-up export in which no issue month parses
    broken = raw.withColumn("issue_d", F.lit("n/a"))
    import pytest
    with pytest.raises(ValueError):
        mart.refresh_loan_mart(spark, broken, store)
    assert store.live_segments("raw_loans") == before
    assert store.read("fct_loans").count() == facts
