"""Late loans, delivered versions and monthly runs, on rows made up here and on the odd copy."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lendspark.functions.keys import row_digest
from lendspark.operators import loads, staging
from lendspark.plans import mart
from lendspark.sources.inputs import loan_drops, loan_extract
from lendspark.sources.store import TableStore
from test_staging_and_extract import raw_rows

KEYS = ("loan_id", "borrower_id", "credit_profile_id", "product_id")


def delivered(spark, rows):
    """Delivery rows of (drop_id, day, raw values)."""
    raw = raw_rows(spark, [{**r, "desc": f"{i} {day}"} for i, day, r in rows])  # carries both through
    mark = F.split("desc", " ")
    return raw.select(mark[0].cast("long").alias("drop_id"), F.lit("file").alias("file_name"),
                      F.to_timestamp_ntz(mark[1]).alias("received_at"), *[c for c in raw.columns if c != "desc"], F.lit(None).cast("string").alias("desc"))


def loan(status, month="May-2018", **more):
    return {"issue_d": month, "loan_amnt": "100", "loan_status": status, **more}


def _history(extract, drops):
    loans = defaultdict(list)
    columns = [staging.loan_hash().alias("h"), row_digest().alias("d")]
    for r in extract.select(*columns).collect():
        loans[r.h].append((dt.datetime.min, 0, r.d))
    for r in drops.select(*columns, "received_at", "drop_id").collect():
        loans[r.h].append((r.received_at, r.drop_id, r.d))
    out = []
    for h, records in loans.items():
        records.sort()
        if len({d for t, _, d in records if t == dt.datetime.min}) > 1:
            out += [(h, None, min(t for t, _, e in records if e == d), None, None) for d in {d for *_, d in records}]
            continue
        opened = [r for i, r in enumerate(records) if not i or records[i - 1][2] != r[2]]
        ends = [r[0] for r in opened[1:]] + [None]
        out += [(h, i + 1, r[0], end, end is None) for i, (r, end) in enumerate(zip(opened, ends))]
    return sorted(((h, v, None if t == dt.datetime.min else t, e, c) for h, v, t, e, c in out), key=str)


def test_monthly_runs_share_one_warehouse(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    extract = raw_rows(spark, [loan("Fully Paid", "Jan-2013"), loan("Current", "Feb-2018")])
    drops = delivered(spark, [(1, "2019-01-05", loan("Current", "Jun-2018")), (2, "2019-03-05", loan("Current", "Feb-2023"))])
    want = [(1, None, 1, 0, 1, 1), (2, "2019-01", 1, 1, 0, 1), (3, "2019-03", 2, 1, 1, 2)]
    for _ in range(2):  # repeating finished runs adds nothing
        log = mart.monthly_runs(spark, store, extract, drops).orderBy("run_number").collect()
        assert [tuple(r)[:6] for r in log] == want and all(r.failed_checks is not None for r in log)
        assert store.read("fct_loans").count() == 2


def test_run_without_a_readable_month_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    log = mart.monthly_runs(spark, store, raw_rows(spark, [loan("Current", "n/a")]), delivered(spark, [(1, "2019-01-05", loan("Current", None))]))
    assert [tuple(r) for r in log.orderBy("run_number").collect()] == [(1, None, 0, 0, 0, 0, None), (2, "2019-01", 0, 0, 0, 0, None)]
    assert not store.exists("raw_loans") and not store.exists("fct_loans")
