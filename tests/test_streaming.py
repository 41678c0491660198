"""Streaming jobs over landed delivery files, stopped and restarted part way."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd

from lendspark.operators import loads
from lendspark.schema import RAW_COLUMNS
from lendspark.sources.store import TableStore
from lendspark.streaming import alerts, deliveries

SCHEMA = "drop_id long, file_name string, received_at timestamp_ntz, " + ", ".join(f"`{c}` string" for c in RAW_COLUMNS)


def _delivery_rows():
    """Made-up delivery feed: six daily files with new loans, late rows and re-deliveries."""
    rows, drop = [], 0
    months = ["Jan-2019", "Feb-2019", "Dec-2018", "Mar-2019", "Feb-2019", "Apr-2019"]
    for day in range(6):
        received = dt.datetime(2019, 1, 1) + dt.timedelta(days=20 * day, hours=3)
        for i in range(4):
            drop += 1
            rec = {c: None for c in RAW_COLUMNS}
            rec.update(issue_d=months[day], loan_amnt=str(1000 + 10 * day + i), loan_status="Current" if i else None)
            if i == 3 and day > 0:  # a re-delivery of the previous file's first record, 20 days on
                rec.update(issue_d=months[day - 1], loan_amnt=str(1000 + 10 * (day - 1)), loan_status=None)
            if i == 2 and day == 4:  # a copy of a record last seen 60 days before: new again
                rec.update(issue_d=months[1], loan_amnt="1011", loan_status="Current")
            rows.append((drop, f"loans_{day}.csv", received, *[rec[c] for c in RAW_COLUMNS]))
    return rows


def _land(spark, rows, folder, files):
    for pos, name in enumerate(files):
        part = [r for r in rows if r[1] == name]
        path = os.path.join(folder, f"file_name={name}")
        spark.createDataFrame(part, SCHEMA).drop("file_name").coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + int(name.split("_")[1].split(".")[0])
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (stamp, stamp))
    return folder


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_dedup_drops_recent_redeliveries_across_a_restart(spark, tmp_path):
    rows = _delivery_rows()
    names = [f"loans_{d}.csv" for d in range(6)]
    landing, store, ckpt = str(tmp_path / "landing"), TableStore(spark, str(tmp_path / "wh")), str(tmp_path / "ckpt")
    _land(spark, rows, landing, names[:2])
    deliveries.start_dedup(spark, landing, _schema(spark), store, ckpt, files_per_batch=1).awaitTermination()
    _land(spark, rows, landing, names[2:])
    deliveries.start_dedup(spark, landing, _schema(spark), store, ckpt, files_per_batch=1).awaitTermination()
    got = sorted(r.drop_id for r in deliveries.clean_deliveries(store).select("drop_id").collect())

    pdf = pd.DataFrame(rows, columns=["drop_id", "file_name", "received_at", *RAW_COLUMNS]).sort_values("drop_id")
    last, keep = {}, []
    for r in pdf.itertuples(index=False):
        key = tuple(getattr(r, c) for c in RAW_COLUMNS)
        seen = last.get(key)
        if seen is None or r.received_at - seen > pd.Timedelta(days=30):
            keep.append(r.drop_id)
        last[key] = max(seen, r.received_at) if seen is not None else r.received_at
    assert got == sorted(keep)
    assert len(rows) - len(got) == 5
    assert 19 in got


def test_daily_counts_neither_lose_nor_double_after_restart(spark, tmp_path):
    rows = _delivery_rows()
    names = [f"loans_{d}.csv" for d in range(6)]
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    store = TableStore(spark, str(tmp_path / "wh"))
    _land(spark, rows, landing, names[:4])
    deliveries.start_daily_status_counts(spark, landing, _schema(spark), store, ckpt).awaitTermination()
    _land(spark, rows, landing, names[4:])
    deliveries.start_daily_status_counts(spark, landing, _schema(spark), store, ckpt).awaitTermination()
    got = {(r.window_start, r.loan_status): r.n_rows for r in deliveries.latest_counts(store).collect()}
    pdf = pd.DataFrame(rows, columns=["drop_id", "file_name", "received_at", *RAW_COLUMNS])
    pdf["day"] = pdf.received_at.dt.floor("D")
    expected = {(d.to_pydatetime(), None if pd.isna(s) else s): n
                for (d, s), n in pdf.groupby(["day", "loan_status"], dropna=False).size().items()}
    assert got == expected


def test_dedup_with_one_record_copied_many_times(spark, tmp_path):
    # made-up feed: one record delivered 500 times in one file, 300 times 20 days later, once
    # 60 days after that, among ordinary rows
    rows, drop = [], 0
    hot = {c: None for c in RAW_COLUMNS}
    hot.update(issue_d="Jan-2019", loan_amnt="7777", loan_status="Current")
    for day, copies in ((0, 500), (1, 300), (4, 1)):
        received = dt.datetime(2019, 2, 1) + dt.timedelta(days=20 * day)
        for i in range(copies + 3):
            drop += 1
            rec = dict(hot) if i < copies else dict(hot, loan_amnt=str(9000 + drop))
            rows.append((drop, f"loans_{day}.csv", received, *[rec[c] for c in RAW_COLUMNS]))
    landing, store, ckpt = str(tmp_path / "landing"), TableStore(spark, str(tmp_path / "wh")), str(tmp_path / "ckpt")
    _land(spark, rows, landing, ["loans_0.csv", "loans_1.csv", "loans_4.csv"])
    deliveries.start_dedup(spark, landing, _schema(spark), store, ckpt).awaitTermination()
    got = sorted(r.drop_id for r in deliveries.clean_deliveries(store).select("drop_id").collect())
    first_hot = [1, 504, 807]  # first copy in each file
    ordinary = [r[0] for r in rows if r[4] != "7777"]
    assert got == sorted([first_hot[0], first_hot[2], *ordinary])


def test_late_and_unordered_deliveries_are_kept(spark, tmp_path):
    # Made-up feed: all rows hold one of two records. drop_id doesn't follow arrival in the second file.
    first = {c: None for c in RAW_COLUMNS} | {"loan_amnt": "1"}
    other = first | {"loan_amnt": "2"}
    start = dt.datetime(2019, 6, 1)

    def row(drop, file, day, rec):
        return (drop, f"loans_{file}.csv", start + dt.timedelta(days=day), *[rec[c] for c in RAW_COLUMNS])

    rows = [row(1, 0, 0, first), row(2, 0, 30, first),  # exactly 30 days on: a re-delivery
            row(9, 1, 70, first), row(8, 1, 75, first), row(10, 1, 80, first),  # 8 arrived later than 9 but isn't its copy
            row(11, 2, -61, other), row(12, 2, -61, first),  # months behind the newest arrival
            row(13, 3, -40, other), row(14, 3, 111, first)]
    landing, store, ckpt = str(tmp_path / "landing"), TableStore(spark, str(tmp_path / "wh")), str(tmp_path / "ckpt")
    for i in range(4):
        _land(spark, rows, landing, [f"loans_{i}.csv"])
        deliveries.start_dedup(spark, landing, _schema(spark), store, ckpt).awaitTermination()
    got = sorted(r.drop_id for r in deliveries.clean_deliveries(store).collect())
    assert got == [1, 8, 9, 11, 12, 14]


def test_alerts_for_loans_that_get_worse_across_a_restart(spark, tmp_path):
    # Made-up loans: one gets worse twice, one is new, and the export holds two different ones under one key.
    def record(loan, status, paid="10"):
        return {c: None for c in RAW_COLUMNS} | {"loan_amnt": loan, "funded_amnt": "100", "total_rec_prncp": paid, "loan_status": status}

    late, grace, default = "Late (31-120 days)", "In Grace Period", "Charged Off"
    export = [record("1", "Current"), record("1", "Current"), record("3", "Current"), record("3", "Current", "20")]
    feed = [(0, "1", grace), (0, "2", late), (0, "3", late), (1, "1", grace), (1, "1", "no such status"), (1, "1", default),
            (2, "1", "Current"), (2, "2", default), (2, "1", late)]  # the first of file 2 repeats the export's record
    rows = [(i, f"loans_{f}.csv", dt.datetime(2020, 1, 1 + f), *[record(loan, status)[c] for c in RAW_COLUMNS])
            for i, (f, loan, status) in enumerate(feed)]
    extract = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in export], ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    landing, store, ckpt = str(tmp_path / "landing"), TableStore(spark, str(tmp_path / "wh")), str(tmp_path / "ckpt")
    for files in (["loans_0.csv"], ["loans_1.csv", "loans_2.csv"]):
        _land(spark, rows, landing, files)
        alerts.start_delinquency_alerts(landing, _schema(spark), store, ckpt, extract).awaitTermination()
    got = sorted((r.drop_id, r.from_status, r.to_status, r.unpaid_principal) for r in alerts.delinquency_alerts(store).collect())
    assert got == [(0, "current", "grace_period", 90.0), (5, "grace_period", "default", 90.0), (7, "late", "default", 90.0)]
