"""Landed CSV parsing against Python's csv module, and a disk round trip."""

from __future__ import annotations

import csv
import io

from lendspark.schema import RAW_COLUMNS
from lendspark.sources import csv_files
from lendspark.sources.inputs import extract_files


def _expected(bodies: dict[int, str], limit: int | None = None):
    rows, held = {}, set()
    for fid, body in bodies.items():
        recs = list(csv.reader(io.StringIO(body, newline="")))
        header, n = recs[0], 0
        for rec in recs[1:]:
            if not rec:
                continue
            n += 1
            if limit is not None and n > limit:
                break
            if len(rec) != len(header):
                held.add((fid, n))
                continue
            values = dict(zip(header, rec))
            rows[(fid, n)] = tuple(values.get(c) or None for c in RAW_COLUMNS)
    return rows, held


def _check(spark, files_df, limit=None):
    bodies = {r.file_id: r.body for r in files_df.collect()}
    rows, held = csv_files.ingest_landed_files(files_df, max_records=limit)
    got = {(r.file_id, r.record_no): tuple(r[c] for c in RAW_COLUMNS) for r in rows.collect()}
    got_held = {(r.file_id, r.record_no) for r in held.collect()}
    exp, exp_held = _expected(bodies, limit)
    assert got == exp
    assert got_held == exp_held


def test_handmade_file(spark):
    # made-up file: reordered header, an extra column, quoted comma, doubled quote, line break in a
    # field, empty field, CRLF line ends, a blank line, and one record cut short
    header = ["policy_code", "loan_status", "desc", "issue_d", "loan_amnt", "emp_length", "title", "id"]
    body = ",".join(header) + "\r\n"
    body += '1,Current,"line one\r\nline ""two"", end",Dec-2015, 1000 ,n/a,,\r\n'
    body += "\r\n"
    body += '1,"Fully Paid",plain,Jan-2016,abc,10+ years,"a, b",\r\n'
    body += "1,Current,cut\r\n"
    body += '2,"",x,Feb-2016,5,1 year,t,\r\n'
    files = spark.createDataFrame([(1, "f.csv", body)], "file_id long, file_name string, body string")
    _check(spark, files)
    rows, held = csv_files.ingest_landed_files(files)
    first = rows.where("record_no = 1").first()
    assert first["desc"] == 'line one\r\nline "two", end' and first["loan_amnt"] == " 1000 "
    assert first["title"] is None and first["member_id"] is None
    assert [r.record_no for r in held.collect()] == [3]


def test_landed_files_of_the_odd_copy(spark, odd):
    _check(spark, extract_files(spark, odd))


def test_head_of_each_file(spark, odd):
    _check(spark, extract_files(spark, odd), limit=7)


def test_csv_round_trip_on_disk(spark, tmp_path):
    data = [("a, b", 'say "hi"', "two\nlines", None, " 36 months", "n/a", "abc")]
    cols = ["title", "desc", "emp_title", "member_id", "term", "emp_length", "loan_amnt"]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))
    path = str(tmp_path / "csv")
    csv_files.write_csv(df, path)
    back = csv_files.read_csv(spark, path).select(*cols).collect()
    assert [tuple(r) for r in back] == data


def test_csv_head_reads_the_first_records(spark, tmp_path):
    path = str(tmp_path / "one.csv")
    with open(path, "w", newline="") as f:
        f.write("loan_amnt,desc\n" + "".join(f'{i},"note {i}\nmore"\n' for i in range(50)))
    rows = csv_files.csv_head(spark, path, n=7).collect()
    assert [r.loan_amnt for r in rows] == [str(i) for i in range(7)]


def test_stray_and_unclosed_quotes_and_very_many_quotes(spark):
    # made-up file: an inch sign, a quote that never closes, and a field of 100,000 doubled quotes
    body = 'title,desc,loan_amnt\n5" pipe,a,1\n"never closed,b,2\nplain,"c, d",3\n"' + '""' * 100_000 + '",e,4\n'
    files = spark.createDataFrame([(1, "f.csv", body)], "file_id long, file_name string, body string")
    rows, held = csv_files.ingest_landed_files(files)
    got = [(r.title, r.desc, r.loan_amnt) for r in rows.orderBy("record_no").collect()]
    assert got == [('5" pipe', "a", "1"), ('"never closed', "b", "2"), ("plain", "c, d", "3"), ('"' * 100_000, "e", "4")]
    assert held.isEmpty()
