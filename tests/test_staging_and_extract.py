"""Keys, maturity, sampling and the table store, on rows built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendspark.operators import extract, staging
from lendspark.schema import RAW_COLUMNS
from lendspark.sources.inputs import loan_extract
from lendspark.sources.store import TableStore


def raw_rows(spark, rows: list[dict]):
    """Raw loan rows from dictionaries; unspecified columns are NULL."""
    data = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in RAW_COLUMNS))


def test_colliding_rows_get_distinct_reproducible_ids(spark):
    terms = {"issue_d": "Dec-2015", "loan_amnt": "1000", "term": " 36 months", "emp_title": "Nurse"}
    rows = [dict(terms, loan_status=f"s{i % 7}", recoveries=str(i)) for i in range(56)]
    rows += [dict(terms, loan_status="s1", recoveries="1")] * 3  # exact repeats of one record
    df = raw_rows(spark, rows)
    ids = staging.stage_loans(df).select("loan_id", "recoveries").collect()
    assert len(ids) == 59 and len({r.loan_id for r in ids}) == 59
    shuffled = staging.stage_loans(df.repartition(7).orderBy(F.rand(3)))
    again = {(r.loan_id, r.recoveries) for r in shuffled.select("loan_id", "recoveries").collect()}
    assert again == {(r.loan_id, r.recoveries) for r in ids}


def test_staging_keeps_every_row(spark, odd):
    raw = loan_extract(spark, odd)
    stg = staging.stage_loans(raw)
    assert stg.count() == raw.count()
    assert stg.select("loan_id").distinct().count() == raw.count()
    assert len(stg.columns) == 41


def test_maturity_cutoff_cases(spark):
    df = raw_rows(spark, [{"issue_d": "Dec-2018"}, {"issue_d": "Dec-2013"}, {"issue_d": "Jan-2014"},
                          {"issue_d": "junk"}, {"issue_d": None}])
    kept = [r.issue_d for r in extract.maturity_filter(df, 5).collect()]
    assert kept == ["Dec-2013"]
    row = extract.newest_issue_month(df).first()
    assert row.newest_issue_date == dt.date(2018, 12, 1) and row.cutoff_date == dt.date(2013, 12, 1)
    assert row.unparsed_rows == 2


def test_no_parsable_month_fails_before_load(spark):
    df = raw_rows(spark, [{"issue_d": "n/a"}, {"issue_d": None}])
    with pytest.raises(ValueError):
        extract.matured_extract(df)
    assert extract.maturity_filter(df).count() == 0


def test_seeded_sample_is_exact_and_stable(spark, odd):
    raw = loan_extract(spark, odd)
    a = extract.seeded_sample(raw, 200, seed=42)
    b = extract.seeded_sample(raw.repartition(5).orderBy(F.rand(9)), 200, seed=42)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert len(rows_a) == 200
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    # a record drawn k times must appear at least k times in the input
    drawn = a.groupBy(*RAW_COLUMNS).count().withColumnRenamed("count", "k")
    have = raw.groupBy(*RAW_COLUMNS).count().withColumnRenamed("count", "n")
    joined = drawn.join(have, [drawn[c].eqNullSafe(have[c]) for c in RAW_COLUMNS], "left")
    assert joined.where(F.col("n").isNull() | (F.col("k") > F.col("n"))).count() == 0
    other = extract.seeded_sample(raw, 200, seed=7)
    assert sorted(map(tuple, other.collect()), key=repr) != rows_a


@pytest.mark.parametrize("n", [None, 0, 10**9])
def test_seeded_sample_keeps_all_rows(spark, small, n):
    raw = loan_extract(spark, small)
    assert extract.seeded_sample(raw, n).count() == raw.count()


def test_store_ignores_uncommitted_writes_and_skips_repeated_tags(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.replace(spark.range(3), "t")
    assert store.append(spark.range(3, 5), "t", tag="b1") is not None
    assert store.append(spark.range(3, 5), "t", tag="b1") is None
    # a folder without a commit marker, as a stopped write leaves it, is not part of the table
    spark.range(100, 200).write.parquet(str(tmp_path / "wh" / "t" / "99999999999999999999-a-torn"))
    import os
    os.remove(str(tmp_path / "wh" / "t" / "99999999999999999999-a-torn" / "_SUCCESS"))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    store.replace(spark.range(7, 8), "t")
    assert [r.id for r in store.read("t").collect()] == [7]


def test_many_copies_are_expanded_in_chunks(spark, odd):
    raw = loan_extract(spark, odd)
    rows = [{"issue_d": "Dec-2015", "loan_amnt": "1000", "loan_status": "Current"}] * 25
    rows += [{"issue_d": "Dec-2015", "loan_amnt": "1000", "loan_status": "Charged Off"}] * 7
    hot = raw_rows(spark, rows)
    chunked = staging.stage_loans(hot, chunk=4).select("loan_id", "loan_status").collect()
    whole = staging.stage_loans(hot).select("loan_id", "loan_status").collect()
    assert len({r.loan_id for r in chunked}) == 32
    assert sorted(map(tuple, chunked)) == sorted(map(tuple, whole))
    big = staging.stage_loans(raw, chunk=1)
    assert sorted(map(tuple, big.collect()), key=repr) == sorted(map(tuple, staging.stage_loans(raw).collect()), key=repr)


def test_only_rows_that_may_share_their_key_are_numbered(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(3000)] + [(f"k{i}",) for i in range(0, 3000, 100)] + [(None,)] * 2, "key string")
    marked = keys.select("key", staging.shares_key(keys, ["key"], blocks=8).alias("shared")).collect()
    alone = [r.shared for r in marked if r.key is not None and int(r.key[1:]) % 100]
    assert len(alone) == 2970 and sum(alone) < 10
    assert all(r.shared for r in marked if r.key is None or not int(r.key[1:]) % 100)
