"""Loan-level data that can be given away: borrower details coarsened until enough loans look alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.classify import risk_status
from lendspark.operators.models import FLAGS_SQL_COLUMNS
from lendspark.operators.staging import DUCK_RAW_COLUMNS, TYPED_LOANS_SQL, expand_copies, typed_loans
from lendspark.schema import RAW_COLUMNS

DETAILS = ("place", "issue_year", "income_from")


def _down_to(value: str, step: int) -> Column:
    return F.floor(F.col(value) / step).cast("double") * step


def shareable_loans(raw: DataFrame, at_least: int = 10, chunk: int = 100_000) -> DataFrame:
    """Loans whose place, issue year and income are shared by at least ``at_least`` published loans.

    Details get coarser over three levels: zip code and income in steps of 10,000, then state and
    steps of 50,000, then no place. A loan is published at the first level where enough of the loans
    not published before look alike; one that never finds enough company is held back. Exact repeats
    of a record are one loan. NULL is a value like any other.

    Loans that agree in everything published, or needed to decide about it, are counted together
    first. The levels work on these counts, so a crowded state or income never meets in one task.
    """
    loans = typed_loans(raw.select(*RAW_COLUMNS).distinct())
    left = loans.groupBy("zip_code", "state", F.year("issue_date").alias("issue_year"), _down_to("annual_income", 10_000).alias("income"),
                         "grade", "term_months", risk_status("loan_status").alias("risk_status")).agg(F.count("*").alias("_n"))
    levels = ((F.col("zip_code"), F.col("income")), (F.col("state"), _down_to("income", 50_000)),
              (F.lit(None).cast("string"), _down_to("income", 50_000)))
    published = None
    for level, (place, income) in enumerate(levels, start=1):
        cells = left.withColumns({"place": place, "income_from": income})
        alike = cells.groupBy(*DETAILS).agg(F.sum("_n").alias("_alike")).where(F.col("_alike") >= at_least)
        alike = alike.select(*[F.col(c).alias(f"_{c}") for c in DETAILS])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DETAILS]
        found = cells.join(alike, same, "left_semi").select(F.lit(level).alias("level"), *DETAILS, "grade", "term_months", "risk_status", "_n")
        published = found if published is None else published.unionByName(found)
        left = cells.join(alike, same, "left_anti").select(left.columns)
    rows = expand_copies(published.withColumn("_start", F.lit(0).cast("long")), "_n", "_start", "_rank", chunk)
    return rows.select("level", *DETAILS, "grade", "term_months", "risk_status")


_LOANS = TYPED_LOANS_SQL.replace("{source}", f"(SELECT DISTINCT {DUCK_RAW_COLUMNS} FROM loan_extract)")
SHAREABLE_LOANS_SQL = f"""WITH l AS (SELECT *, {FLAGS_SQL_COLUMNS}, year(issue_date) AS y, floor(annual_income / 10000) * 10000 AS near,
    floor(annual_income / 50000) * 50000 AS wide FROM ({_LOANS})),
a AS (SELECT *, count(*) OVER (PARTITION BY zip_code, y, near) >= 10 AS first FROM l),
b AS (SELECT *, NOT first AND count(*) OVER (PARTITION BY first, state, y, wide) >= 10 AS second FROM a),
c AS (SELECT *, NOT first AND NOT second AND count(*) OVER (PARTITION BY first OR second, y, wide) >= 10 AS third FROM b)
SELECT CASE WHEN first THEN 1 WHEN second THEN 2 ELSE 3 END AS level, CASE WHEN first THEN zip_code WHEN second THEN state END AS place,
  CAST(y AS INTEGER) AS issue_year, CASE WHEN first THEN near ELSE wide END AS income_from, grade, term_months, risk_status
FROM c WHERE first OR second OR third"""
