"""Data-quality checks on the mart, the 17-check report, and row validation before loading.

Each check returns its violations as a DataFrame; an empty result is a pass. The report does
not run the checks one by one: the row-level checks of a model are fused into one aggregation
per model, so the report reads the staged loans once and the fact once, plus one anti-join
per dimension key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.operators.models import FCT_LOANS_SQL
from lendspark.operators.staging import (
    DUCK_RAW_COLUMNS,
    STAGE_LOANS_SQL,
    duck_staged_expr,
    staged_expr,
)
from lendspark.schema import ACCEPTED_STATUSES, RAW_COLUMNS, STAGED_FROM_RAW

STG_NOT_NULL = ("loan_id", "loan_status", "loan_amount", "interest_rate")
FCT_NOT_NULL = ("loan_id", "borrower_id", "credit_profile_id", "product_id", "loan_amount")
RELATIONSHIPS = ("borrower_id", "credit_profile_id", "product_id")
RATE_RANGE = (0.0, 40.0)


def _nulls(df: DataFrame, model: str, cols: Sequence[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("_null"))
                      for c in cols])
    return (df.select("loan_id", F.inline(cells)).where("_null")
            .select(F.lit(model).alias("model"), "column_name", "loan_id"))


def check_not_null(stg: DataFrame, fct: DataFrame) -> DataFrame:
    """One row per NULL in a required column: model, column_name, loan_id."""
    return _nulls(stg, "stg_loans", STG_NOT_NULL).unionByName(_nulls(fct, "fct_loans", FCT_NOT_NULL))


def _repeated(df: DataFrame, model: str, col: str = "loan_id") -> DataFrame:
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.lit(model).alias("model"), F.col(col).alias("unique_field"), "n_records"))


def check_unique_loan_id(stg: DataFrame, fct: DataFrame) -> DataFrame:
    """loan_id values present more than once in a model, with their counts."""
    return _repeated(stg, "stg_loans").unionByName(_repeated(fct, "fct_loans"))


def check_accepted_status(stg: DataFrame, accepted: Sequence[str] = ACCEPTED_STATUSES) -> DataFrame:
    """Non-NULL loan_status values outside the accepted list, with their row counts."""
    return (stg.where(F.col("loan_status").isNotNull() & ~F.col("loan_status").isin(*accepted))
            .groupBy(F.col("loan_status").alias("value_field")).agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(fct: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keys without a dimension row: relationship and the orphan key.

    ``dims`` maps each key column to its dimension. Both sides grow with the loans, so these
    are shuffle anti-joins; only the key column of each side is read.
    """
    out = None
    for key, dim in dims.items():
        orphans = (fct.select(F.col(key).alias("from_field")).where(F.col("from_field").isNotNull())
                   .join(dim.select(F.col(key).alias("from_field")), "from_field", "left_anti")
                   .select(F.lit(key).alias("relationship"), "from_field"))
        out = orphans if out is None else out.unionByName(orphans)
    return out


def check_funded_within_requested(stg: DataFrame) -> DataFrame:
    return (stg.where(F.col("funded_amount") > F.col("loan_amount"))
            .select("loan_id", "loan_amount", "funded_amount"))


def check_interest_rate_range(stg: DataFrame, lo: float = RATE_RANGE[0], hi: float = RATE_RANGE[1]) -> DataFrame:
    r = F.col("interest_rate")
    return stg.where((r < lo) | (r > hi)).select("loan_id", "interest_rate")


def _report_rows(pairs: Sequence[tuple[str, Column]]) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("check_name"), c.cast("bigint").alias("failures"))
                     for name, c in pairs])


def data_quality_report(stg: DataFrame, fct: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """check_name, status and failures of the 17 checks.

    Failures count the rows a check returns, so the unique and accepted-values checks count
    values, not rows.
    """
    r = F.col("interest_rate")
    stg_row = stg.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in STG_NOT_NULL],
                      F.count_if(F.col("funded_amount") > F.col("loan_amount")).alias("funded"),
                      F.count_if((r < RATE_RANGE[0]) | (r > RATE_RANGE[1])).alias("rate"))
    stg_part = stg_row.select(F.inline(_report_rows(
        [(f"not_null_stg_loans_{c}", F.col(f"nn_{c}")) for c in STG_NOT_NULL]
        + [("assert_funded_not_exceeds_loan_amount", F.col("funded")),
           ("assert_interest_rate_in_valid_range", F.col("rate"))])))
    fct_row = fct.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in FCT_NOT_NULL])
    fct_part = fct_row.select(F.inline(_report_rows(
        [(f"not_null_fct_loans_{c}", F.col(f"nn_{c}")) for c in FCT_NOT_NULL])))

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(name).alias("check_name"), "failures")

    parts = [stg_part, fct_part,
             count_rows("unique_stg_loans_loan_id", _repeated(stg, "stg_loans")),
             count_rows("unique_fct_loans_loan_id", _repeated(fct, "fct_loans")),
             count_rows("accepted_values_stg_loans_loan_status", check_accepted_status(stg))]
    for key, dim in dims.items():
        parts.append(count_rows(f"relationships_fct_loans_{key}", check_relationships(fct, {key: dim})))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
                      "failures")


# -- validation before loading --------------------------------------------------------------

REASONS = ("funded_above_request", "no_interest_rate", "no_issue_date", "no_loan_amount",
           "no_loan_status", "rate_out_of_range", "unknown_status")


def rejection_reasons(loan_amount: Column, funded_amount: Column, interest_rate: Column,
                      issue_date: Column, loan_status: Column) -> Column:
    """Sorted names of the row rules a loan breaks, tested on staged values; empty if none."""
    rules = {
        "funded_above_request": funded_amount > loan_amount,
        "no_interest_rate": interest_rate.isNull(),
        "no_issue_date": issue_date.isNull(),
        "no_loan_amount": loan_amount.isNull(),
        "no_loan_status": loan_status.isNull(),
        "rate_out_of_range": (interest_rate < RATE_RANGE[0]) | (interest_rate > RATE_RANGE[1]),
        "unknown_status": loan_status.isNotNull() & ~loan_status.isin(*ACCEPTED_STATUSES),
    }
    return F.array_sort(F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in REASONS])))


def tag_rejections(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 41 raw columns unchanged and ``reasons``, the row rules each record breaks.

    ``keep`` names further columns to carry; they come first.
    """
    staged = {name: staged_expr(name, source) for name, source in STAGED_FROM_RAW
              if name in ("loan_amount", "funded_amount", "interest_rate", "issue_date", "loan_status")}
    return raw.select(*keep, *RAW_COLUMNS, rejection_reasons(**staged).alias("reasons"))


def quarantine_split(raw: DataFrame) -> DataFrame:
    """Rows tagged for one partitioned write: ``_rejected`` is true when any rule is broken."""
    tagged = tag_rejections(raw)
    return tagged.withColumn("_rejected", F.size("reasons") > 0)


# ---------------------------------------------------------------------------------------------
# DuckDB statements over every loan_extract row.

_STG = f"({STAGE_LOANS_SQL})"
_FCT = f"({FCT_LOANS_SQL})"

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'stg_loans' AS model, '{c}' AS column_name, loan_id FROM {_STG} WHERE {c} IS NULL" for c in STG_NOT_NULL]
    + [f"SELECT 'fct_loans', '{c}', loan_id FROM {_FCT} WHERE {c} IS NULL" for c in FCT_NOT_NULL])

CHECK_UNIQUE_LOAN_ID_SQL = f"""SELECT 'stg_loans' AS model, loan_id AS unique_field, count(*) AS n_records
FROM {_STG} WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
UNION ALL SELECT 'fct_loans', loan_id, count(*) FROM {_FCT} WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1"""

_ACCEPTED = ", ".join("'" + s + "'" for s in ACCEPTED_STATUSES)

CHECK_ACCEPTED_STATUS_SQL = f"""SELECT loan_status AS value_field, count(*) AS n_records FROM {_STG}
WHERE loan_status IS NOT NULL AND loan_status NOT IN ({_ACCEPTED}) GROUP BY loan_status"""

CHECK_FUNDED_WITHIN_REQUESTED_SQL = f"""SELECT loan_id, loan_amount, funded_amount FROM {_STG}
WHERE funded_amount > loan_amount"""

CHECK_INTEREST_RATE_RANGE_SQL = f"""SELECT loan_id, interest_rate FROM {_STG}
WHERE interest_rate < 0 OR interest_rate > 40"""

DATA_QUALITY_REPORT_SQL = f"""WITH c AS (
""" + "\nUNION ALL\n".join(
    [f"SELECT 'not_null_stg_loans_{c}' AS check_name, count_if({c} IS NULL) AS failures FROM {_STG}" for c in STG_NOT_NULL]
    + [f"SELECT 'not_null_fct_loans_{c}', count_if({c} IS NULL) FROM {_FCT}" for c in FCT_NOT_NULL]
    + [f"SELECT 'unique_stg_loans_loan_id', (SELECT count(*) FROM (SELECT loan_id FROM {_STG} WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1))",
       f"SELECT 'unique_fct_loans_loan_id', (SELECT count(*) FROM (SELECT loan_id FROM {_FCT} WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1))",
       f"SELECT 'accepted_values_stg_loans_loan_status', (SELECT count(*) FROM ({CHECK_ACCEPTED_STATUS_SQL}))"]
    + [f"SELECT 'relationships_fct_loans_{k}', (SELECT count(*) FROM {_FCT} f WHERE f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT md5(loan_id) FROM {_STG}))" for k in RELATIONSHIPS]
    + [f"SELECT 'assert_funded_not_exceeds_loan_amount', count_if(coalesce(funded_amount > loan_amount, false)) FROM {_STG}",
       f"SELECT 'assert_interest_rate_in_valid_range', count_if(coalesce(interest_rate < 0 OR interest_rate > 40, false)) FROM {_STG}"]
) + """)
SELECT check_name, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status, failures FROM c"""

_T = {name: duck_staged_expr(name, source) for name, source in STAGED_FROM_RAW
      if name in ("loan_amount", "funded_amount", "interest_rate", "issue_date")}

QUARANTINE_INVALID_ROWS_SQL = f"""SELECT {DUCK_RAW_COLUMNS}, reasons FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN t_funded_amount > t_loan_amount THEN 'funded_above_request' END,
    CASE WHEN t_interest_rate IS NULL THEN 'no_interest_rate' END,
    CASE WHEN t_issue_date IS NULL THEN 'no_issue_date' END,
    CASE WHEN t_loan_amount IS NULL THEN 'no_loan_amount' END,
    CASE WHEN loan_status IS NULL THEN 'no_loan_status' END,
    CASE WHEN t_interest_rate < 0 OR t_interest_rate > 40 THEN 'rate_out_of_range' END,
    CASE WHEN loan_status IS NOT NULL AND loan_status NOT IN ({_ACCEPTED}) THEN 'unknown_status' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM (SELECT *, {", ".join(f"{e} AS t_{n}" for n, e in _T.items())} FROM loan_extract))
WHERE len(reasons) > 0"""


def report_sql(staged_sql: str) -> str:
    """The 17-check report over the models built from one staged-loans statement."""
    from lendspark.operators.models import fact_sql
    return DATA_QUALITY_REPORT_SQL.replace(_FCT, f"({fact_sql(staged_sql)})").replace(_STG, f"({staged_sql})")


def _refresh_report_sql() -> str:
    from lendspark.operators.extract import EXTRACT_MATURED_SAMPLE_SQL
    from lendspark.operators.staging import STAGED_LOANS_SQL
    return report_sql(STAGED_LOANS_SQL.replace("{source}", f"({EXTRACT_MATURED_SAMPLE_SQL})"))


# The whole mart run's report when its sample keeps every matured row.
REFRESH_REPORT_SQL = _refresh_report_sql()
