"""Selecting the loans to load: issue month, maturity cutoff, seeded sample and load stamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.parsing import parse_month_date, years_before
from lendspark.operators.staging import MATURED_LOANS_SQL, duck_month
from lendspark.schema import RAW_COLUMNS


def with_issue_date(raw: DataFrame, col: str = "issue_d") -> DataFrame:
    """Add issue_date (DATE, day 1 of the issue month) read from the raw month text."""
    return raw.withColumn("issue_date", parse_month_date(col))


def newest_issue_date(raw: DataFrame, col: str = "issue_d") -> DataFrame:
    """One row, one column: the newest parsable issue month (NULL when none parses)."""
    return raw.select(F.max(parse_month_date(col)).alias("newest_issue_date"))


def newest_issue_month(raw: DataFrame, years: int = 5, col: str = "issue_d") -> DataFrame:
    """Newest issue month, the maturity cutoff ``years`` before it, and rows without a month."""
    d = parse_month_date(col)
    return (raw.agg(F.max(d).alias("newest_issue_date"),
                    F.count_if(d.isNull()).alias("unparsed_rows"))
            .select("newest_issue_date",
                    years_before("newest_issue_date", years).alias("cutoff_date"),
                    "unparsed_rows"))


def maturity_cutoff(raw: DataFrame, years: int = 5, col: str = "issue_d") -> Column:
    """Scalar-subquery column: newest issue month minus ``years`` years."""
    return years_before(newest_issue_date(raw, col).scalar(), years)


def maturity_filter(raw: DataFrame, years: int = 5, col: str = "issue_d") -> DataFrame:
    """Keep rows issued at or before the cutoff; rows without an issue month drop out.

    The cutoff is a scalar subquery over the issue month alone, so Spark scans just that
    column for it; the loan's own term plays no part.
    """
    cutoff = maturity_cutoff(raw, years, col)
    return with_issue_date(raw, col).where(F.col("issue_date") <= cutoff)


def load_stamp(df: DataFrame, loaded_at: str) -> DataFrame:
    """Add _loaded_at, one value for the whole load, as TIMESTAMP_NTZ (no zone shift)."""
    return df.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))


_LONG_MASK = 0x7FFFFFFFFFFFFFFF


def seeded_sample(df: DataFrame, n: int | None, seed: int = 42,
                  cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly n rows without replacement, the same for the same seed and input.

    Each row gets a priority from a seeded hash of its content, and the n smallest win, ties
    broken by the row's text, so the pick does not depend on partitioning or input order.
    Identical records share a priority and are interchangeable. One pass counts the rows
    under a ladder of priority thresholds; only rows under the lowest threshold that holds n
    of them reach the final top-n, which keeps that single merge small however large the
    input is. Returns every row when n is None or 0 or the input has at most n rows.
    """
    if not n:
        return df
    cols = list(cols or df.columns)
    prio = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(_LONG_MASK))
    scored = df.withColumn("_prio", prio)
    bits = range(0, 63)
    stats = scored.agg(F.count(F.lit(1)).alias("n_all"),
                       *[F.count_if(F.col("_prio") < F.lit(1 << b)).alias(f"b{b}") for b in bits]).first()
    if stats["n_all"] <= n:
        return df
    bound = next((1 << b for b in bits if stats[f"b{b}"] >= n), None)
    candidates = scored if bound is None else scored.where(F.col("_prio") < F.lit(bound))
    return candidates.orderBy("_prio", *cols).limit(n).drop("_prio")


def matured_extract(raw: DataFrame, years: int = 5, n: int | None = 100_000, seed: int = 42,
                    loaded_at: str | None = None) -> DataFrame:
    """Matured loans of an export, sampled and stamped: the rows of the raw loan table.

    Raises ValueError when no issue month parses, before anything is written.
    """
    newest = newest_issue_date(raw).first()["newest_issue_date"]
    if newest is None:
        raise ValueError("no issue_d value parses as a month; refusing to load")
    matured = with_issue_date(raw).where(
        F.col("issue_date") <= F.add_months(F.lit(newest), -12 * years))
    sampled = seeded_sample(matured, n, seed, cols=list(RAW_COLUMNS) + ["issue_date"])
    return load_stamp(sampled, loaded_at) if loaded_at is not None else sampled


# ---------------------------------------------------------------------------------------------
# DuckDB statements.


NEWEST_ISSUE_MONTH_SQL = f"""SELECT CAST(max(m) AS DATE) AS newest_issue_date,
  CAST(max(m) - INTERVAL 60 MONTH AS DATE) AS cutoff_date, count_if(m IS NULL) AS unparsed_rows
FROM (SELECT {duck_month("issue_d")} AS m FROM loan_extract)"""

# The raw table of a load whose sample keeps every matured row (at most n of them).
EXTRACT_MATURED_SAMPLE_SQL = f"""SELECT *, TIMESTAMP '2024-01-01 00:00:00' AS _loaded_at
FROM ({MATURED_LOANS_SQL})"""
