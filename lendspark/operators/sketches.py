"""Job titles and approximate summaries for very large books.

Job titles are free text. Titles are first counted per raw text, which collapses the many
repeats of common titles map-side; only the distinct raw titles then pass through the
Arrow-batched normaliser (Unicode NFKC form, white space collapsed, lower case), and the
normalised titles are counted again.

The approximate summaries use Spark's sketches: HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles; both merge partial
sketches across tasks, so no group is gathered in one place.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendspark.functions.shipping import ship_by_value

ship_by_value(__name__)


def normalise_title_text(text: str | None) -> str | None:
    """NFKC form, outer white space removed, inner runs made one space, lower case."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).split()).lower()


@F.pandas_udf(StringType())
def normalise_title(titles: pd.Series) -> pd.Series:
    return titles.map(normalise_title_text, na_action="ignore")


def title_counts(loans: DataFrame) -> DataFrame:
    """Loans and defaults per normalised title; NULL and empty titles are left out."""
    per_raw = (loans.where(F.col("employer_title").isNotNull())
               .groupBy("employer_title")
               .agg(F.count(F.lit(1)).alias("n_loans"), F.count_if("is_default").alias("n_defaults")))
    named = per_raw.select(normalise_title("employer_title").alias("title"), "n_loans", "n_defaults")
    return (named.where(F.col("title").isNotNull() & (F.col("title") != ""))
            .groupBy("title").agg(F.sum("n_loans").alias("n_loans"), F.sum("n_defaults").alias("n_defaults")))


def top_employer_titles(loans: DataFrame, n: int = 20) -> DataFrame:
    """The n most common normalised titles, ties by title, with their default rates."""
    order = [F.desc("n_loans"), F.asc("title")]
    top = title_counts(loans).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "title",
                      "n_loans", "n_defaults",
                      F.try_divide(F.col("n_defaults") * 100.0, F.col("n_loans")).alias("default_rate_pct"))


def heavy_hitter_titles(loans: DataFrame, share: float = 0.01) -> DataFrame:
    """Every normalised title holding at least ``share`` of titled loans, with its count.

    The counts are exact, which meets any error bound; the share threshold is applied against
    the total as a scalar subquery over the same counts.
    """
    counts = title_counts(loans)
    total = counts.select(F.sum("n_loans")).scalar()
    return (counts.where(F.col("n_loans") >= total * share)
            .select("title", F.col("n_loans").cast("bigint").alias("est_loans")))


def approx_distinct_zip_by_state(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact loan count and HyperLogLog++ estimate of distinct zip prefixes per state."""
    return raw.groupBy("addr_state").agg(F.count(F.lit(1)).alias("n_loans"),
                                         F.approx_count_distinct("zip_code", rsd).alias("approx_zips"))


def approx_income_quantiles(loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate income deciles; rank error at most 1/accuracy of the values."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    est = loans.where(F.col("annual_income").isNotNull()).agg(
        F.percentile_approx("annual_income", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("income"))
    return est.select(F.inline_outer(F.when(F.col("_v").isNotNull(), pairs))).where(F.col("q").isNotNull())
