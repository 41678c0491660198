"""The loan fact laid out for lookups, and a summary of the stored star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.classify import net_loss
from lendspark.sources.store import TableStore

CLUSTERED_FACT = "fct_loans_clustered"


def _ranked(fact: DataFrame, month: str, key: str, prefix: int) -> DataFrame:
    """Number each month's rows from 0 by key; beginnings of the key spread a month over many tasks."""
    keyed = fact.withColumn("_prefix", F.substring(key, 1, prefix)).repartition(month, "_prefix")
    sums = keyed.groupBy(month, "_prefix").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(month).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(month).alias("_month"), F.col("_prefix").alias("_start"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    same = F.col(month).eqNullSafe(F.col("_month")) & F.col("_prefix").eqNullSafe(F.col("_start"))
    inside = Window.partitionBy(month, "_prefix").orderBy(key)
    return (keyed.join(sums, same).withColumn("_rank", F.col("_before") + F.row_number().over(inside) - 1)
            .drop("_prefix", "_month", "_start", "_before"))


def publish_clustered(store: TableStore, fact: DataFrame, month: str = "year_month", key: str = "loan_id",
                      max_file_rows: int = 10_000, prefix: int = 3) -> DataFrame:
    """Write the fact partitioned by month, each file holding its own range of ``key``.

    A month's rows are numbered by key and cut every ``max_file_rows`` rows, which gives the fewest files.
    Each cut goes to one task as a whole, and a task that holds several of a month writes them in order, so its
    row limit ends a file exactly where a cut ends. The table is replaced in one commit. Returns the
    table's files, as ``clustering_report`` measures them.
    """
    cut = F.floor(F.col("_rank") / max_file_rows)
    laid_out = _ranked(fact, month, key, prefix).withColumn("_cut", cut).repartition(month, "_cut").sortWithinPartitions(month, key)
    path = store.replace(laid_out.drop("_rank", "_cut"), CLUSTERED_FACT, partition_by=[month], max_file_rows=max_file_rows)
    schema = fact.select(key, month).schema
    return clustering_report(store.spark.read.schema(schema).parquet(path), month, key)


def clustering_report(stored: DataFrame, month: str, key: str) -> DataFrame:
    """Rows, files, and files whose key range meets that of another file, per month of a stored table."""
    files = stored.groupBy(month, F.col("_metadata.file_path").alias("_file")).agg(
        F.count("*").alias("_n"), F.min(key).alias("_low"), F.max(key).alias("_high"))
    order = Window.partitionBy(month).orderBy("_low", "_high", "_file")
    reached = F.max("_high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    meets = (F.col("_low") <= reached) | (F.lead("_low").over(order) <= F.col("_high"))
    return files.withColumn("_meets", F.coalesce(meets, F.lit(False))).groupBy(month).agg(
        F.sum("_n").alias("n_rows"), F.count("*").alias("n_files"), F.count_if("_meets").alias("overlapping_files"))


def dashboard_cube(fact: DataFrame, borrowers: DataFrame, profiles: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Loans and amounts per month, grade, sub-grade, DTI bucket, term and home ownership.

    Takes the stored fact and dimensions and joins them by their keys. A fact row without a match
    stays, with missing attributes, and counts in exactly one row of the result.
    """
    joined = (fact.join(borrowers.select("borrower_id", "home_ownership"), "borrower_id", "left")
              .join(profiles.select("credit_profile_id", "grade", "sub_grade", "dti_bucket"), "credit_profile_id", "left")
              .join(products.select("product_id", "term_months"), "product_id", "left")
              .join(dates.select(F.col("date_day").alias("issue_date"), "year_month"), "issue_date", "left"))

    def total(c: Column | str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0.0))

    return joined.groupBy("year_month", "grade", "sub_grade", "dti_bucket", "term_months", "home_ownership").agg(
        F.count("*").alias("n_loans"), F.count_if("is_default").alias("n_defaults"), total("loan_amount").alias("loan_amount"),
        total("funded_amount").alias("funded_amount"), total("total_received_interest").alias("interest_received"),
        total(net_loss()).alias("net_loss"), total("interest_rate").alias("rate_sum"), F.count("interest_rate").alias("n_rates"))
