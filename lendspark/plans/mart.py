"""The whole mart run: load matured loans, build every model, load the fact, run the checks.

One Spark application replaces the extract, build and test steps of a scheduled pipeline.
Each written table cuts the lineage: the models read the stored raw table, and the checks read
the stored models, so no stage is recomputed for a later one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.parsing import parse_month_date, safe_double, years_before
from lendspark.operators.extract import load_stamp, matured_extract, newest_issue_date
from lendspark.operators.loads import append_new_issues
from lendspark.operators.models import (
    borrower_employment,
    borrower_risk_metrics,
    dim_borrowers,
    dim_credit_profile,
    dim_date,
    dim_loan_product,
    fct_loans,
    loan_status_flags,
)
from lendspark.operators.quality import data_quality_report, tag_rejections
from lendspark.operators.staging import stage_loans
from lendspark.schema import RAW_COLUMNS
from lendspark.sources.csv_files import tag_landed_records
from lendspark.sources.inputs import raw_part
from lendspark.sources.store import TableStore

log = logging.getLogger(__name__)

RAW_TABLE = "raw_loans"
DIMENSIONS = ("dim_borrowers", "dim_credit_profile", "dim_loan_product", "dim_date")


def load_raw_table(store: TableStore, raw: DataFrame, years: int = 5, n: int | None = 100_000,
                   seed: int = 42, loaded_at: str = "2024-01-01 00:00:00") -> int:
    """Replace the raw loan table with the matured, sampled and stamped rows; return the count.

    Fails before writing when no issue month parses, so the old table stays in place.
    """
    rows = matured_extract(raw, years=years, n=n, seed=seed, loaded_at=loaded_at)
    store.replace(rows, RAW_TABLE)
    count = store.read(RAW_TABLE).count()
    log.info("loaded %d rows into %s", count, RAW_TABLE)
    return count


def publish_models(spark: SparkSession, store: TableStore, raw: DataFrame,
                   loaded_at: str | None = None) -> DataFrame:
    """Stage raw rows, store the staged loans, publish the views, and replace the dimensions.

    Returns the stored staged loans.
    """
    store.replace(stage_loans(raw, loaded_at), "stg_loans")
    stg = store.read("stg_loans")
    stg.createOrReplaceTempView("stg_loans")
    loan_status_flags(stg).createOrReplaceTempView("int_loan_status_flags")
    borrower_employment(stg).createOrReplaceTempView("int_borrower_employment")
    borrower_risk_metrics(stg).createOrReplaceTempView("int_borrower_risk_metrics")
    builders = {"dim_borrowers": dim_borrowers, "dim_credit_profile": dim_credit_profile,
                "dim_loan_product": dim_loan_product, "dim_date": dim_date}
    for name, build in builders.items():
        store.replace(build(stg), name)
        store.read(name).createOrReplaceTempView(name)
    return stg


def load_landed_files(spark: SparkSession, store: TableStore, files: DataFrame, years: int = 5,
                      loaded_at: str = "2024-01-01 00:00:00") -> DataFrame:
    """Load landed CSV files into the mart and return what became of each file's records.

    A record is malformed if its fields don't fit its file's header, else invalid if it breaks a row
    rule, else not matured if it was issued after the cutoff, else loaded. The first two kinds are
    kept in ``landed_quarantine`` (with the record's text) and ``quarantined_loans`` (with the
    reasons). Loaded records replace the raw table, the dimensions and the fact, so a repeated run
    doubles nothing. The 17 checks are stored as ``quality_report``, the result as ``landed_files``.

    Raises ValueError before any write when no issue month parses.
    """
    tagged = tag_landed_records(files)
    newest = newest_issue_date(tagged.where(~F.col("quarantined"))).first()[0]
    if newest is None:
        raise ValueError("no issue_d value parses as a month; refusing to load")
    issued = parse_month_date("issue_d")
    outcome = (F.when(F.col("quarantined"), "malformed").when(F.size("reasons") > 0, "invalid")
               .when(issued > years_before(F.lit(newest), years), "not_matured").otherwise("loaded"))
    judged = tag_rejections(tagged, keep=("file_id", "record_no", "raw_text", "quarantined")).withColumn("outcome", outcome)
    store.replace(judged.drop("quarantined"), "landed_records", partition_by=["outcome"])
    records = store.read("landed_records", schema=judged.drop("quarantined").schema)

    def having(kind: str) -> DataFrame:
        return records.where(F.col("outcome") == kind)

    store.replace(having("malformed").select("file_id", "record_no", "raw_text"), "landed_quarantine")
    store.replace(having("invalid").select("file_id", "record_no", *RAW_COLUMNS, "reasons"), "quarantined_loans")
    store.replace(load_stamp(having("loaded").select(*RAW_COLUMNS, issued.alias("issue_date")), loaded_at), RAW_TABLE)
    stg = publish_models(spark, store, store.read(RAW_TABLE))
    store.replace(fct_loans(stg), "fct_loans")
    store.replace(_stored_report(store, stg), "quality_report")

    kinds = ("malformed", "invalid", "not_matured", "loaded")
    funded = F.sum(F.when(F.col("outcome") == "loaded", safe_double("funded_amnt")))
    counts = records.groupBy("file_id").agg(F.count("*").alias("n_records"), funded.alias("funded_amount"),
                                            *[F.count_if(F.col("outcome") == kind).alias(f"n_{kind}") for kind in kinds])
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_records", *[f"n_{kind}" for kind in kinds])]
    store.replace(files.select("file_id", "file_name").join(counts, "file_id", "left").select(
        "file_id", "file_name", *numbers, F.coalesce("funded_amount", F.lit(0.0)).alias("funded_amount")), "landed_files")
    return store.read("landed_files")


RUN_LOG = "run_log"
RUN_COLUMNS = ("run_number int, run_month string, raw_rows bigint, fact_rows_before bigint, appended_rows bigint, "
               "fact_rows_after bigint, failed_checks bigint")


def logged_run(spark: SparkSession, store: TableStore, raw: DataFrame, number: int, month: str | None,
               loaded_at: str = "2024-01-01 00:00:00") -> None:
    """Run the whole mart on the tables that earlier runs left, and log what it added.

    A run that is in the log is finished and not repeated. One that stopped halfway is run again: it
    replaces the raw table and the dimensions and appends only months that the fact lacks. Without a
    readable issue month no table changes. ``fact_rows_before`` is noted before the run's
    first write, so it holds after a stop too.
    """
    if store.exists(RUN_LOG) and not store.read(RUN_LOG).where(F.col("run_number") == number).isEmpty():
        return
    begun = f"run_{number}_start"
    if not store.exists(begun):
        rows = store.read("fct_loans").count() if store.exists("fct_loans") else 0
        store.replace(spark.range(1).select(F.lit(rows).cast("long").alias("fact_rows")), begun)
    before = store.read(begun).first().fact_rows
    if newest_issue_date(raw).first()[0] is None:
        loaded, after, failed = 0, before, None
    else:
        report = refresh_loan_mart(spark, raw, store, n=None, loaded_at=loaded_at)
        failed = report.where("status = 'fail'").count()
        loaded, after = store.read(RAW_TABLE).count(), store.read("fct_loans").count()
    row = spark.createDataFrame([(number, month, loaded, before, after - before, after, failed)], RUN_COLUMNS)
    (store.append if store.exists(RUN_LOG) else store.replace)(row, RUN_LOG)


def monthly_runs(spark: SparkSession, store: TableStore, extract: DataFrame, drops: DataFrame) -> DataFrame:
    """One run on the export alone, then one for each month in which deliveries arrived; returns the log."""
    arrived = F.date_format("received_at", "yyyy-MM")
    months = [r.month for r in drops.select(arrived.alias("month")).distinct().orderBy("month").collect()]  # one a month
    logged_run(spark, store, raw_part(extract), 1, None)
    for number, month in enumerate(months, start=2):
        received = raw_part(extract).unionByName(raw_part(drops.where(arrived <= month)))
        logged_run(spark, store, received, number, month)
    return store.read(RUN_LOG)


def refresh_loan_mart(spark: SparkSession, raw: DataFrame, store: TableStore, years: int = 5,
                      n: int | None = 100_000, seed: int = 42,
                      loaded_at: str = "2024-01-01 00:00:00") -> DataFrame:
    """Run the whole mart and return the 17-check report (check_name, status, failures)."""
    load_raw_table(store, raw, years=years, n=n, seed=seed, loaded_at=loaded_at)
    stg = publish_models(spark, store, store.read(RAW_TABLE))
    append_new_issues(store, fct_loans(stg))
    return _stored_report(store, stg)


def _stored_report(store: TableStore, stg: DataFrame) -> DataFrame:
    """The 17 checks of staged loans, the stored fact and its stored dimensions."""
    fct = store.read("fct_loans")
    fct.createOrReplaceTempView("fct_loans")
    dims = {"borrower_id": store.read("dim_borrowers"),
            "credit_profile_id": store.read("dim_credit_profile"),
            "product_id": store.read("dim_loan_product")}
    return data_quality_report(stg, fct, dims)
