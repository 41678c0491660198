"""Ready-to-run jobs over a folder holding the raw tables as Parquet.

Each function takes a SparkSession and the folder that holds ``loan_extract``, ``loan_drops``
and ``extract_files``, and returns a DataFrame. Jobs that write put their tables in a fresh
folder under the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.parsing import parse_month, parse_percent, safe_double
from lendspark.operators import (
    backfill,
    credit_models,
    extract,
    history,
    loads,
    models,
    outlook,
    profile,
    publish,
    quality,
    reports,
    scorecard,
    sharing,
    sketches,
    staging,
)
from lendspark.plans import mart
from lendspark.schema import FACT_COLUMNS, RAW_COLUMNS, STAGED_FROM_RAW
from lendspark.sources import csv_files, export, inputs
from lendspark.sources.scratch import new_location
from lendspark.sources.store import TableStore

LOADED_AT = staging.DEFAULT_LOADED_AT


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.loan_extract(spark, data_dir)


def _store(spark: SparkSession, name: str = "mart") -> TableStore:
    return TableStore(spark, new_location(spark, name))


def _stored_stage(spark: SparkSession, store: TableStore, raw: DataFrame) -> DataFrame:
    """Stage once and store it, so later steps read the stored rows instead of re-staging."""
    store.replace(staging.stage_loans(raw, LOADED_AT), "stg_loans")
    return store.read("stg_loans")


# -- extract ----------------------------------------------------------------------------------

def matured_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.maturity_filter(_raw(spark, data_dir), years=5)


def newest_issue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.newest_issue_month(_raw(spark, data_dir), years=5)


def seeded_loan_sample(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    return extract.seeded_sample(_raw(spark, data_dir), n, seed)


def extract_matured_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark)
    mart.load_raw_table(store, _raw(spark, data_dir), years=5, n=100_000, seed=42, loaded_at=LOADED_AT)
    return store.read(mart.RAW_TABLE)


def extract_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.extract_preview(_raw(spark, data_dir), n=5)


# -- staging and models -------------------------------------------------------------------------

def stage_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staging.stage_loans(_raw(spark, data_dir), LOADED_AT)
    stg.createOrReplaceTempView("stg_loans")
    return stg


def loan_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    out = models.loan_status_flags(staging.stage_loans(_raw(spark, data_dir), LOADED_AT))
    out.createOrReplaceTempView("int_loan_status_flags")
    return out


def borrower_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    out = models.borrower_employment(staging.stage_loans(_raw(spark, data_dir), LOADED_AT))
    out.createOrReplaceTempView("int_borrower_employment")
    return out


def borrower_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = models.borrower_risk_metrics(staging.stage_loans(_raw(spark, data_dir), LOADED_AT))
    out.createOrReplaceTempView("int_borrower_risk_metrics")
    return out


def _build_table(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    store = _store(spark)
    store.replace(build(staging.stage_loans(_raw(spark, data_dir), LOADED_AT)), name)
    return store.read(name)


def build_dim_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_table(spark, data_dir, "dim_borrowers", models.dim_borrowers)


def build_dim_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_table(spark, data_dir, "dim_credit_profile", models.dim_credit_profile)


def build_dim_loan_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_table(spark, data_dir, "dim_loan_product", models.dim_loan_product)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_table(spark, data_dir, "dim_date", models.dim_date)


def build_fct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_table(spark, data_dir, "fct_loans", models.fct_loans)


def publish_partitioned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact partitioned by issue month, so month-bounded reads prune to their folders.

    The rows are rebalanced on the month before the write: adaptive execution splits a large
    month over several tasks and merges small ones, so no task writes a whole busy month and
    months do not scatter into many small files.
    """
    store = _store(spark)
    fct = models.fct_loans(staging.stage_loans(_raw(spark, data_dir), LOADED_AT))
    out = fct.withColumn("year_month", F.date_format("issue_date", "yyyy-MM"))
    store.replace(out.hint("rebalance", "year_month"), "fct_loans", partition_by=["year_month"])
    return store.read("fct_loans", schema=out.schema).select(*out.columns)


def _star_schema(store: TableStore, stg: DataFrame) -> dict[str, DataFrame]:
    """Store the fact and the four dimensions of staged loans and read them back."""
    builders = {"fct_loans": models.fct_loans, "dim_borrowers": models.dim_borrowers, "dim_credit_profile": models.dim_credit_profile,
                "dim_loan_product": models.dim_loan_product, "dim_date": models.dim_date}
    for name, build in builders.items():
        store.replace(build(stg), name)
    return {name: store.read(name) for name in builders}


def publish_clustered_fact(spark: SparkSession, data_dir: str, max_file_rows: int = 10_000) -> DataFrame:
    """The fact in files that each hold their own range of loans within a month; returns their measures."""
    fact = backfill.with_month(models.fct_loans(staging.stage_loans(_raw(spark, data_dir), LOADED_AT)))
    return publish.publish_clustered(_store(spark), fact, max_file_rows=max_file_rows)


def publish_shareable_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of loans whose borrower details at least ten published loans share."""
    store = _store(spark)
    store.replace(sharing.shareable_loans(_raw(spark, data_dir), at_least=10), "shareable_loans")
    return store.read("shareable_loans")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary table of matured loans that every view of the dashboard can add up."""
    store = _store(spark)
    tables = _star_schema(store, _stored_stage(spark, store, extract.maturity_filter(_raw(spark, data_dir))))
    store.replace(publish.dashboard_cube(*tables.values()), "dashboard_cube")
    return store.read("dashboard_cube")


# -- checks ------------------------------------------------------------------------------------

def _checked_models(spark: SparkSession, data_dir: str):
    store = _store(spark)
    stg = _stored_stage(spark, store, _raw(spark, data_dir))
    return store, stg, models.fct_loans(stg)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    _, stg, fct = _checked_models(spark, data_dir)
    return quality.check_not_null(stg, fct)


def check_unique_loan_id(spark: SparkSession, data_dir: str) -> DataFrame:
    _, stg, fct = _checked_models(spark, data_dir)
    return quality.check_unique_loan_id(stg, fct)


def check_accepted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_status(staging.typed_loans(_raw(spark, data_dir)))


def check_funded_within_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).where(safe_double("funded_amnt") > safe_double("loan_amnt"))  # part of the natural key
    return quality.check_funded_within_requested(staging.stage_loans(raw, LOADED_AT))


def check_interest_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    rate = parse_percent("int_rate")  # part of the natural key, so whole groups of equal keys pass or fail
    raw = _raw(spark, data_dir).where(~rate.between(*quality.RATE_RANGE))
    return quality.check_interest_rate_range(staging.stage_loans(raw, LOADED_AT))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 checks over staged loans stored once, and the fact and dimensions projected from them."""
    _, stg, fct = _checked_models(spark, data_dir)
    dims = {"borrower_id": models.dim_borrowers(stg), "credit_profile_id": models.dim_credit_profile(stg),
            "product_id": models.dim_loan_product(stg)}
    return quality.data_quality_report(stg, fct, dims)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw rows in one partitioned write, then store the clean ones as the raw loan table."""
    store = _store(spark)
    split = quality.quarantine_split(_raw(spark, data_dir))
    store.replace(split, "validated_loans", partition_by=["_rejected"])
    tagged = store.read("validated_loans", schema=split.schema)
    store.replace(tagged.where(~F.col("_rejected")).drop("reasons", "_rejected"), mart.RAW_TABLE)
    store.read(mart.RAW_TABLE).createOrReplaceTempView(mart.RAW_TABLE)
    store.replace(tagged.where(F.col("_rejected")).drop("_rejected"), "quarantined_loans")
    return store.read("quarantined_loans")


def refresh_loan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.refresh_loan_mart(spark, _raw(spark, data_dir), _store(spark))


# -- loads of later deliveries -------------------------------------------------------------------

def _initial_fact(spark: SparkSession, data_dir: str) -> TableStore:
    store = _store(spark)
    loads.append_new_issues(store, models.fct_loans(staging.stage_loans(_raw(spark, data_dir), LOADED_AT)))
    return store


def incremental_fct_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _initial_fact(spark, data_dir)
    loads.append_new_issues(store, loads.newer_fact(store, inputs.loan_drops(spark, data_dir), LOADED_AT))
    return store.read(loads.FACT)


def upsert_fct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _initial_fact(spark, data_dir)
    batch = models.fct_loans(staging.stage_loans(loads.upsert_batch(inputs.loan_drops(spark, data_dir)), LOADED_AT))
    loads.upsert_by_key(store, batch)
    return store.read(loads.FACT)


def full_refresh_fct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark)
    raw = loads.full_refresh_raw(_raw(spark, data_dir), inputs.loan_drops(spark, data_dir))
    stg = _stored_stage(spark, store, raw)
    for name, build in (("dim_borrowers", models.dim_borrowers), ("dim_credit_profile", models.dim_credit_profile),
                        ("dim_loan_product", models.dim_loan_product), ("dim_date", models.dim_date)):
        store.replace(build(stg), name)
    store.replace(models.fct_loans(stg), loads.FACT)
    return store.read(loads.FACT)


def late_row_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after its months behind the received records were built anew.

    Starts from an appended fact, kept by month. The rows and defaults of every month beside those
    of a full rebuild are stored as ``backfill_report``.
    """
    store, drops = _store(spark), inputs.loan_drops(spark, data_dir)
    fact = backfill.with_month(models.fct_loans(staging.stage_loans(_raw(spark, data_dir), LOADED_AT)))
    store.replace(fact.hint("rebalance", backfill.MONTH), backfill.MONTHLY_FACT, partition_by=[backfill.MONTH])
    newest = loads.newest_issue_month_of(_raw(spark, data_dir))
    newer = backfill.with_month(loads.batch_fact(drops.where(parse_month("issue_d") > newest), LOADED_AT))
    store.append(newer.hint("rebalance", backfill.MONTH), backfill.MONTHLY_FACT, partition_by=[backfill.MONTH])
    received = loads.full_refresh_raw(_raw(spark, data_dir), drops)
    backfill.backfill_months(store, received, fact.schema, LOADED_AT)
    result = backfill.read_monthly(store, fact.schema)
    store.replace(backfill.month_report(received, result), "backfill_report")
    return result.select(*FACT_COLUMNS)


def delivery_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.status_history(_store(spark), _raw(spark, data_dir), inputs.loan_drops(spark, data_dir))


def exposure_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.exposure_at_month_ends(delivery_status_history(spark, data_dir), inputs.loan_drops(spark, data_dir))


def monthly_warehouse_runs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The log of one mart run a month on one lasting warehouse, in a fresh folder unless one is given."""
    store = TableStore(spark, warehouse) if warehouse else _store(spark)
    return mart.monthly_runs(spark, store, _raw(spark, data_dir), inputs.loan_drops(spark, data_dir))


def fct_rebuild_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.fct_rebuild_reconciliation(full_refresh_fct_loans(spark, data_dir),
                                            incremental_fct_load(spark, data_dir))


def late_rows_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    mark = loads.newest_issue_month_of(_raw(spark, data_dir))
    return loads.late_rows_skipped(inputs.loan_drops(spark, data_dir), mark)


def check_fact_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan keys of the incrementally loaded fact against dimensions rebuilt from the batch."""
    store = _store(spark)
    fct = incremental_fct_load(spark, data_dir)
    stg = _stored_stage(spark, store, inputs.raw_part(inputs.loan_drops(spark, data_dir)))
    dims = {"borrower_id": models.dim_borrowers(stg), "credit_profile_id": models.dim_credit_profile(stg),
            "product_id": models.dim_loan_product(stg)}
    return quality.check_relationships(fct, dims)


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.drop_file_audit(inputs.loan_drops(spark, data_dir), _raw(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.status_transitions(_raw(spark, data_dir), inputs.loan_drops(spark, data_dir))


# -- profiles -----------------------------------------------------------------------------------

def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.status_value_counts(_raw(spark, data_dir))


def distinct_employment_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_employment_lengths(_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(_raw(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("loan_extract", "loan_drops", "extract_files")
    return profile.table_shape({n: inputs.read_table(spark, data_dir, n) for n in names})


def key_collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.key_collision_groups(_raw(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.exact_duplicate_rows(_raw(spark, data_dir))


def interest_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.interest_rate_histogram(staging.typed_loans(_raw(spark, data_dir)))


def rate_by_grade_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_by_grade_describe(staging.typed_loans(_raw(spark, data_dir)))


# -- reports over matured loans --------------------------------------------------------------------

def _matured(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.matured_loans(_raw(spark, data_dir))


def _all(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.all_loans(_raw(spark, data_dir))


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.default_rate_by_grade(_matured(spark, data_dir))


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.portfolio_overview(_matured(spark, data_dir))


def issuance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issuance_trend(_matured(spark, data_dir))


def risk_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_segmentation(_matured(spark, data_dir))


def loss_provision_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_provision_by_grade(_matured(spark, data_dir))


def provision_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.provision_backtest(_matured(spark, data_dir))


def risk_adjusted_return_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_adjusted_return_by_grade(_matured(spark, data_dir))


def grade_subgrade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grade_subgrade_rollup(_matured(spark, data_dir))


def dti_utilization_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dti_utilization_matrix(_matured(spark, data_dir))


def employment_bucket_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employment_bucket_default_rate(_matured(spark, data_dir))


def recovery_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recovery_rate_by_grade(_matured(spark, data_dir))


def loan_to_income_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loan_to_income_default(_matured(spark, data_dir))


def credit_age_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.credit_age_default(_matured(spark, data_dir))


def default_timing_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.default_timing_curve(_matured(spark, data_dir))


def vintage_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vintage_loss_curve(_matured(spark, data_dir))


# -- reports over every loan -----------------------------------------------------------------------

def vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vintage_default_rates(_all(spark, data_dir))


def maturity_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.maturity_sensitivity(_all(spark, data_dir))


def state_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_portfolio_summary(_all(spark, data_dir))


def purpose_term_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purpose_term_mix(_all(spark, data_dir))


def grade_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grade_mix_by_year(_all(spark, data_dir))


def monthly_cumulative_issuance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cumulative_issuance(_all(spark, data_dir))


def prepayment_rate_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prepayment_rate_by_term(_all(spark, data_dir))


def exposure_by_risk_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exposure_by_risk_status(_all(spark, data_dir))


def income_quantiles_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.income_quantiles_by_grade(_all(spark, data_dir))


def state_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_concentration_index(_all(spark, data_dir))


# -- landed CSV files and the second destination -------------------------------------------------

def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed files in one pass, written once and split by partition into rows and quarantine."""
    store = _store(spark)
    tagged = csv_files.tag_landed_records(inputs.extract_files(spark, data_dir))
    store.replace(tagged, "landed_records", partition_by=["quarantined"])
    stored = store.read("landed_records", schema=tagged.schema)
    rows = stored.where(~F.col("quarantined")).select("file_id", "record_no", *RAW_COLUMNS)
    store.replace(stored.where("quarantined").select("file_id", "record_no", "raw_text"), "landed_quarantine")
    store.replace(rows, mart.RAW_TABLE)
    return store.read(mart.RAW_TABLE)


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.load_landed_files(spark, _store(spark), inputs.extract_files(spark, data_dir), loaded_at=LOADED_AT)


def csv_head_profile(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    rows, _ = csv_files.ingest_landed_files(inputs.extract_files(spark, data_dir), max_records=n)
    return rows


def warehouse_export(spark: SparkSession, data_dir: str, destination: str | None = None,
                     fmt: str | None = None) -> DataFrame:
    """Copy the raw loan table of this run to the configured destination and read it back."""
    conf_dest, conf_fmt = export.configured_destination(spark)
    destination, fmt = destination or conf_dest, fmt or conf_fmt
    raw_table = extract_matured_sample(spark, data_dir)
    if not export.export_table(raw_table, destination, fmt):
        return spark.createDataFrame([], raw_table.schema)
    return export.read_export(spark, destination, fmt)


def export_mart_tables(spark: SparkSession, data_dir: str, destination: str | None = None, fmt: str | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Copy the five mart tables to the configured destination and profile every column that arrived."""
    conf_dest, conf_fmt = export.configured_destination(spark)
    store = _store(spark)
    tables = _star_schema(store, _stored_stage(spark, store, _raw(spark, data_dir)))
    copies = export.export_tables(tables, destination or conf_dest, fmt or conf_fmt, export.configured_options(spark) | (options or {}))
    return profile.column_profile(spark, copies)


# -- scorecard, titles and sketches -----------------------------------------------------------------

def scorecard_woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.scorecard_woe_bins(_matured(spark, data_dir))


def information_value_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.information_value_by_feature(_matured(spark, data_dir))


def isotonic_default_by_subgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.isotonic_default_by_subgrade(_matured(spark, data_dir))


def top_employer_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.top_employer_titles(_all(spark, data_dir), n=20)


def approx_top_employer_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_titles(_all(spark, data_dir), share=0.01)


def approx_distinct_zip_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_zip_by_state(_raw(spark, data_dir))


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_income_quantiles(staging.typed_loans(_raw(spark, data_dir)))


# -- outlook ------------------------------------------------------------------------------------------

def lifetime_default_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.lifetime_default_curve(_all(spark, data_dir))


def cash_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.cash_flow_forecast(_all(spark, data_dir))


def annual_return_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.annual_return(_matured(spark, data_dir), "grade", "term_months")


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of the scorecard's features among loans first seen in a delivery, per month of arrival."""
    first = loads.first_deliveries(_raw(spark, data_dir), inputs.loan_drops(spark, data_dir))
    new = first.select(F.date_format("received_at", "yyyy-MM").alias("received_month"),
                       *[staging.staged_expr(s, r).alias(s) for s, r in STAGED_FROM_RAW])
    return outlook.population_drift(_matured(spark, data_dir), new, "received_month")


# -- credit models ----------------------------------------------------------------------------------

def _keyed_books(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored, keyed staged loans with flags: the matured loans and every loan."""
    store = _store(spark)
    raw = _raw(spark, data_dir)
    store.replace(staging.stage_loans(extract.maturity_filter(raw), LOADED_AT), "matured_stg_loans")
    store.replace(staging.stage_loans(raw, LOADED_AT), "stg_loans")
    return (reports.with_flags(store.read("matured_stg_loans")), reports.with_flags(store.read("stg_loans")))


def pd_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    matured, every = _keyed_books(spark, data_dir)
    return credit_models.pd_logistic_model(matured, every)


def expected_loss_current_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    matured, every = _keyed_books(spark, data_dir)
    return credit_models.expected_loss_current_loans(matured, every)


def borrower_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    every = _stored_stage(spark, _store(spark), _raw(spark, data_dir))
    return credit_models.borrower_segments_kmeans(reports.with_flags(every))
