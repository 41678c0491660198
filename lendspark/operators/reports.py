"""Portfolio reports over staged loans: volume, default rate, loss, return and mix.

Every report takes typed loans (``staging.typed_loans``) with the status flags added by
``with_flags``; none needs ``loan_id``, so no report pays for the key numbering. Each is one
aggregation, planned with partial (map-side) aggregation so that a dominant group such as a
large state or grade is combined before the shuffle. Shares and running totals are windows
over the aggregated rows, never over loans.

Ratios use ``try_divide``, which gives NULL instead of failing on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.classify import (
    STATUS_GROUPS,
    dti_bucket,
    employment_bucket,
    net_loss,
    risk_status,
    status_flag,
    utilization_bucket,
)
from lendspark.functions.parsing import month_index, year_month
from lendspark.operators.extract import maturity_filter
from lendspark.operators.models import (
    DTI_BUCKET_SQL,
    FLAGS_SQL_COLUMNS,
    UTILIZATION_BUCKET_SQL,
)
from lendspark.operators.staging import MATURED_LOANS_SQL, TYPED_LOANS_SQL, typed_loans


def with_flags(typed: DataFrame) -> DataFrame:
    """Add the five repayment flags and risk_status to typed loans."""
    return typed.select("*", *[status_flag("loan_status", v).alias(n) for n, v, _ in STATUS_GROUPS],
                        risk_status("loan_status").alias("risk_status"))


def all_loans(raw: DataFrame) -> DataFrame:
    """Typed loans with flags over every raw row."""
    return with_flags(typed_loans(raw))


def matured_loans(raw: DataFrame, years: int = 5) -> DataFrame:
    """Typed loans with flags over the matured raw rows (no sample)."""
    return with_flags(typed_loans(maturity_filter(raw, years)))


def pct(num: Column | str, den: Column | str) -> Column:
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num * F.lit(100.0), den)


def ratio(num: Column | str, den: Column | str) -> Column:
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, F.try_divide(num.cast("double"), den))


def n_loans() -> Column:
    return F.count(F.lit(1)).alias("n_loans")


def n_defaults() -> Column:
    return F.count_if(F.col("is_default")).alias("n_defaults")


def zero_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def default_rate_table(loans: DataFrame, *by: str | Column) -> DataFrame:
    """n_loans, n_defaults and default_rate_pct per group."""
    return (loans.groupBy(*by).agg(n_loans(), n_defaults())
            .withColumn("default_rate_pct", pct("n_defaults", "n_loans")))


def exact_quantiles(rows: DataFrame, by: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Interpolated quantiles of ``value`` per group, and ``n_values``, its number of values that aren't NULL.

    Equal values are counted first. Running counts over the different values then tell which of
    them stand at the ranks beside each quantile, so no task holds the values of a group in memory.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(by)
    ranked = counts.select(by, value, "_n", F.sum("_n").over(group.orderBy(value)).alias("_upto"), F.sum("_n").over(group).alias("_all"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_n") <= rank), F.col(value)))

    def quantile(q: float) -> Column:
        place = (F.col("_all") - 1) * F.lit(q)
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    return ranked.groupBy(by).agg(F.sum("_n").alias("n_values"), *[quantile(q).alias(name) for name, q in quantiles.items()])


# -- headline tables ------------------------------------------------------------------------

def default_rate_by_grade(loans: DataFrame) -> DataFrame:
    return default_rate_table(loans, "grade")


def portfolio_overview(loans: DataFrame) -> DataFrame:
    return (loans.agg(n_loans(), F.sum("loan_amount").alias("total_loan_amount"),
                      F.sum("funded_amount").alias("total_funded_amount"),
                      F.avg("interest_rate").alias("avg_interest_rate"), n_defaults())
            .withColumn("default_rate_pct", pct("n_defaults", "n_loans")))


def issuance_trend(loans: DataFrame) -> DataFrame:
    return (loans.where(F.col("issue_date").isNotNull())
            .groupBy(year_month("issue_date").alias("year_month"))
            .agg(n_loans(), F.sum("loan_amount").alias("total_loan_amount"),
                 F.sum("funded_amount").alias("total_funded_amount"),
                 F.avg("interest_rate").alias("avg_interest_rate")))


def risk_segmentation(loans: DataFrame) -> DataFrame:
    """Default rate by grade, by sub-grade and by DTI bucket, as one grouping-sets query."""
    dims = ("grade", "sub_grade", "dti_bucket")
    src = loans.select("grade", "sub_grade", dti_bucket("dti").alias("dti_bucket"), "is_default")
    agg = (src.groupingSets([[d] for d in dims], *dims)
           .agg(n_loans(), n_defaults(), F.grouping_id().alias("_gid")))
    # grouping_id sets a bit for every column absent from the set; the first column is the top bit.
    which = F.when(F.col("_gid") == 3, "grade").when(F.col("_gid") == 5, "sub_grade").otherwise("dti_bucket")
    value = F.when(F.col("_gid") == 3, F.col("grade")).when(F.col("_gid") == 5, F.col("sub_grade")) \
        .otherwise(F.col("dti_bucket"))
    return agg.select(which.alias("dimension"), value.alias("value"), "n_loans", "n_defaults",
                      pct("n_defaults", "n_loans").alias("default_rate_pct"))


def loss_provision_by_grade(loans: DataFrame) -> DataFrame:
    agg = loans.groupBy("grade").agg(
        n_loans(), n_defaults(),
        F.sum(zero_null("funded_amount")).alias("total_funded"),
        F.sum(F.when(F.col("is_default"), zero_null("funded_amount")).otherwise(0.0)).alias("defaulted_funded"),
        F.sum(net_loss()).alias("net_loss"))
    return agg.select(
        "grade", "n_loans", ratio("n_defaults", "n_loans").alias("default_rate"), "total_funded",
        "defaulted_funded", "net_loss",
        ratio("net_loss", "defaulted_funded").alias("loss_given_default"),
        (ratio("n_defaults", "n_loans") * ratio("net_loss", "defaulted_funded") * F.col("total_funded"))
        .alias("provision"))


def provision_backtest(loans: DataFrame) -> DataFrame:
    """Credit loss of each issue year and grade, expected from the years before it, beside the actual one.

    The default rate and the loss given default come from all loans of the grade issued in earlier
    years, taken together, so no year's own outcome reaches its expectation.
    """
    years = loans.groupBy(F.year("issue_date").alias("issue_year"), "grade").agg(
        n_loans(), n_defaults(), F.sum(zero_null("funded_amount")).alias("total_funded"),
        F.sum(F.when(F.col("is_default"), zero_null("funded_amount")).otherwise(0.0)).alias("defaulted_funded"),
        F.sum(net_loss()).alias("actual_loss"))
    before = Window.partitionBy("grade").orderBy("issue_year").rowsBetween(Window.unboundedPreceding, -1)

    def earlier(c: str) -> Column:
        return F.sum(c).over(before)

    expected = (ratio(earlier("n_defaults"), earlier("n_loans")) * ratio(earlier("actual_loss"), earlier("defaulted_funded"))
                * F.col("total_funded"))
    return years.withColumn("expected_loss", expected).select(
        "issue_year", "grade", "n_loans", "total_funded", "expected_loss", "actual_loss",
        ratio("expected_loss", "actual_loss").alias("expected_to_actual"))


def risk_adjusted_return_by_grade(loans: DataFrame) -> DataFrame:
    agg = loans.groupBy("grade").agg(
        F.sum(zero_null("funded_amount")).alias("total_funded"),
        F.sum(zero_null("total_received_interest")).alias("interest_received"),
        F.sum(net_loss()).alias("net_loss"))
    return agg.withColumn("risk_adjusted_return",
                          ratio(F.col("interest_received") - F.col("net_loss"), "total_funded"))


# -- vintages and cutoffs ---------------------------------------------------------------------

def vintage_default_rates(loans: DataFrame) -> DataFrame:
    open_ = F.col("is_current") | F.col("is_late") | F.col("is_in_grace_period")
    return (loans.where(F.col("issue_date").isNotNull())
            .groupBy(F.year("issue_date").alias("issue_year"), "grade")
            .agg(n_loans(), n_defaults(), F.count_if("is_fully_paid").alias("n_paid"),
                 F.count_if(open_).alias("n_open"))
            .withColumn("default_rate_pct", pct("n_defaults", "n_loans"))
            .withColumn("resolved_pct", pct(F.col("n_defaults") + F.col("n_paid"), "n_loans")))


def maturity_sensitivity(loans: DataFrame, max_years: int = 5) -> DataFrame:
    """Default rate under cutoffs of 0..max_years years, from one pass over the loans."""
    newest = loans.select(F.max("issue_date")).scalar()
    years = list(range(max_years + 1))
    cut = {y: F.add_months(newest.cast("date"), -12 * y).cast("timestamp_ntz") for y in years}
    aggs = []
    for y in years:
        inside = F.col("issue_date") <= cut[y]
        aggs += [F.count_if(inside).alias(f"n{y}"), F.count_if(inside & F.col("is_default")).alias(f"d{y}")]
    wide = loans.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(y).alias("years"), cut[y].alias("cutoff_date"),
                              F.col(f"n{y}").alias("n_loans"), F.col(f"d{y}").alias("n_defaults"))
                     for y in years])
    return (wide.select(F.inline(rows))
            .withColumn("default_rate_pct", pct("n_defaults", "n_loans")))


# -- roll-ups ---------------------------------------------------------------------------------

def grade_subgrade_rollup(loans: DataFrame) -> DataFrame:
    agg = (loans.rollup("grade", "sub_grade")
           .agg(n_loans(), n_defaults(), F.sum("funded_amount").alias("total_funded"),
                F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, "sub_grade").when(F.col("_gid") == 1, "grade").otherwise("all")
    return agg.select(level.alias("level"), "grade", "sub_grade", "n_loans", "n_defaults",
                      "total_funded", pct("n_defaults", "n_loans").alias("default_rate_pct"))


def dti_utilization_matrix(loans: DataFrame) -> DataFrame:
    src = loans.select(dti_bucket("dti").alias("dti_bucket"),
                       utilization_bucket("revolving_utilization").alias("revolving_utilization_bucket"),
                       "is_default")
    agg = (src.cube("dti_bucket", "revolving_utilization_bucket")
           .agg(n_loans(), n_defaults(), F.grouping("dti_bucket").alias("_gd"),
                F.grouping("revolving_utilization_bucket").alias("_gu")))
    return agg.select(
        F.when(F.col("_gd") == 1, "all").otherwise(F.col("dti_bucket")).alias("dti_bucket"),
        F.when(F.col("_gu") == 1, "all").otherwise(F.col("revolving_utilization_bucket"))
        .alias("revolving_utilization_bucket"),
        "n_loans", "n_defaults", pct("n_defaults", "n_loans").alias("default_rate_pct"))


# -- mix and concentration ----------------------------------------------------------------------

def state_portfolio_summary(loans: DataFrame) -> DataFrame:
    agg = loans.groupBy("state").agg(
        n_loans(), F.sum("funded_amount").alias("total_funded"),
        F.sum("outstanding_principal").alias("outstanding"), n_defaults())
    book = loans.select(F.sum("funded_amount")).scalar()
    return agg.select("state", "n_loans", "total_funded", "outstanding", "n_defaults",
                      pct("n_defaults", "n_loans").alias("default_rate_pct"),
                      pct("total_funded", book).alias("funded_share_pct"))


def employment_bucket_default_rate(loans: DataFrame) -> DataFrame:
    return (loans.groupBy(employment_bucket("employment_length_raw").alias("employment_length_bucket"))
            .agg(n_loans(), n_defaults(), F.avg("annual_income").alias("avg_income"))
            .select("employment_length_bucket", "n_loans", "n_defaults",
                    pct("n_defaults", "n_loans").alias("default_rate_pct"), "avg_income"))


def purpose_term_mix(loans: DataFrame) -> DataFrame:
    agg = loans.groupBy("purpose", "term_months").agg(
        n_loans(), F.sum("funded_amount").alias("total_funded"),
        F.avg("interest_rate").alias("avg_interest_rate"))
    per_purpose = Window.partitionBy("purpose")
    return agg.withColumn("term_share_pct", pct("n_loans", F.sum("n_loans").over(per_purpose)))


def grade_mix_by_year(loans: DataFrame) -> DataFrame:
    agg = (loans.where(F.col("issue_date").isNotNull())
           .groupBy(F.year("issue_date").alias("issue_year"), "grade").agg(n_loans()))
    return agg.withColumn("share_pct", pct("n_loans", F.sum("n_loans").over(Window.partitionBy("issue_year"))))


def monthly_cumulative_issuance(loans: DataFrame) -> DataFrame:
    """Monthly issuance with running totals.

    The running window spans the aggregated months, at most one row per calendar month of
    the book, so it runs on a few hundred rows whatever the data volume.
    """
    agg = (loans.where(F.col("issue_date").isNotNull())
           .groupBy(year_month("issue_date").alias("year_month"))
           .agg(n_loans(), F.sum("funded_amount").alias("funded")))
    running = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return agg.select("year_month", "n_loans", "funded",
                      F.sum("n_loans").over(running).alias("cumulative_loans"),
                      F.sum("funded").over(running).alias("cumulative_funded"))


def exposure_by_risk_status(loans: DataFrame) -> DataFrame:
    agg = loans.groupBy("risk_status", "grade").agg(
        n_loans(), F.sum("outstanding_principal").alias("outstanding"))
    book = loans.select(F.sum("outstanding_principal")).scalar()
    return agg.withColumn("outstanding_share_pct", F.when(book != 0, pct("outstanding", book)))


def state_concentration_index(loans: DataFrame) -> DataFrame:
    """Herfindahl index of funding across states per issue year, and the largest state."""
    by_state = (loans.where(F.col("issue_date").isNotNull() & F.col("funded_amount").isNotNull())
                .groupBy(F.year("issue_date").alias("issue_year"), "state")
                .agg(F.sum("funded_amount").alias("funded")))
    year = Window.partitionBy("issue_year")
    ranked = Window.partitionBy("issue_year").orderBy(F.desc("funded"), F.asc_nulls_last("state"))
    shares = by_state.select(
        "issue_year", "state", ratio("funded", F.sum("funded").over(year)).alias("share"),
        F.row_number().over(ranked).alias("_pos"))
    return shares.groupBy("issue_year").agg(
        F.count(F.lit(1)).alias("n_states"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
        F.max(F.when((F.col("_pos") == 1) & F.col("share").isNotNull(), F.col("state"))).alias("top_state"),
        F.max(F.when(F.col("_pos") == 1, F.col("share"))).alias("top_share"))


# -- outcome details ----------------------------------------------------------------------------

def recovery_rate_by_grade(loans: DataFrame) -> DataFrame:
    charged = F.greatest(zero_null("funded_amount") - zero_null("total_received_principal"), F.lit(0.0))
    agg = (loans.where(F.col("is_default")).groupBy("grade")
           .agg(F.count(F.lit(1)).alias("n_defaults"), F.sum(charged).alias("charged_off_principal"),
                F.sum(zero_null("recoveries")).alias("recovered")))
    return agg.withColumn("recovery_rate", ratio("recovered", "charged_off_principal"))


def prepayment_rate_by_term(loans: DataFrame) -> DataFrame:
    paid = loans.where(F.col("is_fully_paid") & F.col("issue_date").isNotNull()
                       & F.col("last_payment_date").isNotNull() & F.col("term_months").isNotNull())
    early = (month_index("issue_date") + F.col("term_months")) - month_index("last_payment_date")
    agg = (paid.select("term_months", "grade", early.alias("months_early"))
           .groupBy("term_months", "grade")
           .agg(F.count(F.lit(1)).alias("n_paid"), F.count_if(F.col("months_early") >= 1).alias("n_prepaid"),
                F.avg(F.when(F.col("months_early") >= 1, F.col("months_early"))).alias("avg_months_early")))
    return agg.select("term_months", "grade", "n_paid", "n_prepaid",
                      pct("n_prepaid", "n_paid").alias("prepaid_pct"), "avg_months_early")


def loan_to_income_default(loans: DataFrame) -> DataFrame:
    r = F.col("loan_amount") / F.col("annual_income")
    band = (F.when(F.col("loan_amount").isNull() | F.col("annual_income").isNull()
                   | (F.col("annual_income") <= 0), "unknown")
            .when(r < 0.1, "under_10").when(r < 0.2, "10_to_20").when(r < 0.3, "20_to_30")
            .when(r < 0.5, "30_to_50").otherwise("50_plus"))
    return default_rate_table(loans, band.alias("band"))


def credit_age_default(loans: DataFrame) -> DataFrame:
    years = F.floor((month_index("issue_date") - month_index("earliest_credit_line_date")) / 12)
    band = (F.when(F.col("issue_date").isNull() | F.col("earliest_credit_line_date").isNull() | (years < 0),
                   "unknown")
            .when(years < 5, "under_5").when(years < 10, "5_to_9").when(years < 20, "10_to_19")
            .otherwise("20_plus"))
    return default_rate_table(loans, band.alias("band"))


def income_quantiles_by_grade(loans: DataFrame) -> DataFrame:
    quantiles = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    return exact_quantiles(loans, "grade", "annual_income", quantiles).withColumnRenamed("n_values", "n_incomes")


def default_timing_curve(loans: DataFrame, horizon: int = 60) -> DataFrame:
    """Cumulative default rate by months on book, per grade, for months 0..horizon."""
    per_grade = loans.groupBy("grade").agg(n_loans())
    months = (F.when(F.col("last_payment_date").isNull(), F.lit(0))
              .otherwise(month_index("last_payment_date") - month_index("issue_date")))
    defaults = (loans.where(F.col("is_default") & F.col("issue_date").isNotNull())
                .select("grade", F.greatest(months, F.lit(0)).alias("month"))
                .where(F.col("month") <= horizon)
                .groupBy("grade", "month").agg(F.count(F.lit(1)).alias("_d")))
    grid = per_grade.select("grade", "n_loans", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("month"),
                            F.lit(0).cast("bigint").alias("_d"))
    cells = (grid.unionByName(defaults.withColumn("n_loans", F.lit(None).cast("bigint")))
             .groupBy("grade", "month").agg(F.max("n_loans").alias("n_loans"), F.sum("_d").alias("_d")))
    running = Window.partitionBy("grade").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select("grade", F.col("month").cast("int").alias("month"), "n_loans",
                        F.sum("_d").over(running).alias("cum_defaults")) \
        .withColumn("cum_default_pct", pct("cum_defaults", "n_loans"))


def vintage_loss_curve(loans: DataFrame, horizon: int = 60) -> DataFrame:
    """Cumulative net credit loss by months on book, per issue year, for months 0..horizon.

    A defaulted loan's loss counts from its default month (months from issue to last payment,
    0 without a last payment); losses after the horizon are not counted. The share is of the
    vintage's funded amount.
    """
    issued = loans.where(F.col("issue_date").isNotNull()).withColumn("issue_year", F.year("issue_date"))
    per_year = issued.groupBy("issue_year").agg(
        n_loans(), F.sum(zero_null("funded_amount")).alias("funded"))
    months = (F.when(F.col("last_payment_date").isNull(), F.lit(0))
              .otherwise(month_index("last_payment_date") - month_index("issue_date")))
    losses = (issued.where(F.col("is_default"))
              .select("issue_year", F.greatest(months, F.lit(0)).alias("month"), net_loss().alias("_loss"))
              .where(F.col("month") <= horizon)
              .groupBy("issue_year", "month").agg(F.sum("_loss").alias("_loss")))
    grid = per_year.select("issue_year", "n_loans", "funded",
                           F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("month"),
                           F.lit(0.0).alias("_loss"))
    cells = (grid.unionByName(losses.withColumn("n_loans", F.lit(None).cast("bigint"))
                              .withColumn("funded", F.lit(None).cast("double")))
             .groupBy("issue_year", "month")
             .agg(F.max("n_loans").alias("n_loans"), F.max("funded").alias("funded"), F.sum("_loss").alias("_loss")))
    running = Window.partitionBy("issue_year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (cells.select("issue_year", F.col("month").cast("int").alias("month"), "n_loans", "funded",
                         F.sum("_loss").over(running).alias("cum_net_loss"))
            .withColumn("cum_loss_pct", F.when(F.col("funded") != 0, pct("cum_net_loss", "funded"))))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the reports.

_MATURED = TYPED_LOANS_SQL.replace("{source}", f"({MATURED_LOANS_SQL})")
_ALL = TYPED_LOANS_SQL.replace("{source}", "loan_extract")
MATURED_LOANS_WITH_FLAGS_SQL = f"(SELECT *, {FLAGS_SQL_COLUMNS} FROM ({_MATURED}))"
ALL_LOANS_WITH_FLAGS_SQL = f"(SELECT *, {FLAGS_SQL_COLUMNS} FROM ({_ALL}))"
_M = MATURED_LOANS_WITH_FLAGS_SQL
_A = ALL_LOANS_WITH_FLAGS_SQL
_RATE = "count(*) AS n_loans, count_if(is_default) AS n_defaults, 100.0 * count_if(is_default) / count(*) AS default_rate_pct"
_NET_LOSS = ("CASE WHEN is_default THEN greatest(coalesce(funded_amount, 0) - coalesce(total_received_principal, 0)"
             " - coalesce(recoveries, 0), 0) ELSE 0 END")
_MI = "(year({0}) * 12 + month({0}))"

DEFAULT_RATE_BY_GRADE_SQL = f"SELECT grade, {_RATE} FROM {_M} GROUP BY grade"

PORTFOLIO_OVERVIEW_SQL = f"""SELECT count(*) AS n_loans, sum(loan_amount) AS total_loan_amount,
  sum(funded_amount) AS total_funded_amount, avg(interest_rate) AS avg_interest_rate,
  count_if(is_default) AS n_defaults,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if(is_default) / count(*) END AS default_rate_pct
FROM {_M}"""

ISSUANCE_TREND_SQL = f"""SELECT strftime(issue_date, '%Y-%m') AS year_month, count(*) AS n_loans,
  sum(loan_amount) AS total_loan_amount, sum(funded_amount) AS total_funded_amount,
  avg(interest_rate) AS avg_interest_rate
FROM {_M} WHERE issue_date IS NOT NULL GROUP BY 1"""

RISK_SEGMENTATION_SQL = f"""SELECT 'grade' AS dimension, grade AS value, {_RATE} FROM {_M} GROUP BY grade
UNION ALL SELECT 'sub_grade', sub_grade, {_RATE} FROM {_M} GROUP BY sub_grade
UNION ALL SELECT 'dti_bucket', {DTI_BUCKET_SQL}, {_RATE} FROM {_M} GROUP BY 2"""

LOSS_PROVISION_BY_GRADE_SQL = f"""SELECT grade, n_loans, default_rate, total_funded, defaulted_funded, net_loss,
  loss_given_default, default_rate * loss_given_default * total_funded AS provision
FROM (SELECT grade, count(*) AS n_loans, count_if(is_default) / count(*) AS default_rate,
        sum(coalesce(funded_amount, 0)) AS total_funded,
        sum(CASE WHEN is_default THEN coalesce(funded_amount, 0) ELSE 0 END) AS defaulted_funded,
        sum({_NET_LOSS}) AS net_loss,
        CASE WHEN sum(CASE WHEN is_default THEN coalesce(funded_amount, 0) ELSE 0 END) <> 0
             THEN sum({_NET_LOSS}) / sum(CASE WHEN is_default THEN coalesce(funded_amount, 0) ELSE 0 END) END
             AS loss_given_default
      FROM {_M} GROUP BY grade)"""

RISK_ADJUSTED_RETURN_BY_GRADE_SQL = f"""SELECT grade, total_funded, interest_received, net_loss,
  CASE WHEN total_funded <> 0 THEN (interest_received - net_loss) / total_funded END AS risk_adjusted_return
FROM (SELECT grade, sum(coalesce(funded_amount, 0)) AS total_funded,
        sum(coalesce(total_received_interest, 0)) AS interest_received, sum({_NET_LOSS}) AS net_loss
      FROM {_M} GROUP BY grade)"""

VINTAGE_DEFAULT_RATES_SQL = f"""SELECT year(issue_date) AS issue_year, grade, count(*) AS n_loans,
  count_if(is_default) AS n_defaults, count_if(is_fully_paid) AS n_paid,
  count_if(is_current OR is_late OR is_in_grace_period) AS n_open,
  100.0 * count_if(is_default) / count(*) AS default_rate_pct,
  100.0 * (count_if(is_default) + count_if(is_fully_paid)) / count(*) AS resolved_pct
FROM {_A} WHERE issue_date IS NOT NULL GROUP BY 1, 2"""

MATURITY_SENSITIVITY_SQL = f"""WITH l AS {_A}, y AS (SELECT unnest(range(0, 6)) AS years),
c AS (SELECT years, (SELECT max(issue_date) FROM l) - to_months(12 * years) AS cutoff_date FROM y)
SELECT CAST(years AS INTEGER) AS years, cutoff_date,
  (SELECT count(*) FROM l WHERE issue_date <= cutoff_date) AS n_loans,
  coalesce((SELECT count_if(is_default) FROM l WHERE issue_date <= cutoff_date), 0) AS n_defaults,
  CASE WHEN (SELECT count(*) FROM l WHERE issue_date <= cutoff_date) > 0 THEN
    100.0 * (SELECT count_if(is_default) FROM l WHERE issue_date <= cutoff_date)
    / (SELECT count(*) FROM l WHERE issue_date <= cutoff_date) END AS default_rate_pct
FROM c"""

GRADE_SUBGRADE_ROLLUP_SQL = f"""SELECT 'sub_grade' AS level, grade, sub_grade, count(*) AS n_loans,
  count_if(is_default) AS n_defaults, sum(funded_amount) AS total_funded,
  100.0 * count_if(is_default) / count(*) AS default_rate_pct FROM {_M} GROUP BY grade, sub_grade
UNION ALL SELECT 'grade', grade, NULL, count(*), count_if(is_default), sum(funded_amount),
  100.0 * count_if(is_default) / count(*) FROM {_M} GROUP BY grade
UNION ALL SELECT 'all', NULL, NULL, count(*), count_if(is_default), sum(funded_amount),
  100.0 * count_if(is_default) / count(*) FROM {_M}"""

_DU = (f"(SELECT {DTI_BUCKET_SQL} AS d, {UTILIZATION_BUCKET_SQL} AS u, is_default FROM {_M})")
DTI_UTILIZATION_MATRIX_SQL = f"""SELECT d AS dti_bucket, u AS revolving_utilization_bucket, {_RATE} FROM {_DU} GROUP BY d, u
UNION ALL SELECT d, 'all', {_RATE} FROM {_DU} GROUP BY d
UNION ALL SELECT 'all', u, {_RATE} FROM {_DU} GROUP BY u
UNION ALL SELECT 'all', 'all', {_RATE} FROM {_DU}"""

STATE_PORTFOLIO_SUMMARY_SQL = f"""SELECT state, count(*) AS n_loans, sum(funded_amount) AS total_funded,
  sum(outstanding_principal) AS outstanding, count_if(is_default) AS n_defaults,
  100.0 * count_if(is_default) / count(*) AS default_rate_pct,
  100.0 * sum(funded_amount) / (SELECT sum(funded_amount) FROM {_A}) AS funded_share_pct
FROM {_A} GROUP BY state"""

PURPOSE_TERM_MIX_SQL = f"""SELECT purpose, term_months, n_loans, total_funded, avg_interest_rate,
  100.0 * n_loans / sum(n_loans) OVER (PARTITION BY purpose) AS term_share_pct
FROM (SELECT purpose, term_months, count(*) AS n_loans, sum(funded_amount) AS total_funded,
        avg(interest_rate) AS avg_interest_rate FROM {_A} GROUP BY 1, 2)"""

GRADE_MIX_BY_YEAR_SQL = f"""SELECT issue_year, grade, n_loans,
  100.0 * n_loans / sum(n_loans) OVER (PARTITION BY issue_year) AS share_pct
FROM (SELECT year(issue_date) AS issue_year, grade, count(*) AS n_loans FROM {_A}
      WHERE issue_date IS NOT NULL GROUP BY 1, 2)"""

MONTHLY_CUMULATIVE_ISSUANCE_SQL = f"""SELECT year_month, n_loans, funded,
  sum(n_loans) OVER (ORDER BY year_month) AS cumulative_loans,
  sum(funded) OVER (ORDER BY year_month) AS cumulative_funded
FROM (SELECT strftime(issue_date, '%Y-%m') AS year_month, count(*) AS n_loans, sum(funded_amount) AS funded
      FROM {_A} WHERE issue_date IS NOT NULL GROUP BY 1)"""

EXPOSURE_BY_RISK_STATUS_SQL = f"""SELECT risk_status, grade, count(*) AS n_loans, sum(outstanding_principal) AS outstanding,
  CASE WHEN (SELECT sum(outstanding_principal) FROM {_A}) <> 0 THEN
    100.0 * sum(outstanding_principal) / (SELECT sum(outstanding_principal) FROM {_A}) END AS outstanding_share_pct
FROM {_A} GROUP BY 1, 2"""

STATE_CONCENTRATION_INDEX_SQL = f"""WITH s AS (
  SELECT year(issue_date) AS issue_year, state, sum(funded_amount) AS funded FROM {_A}
  WHERE issue_date IS NOT NULL AND funded_amount IS NOT NULL GROUP BY 1, 2),
sh AS (SELECT issue_year, state,
  CASE WHEN sum(funded) OVER (PARTITION BY issue_year) <> 0 THEN funded / sum(funded) OVER (PARTITION BY issue_year) END AS share,
  row_number() OVER (PARTITION BY issue_year ORDER BY funded DESC, state ASC NULLS LAST) AS pos FROM s)
SELECT CAST(issue_year AS INTEGER) AS issue_year, count(*) AS n_states, sum(share * share) AS hhi,
  max(CASE WHEN pos = 1 AND share IS NOT NULL THEN state END) AS top_state,
  max(CASE WHEN pos = 1 THEN share END) AS top_share
FROM sh GROUP BY 1"""

RECOVERY_RATE_BY_GRADE_SQL = f"""SELECT grade, n_defaults, charged_off_principal, recovered,
  CASE WHEN charged_off_principal <> 0 THEN recovered / charged_off_principal END AS recovery_rate
FROM (SELECT grade, count(*) AS n_defaults,
        sum(greatest(coalesce(funded_amount, 0) - coalesce(total_received_principal, 0), 0)) AS charged_off_principal,
        sum(coalesce(recoveries, 0)) AS recovered
      FROM {_M} WHERE is_default GROUP BY grade)"""

PREPAYMENT_RATE_BY_TERM_SQL = f"""SELECT term_months, grade, count(*) AS n_paid,
  count_if(months_early >= 1) AS n_prepaid, 100.0 * count_if(months_early >= 1) / count(*) AS prepaid_pct,
  avg(CASE WHEN months_early >= 1 THEN months_early END) AS avg_months_early
FROM (SELECT term_months, grade,
        {_MI.format("issue_date")} + term_months - {_MI.format("last_payment_date")} AS months_early
      FROM {_A} WHERE is_fully_paid AND issue_date IS NOT NULL AND last_payment_date IS NOT NULL
        AND term_months IS NOT NULL)
GROUP BY 1, 2"""

LOAN_TO_INCOME_DEFAULT_SQL = f"""SELECT band, {_RATE} FROM (
  SELECT is_default, CASE WHEN loan_amount IS NULL OR annual_income IS NULL OR annual_income <= 0 THEN 'unknown'
    WHEN loan_amount / annual_income < 0.1 THEN 'under_10' WHEN loan_amount / annual_income < 0.2 THEN '10_to_20'
    WHEN loan_amount / annual_income < 0.3 THEN '20_to_30' WHEN loan_amount / annual_income < 0.5 THEN '30_to_50'
    ELSE '50_plus' END AS band FROM {_M}) GROUP BY band"""

CREDIT_AGE_DEFAULT_SQL = f"""SELECT band, {_RATE} FROM (
  SELECT is_default, CASE WHEN issue_date IS NULL OR earliest_credit_line_date IS NULL OR y < 0 THEN 'unknown'
    WHEN y < 5 THEN 'under_5' WHEN y < 10 THEN '5_to_9' WHEN y < 20 THEN '10_to_19' ELSE '20_plus' END AS band
  FROM (SELECT *, floor(({_MI.format("issue_date")} - {_MI.format("earliest_credit_line_date")}) / 12) AS y FROM {_M}))
GROUP BY band"""

INCOME_QUANTILES_BY_GRADE_SQL = f"""SELECT grade, count(*) AS n_incomes,
  quantile_cont(annual_income, 0.1) AS p10, quantile_cont(annual_income, 0.25) AS p25,
  quantile_cont(annual_income, 0.5) AS p50, quantile_cont(annual_income, 0.75) AS p75,
  quantile_cont(annual_income, 0.9) AS p90
FROM {_A} WHERE annual_income IS NOT NULL GROUP BY grade"""

DEFAULT_TIMING_CURVE_SQL = f"""WITH g AS (SELECT grade, count(*) AS n_loans FROM {_M} GROUP BY grade),
d AS (SELECT grade, greatest(CASE WHEN last_payment_date IS NULL THEN 0
        ELSE {_MI.format("last_payment_date")} - {_MI.format("issue_date")} END, 0) AS dm
      FROM {_M} WHERE is_default AND issue_date IS NOT NULL),
m AS (SELECT unnest(range(0, 61)) AS month)
SELECT g.grade, CAST(m.month AS INTEGER) AS month, g.n_loans,
  (SELECT count(*) FROM d WHERE d.grade IS NOT DISTINCT FROM g.grade AND d.dm <= m.month) AS cum_defaults,
  100.0 * (SELECT count(*) FROM d WHERE d.grade IS NOT DISTINCT FROM g.grade AND d.dm <= m.month) / g.n_loans
    AS cum_default_pct
FROM g, m"""

RATE_BY_GRADE_DESCRIBE_SQL = f"""SELECT grade, count(interest_rate) AS n_rates, avg(interest_rate) AS mean,
  stddev_samp(interest_rate) AS std, min(interest_rate) AS min,
  quantile_cont(interest_rate, 0.25) AS p25, quantile_cont(interest_rate, 0.5) AS p50,
  quantile_cont(interest_rate, 0.75) AS p75, max(interest_rate) AS max
FROM {_A} WHERE grade IS NOT NULL GROUP BY grade"""


def rate_by_grade_describe(loans: DataFrame) -> DataFrame:
    """Interest-rate count, mean, sample deviation, extremes and interpolated quartiles per grade."""
    r = "interest_rate"
    graded = loans.where(F.col("grade").isNotNull())
    agg = graded.groupBy("grade").agg(F.count(r).alias("n_rates"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"),
                                      F.min(r).alias("min"), F.max(r).alias("max"))
    quartiles = exact_quantiles(graded, "grade", r, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return agg.join(quartiles, "grade", "left").select("grade", "n_rates", "mean", "std", "min", "p25", "p50", "p75", "max")


VINTAGE_LOSS_CURVE_SQL = f"""WITH v AS (SELECT year(issue_date) AS issue_year, count(*) AS n_loans,
    sum(coalesce(funded_amount, 0)) AS funded FROM {_M} WHERE issue_date IS NOT NULL GROUP BY 1),
d AS (SELECT year(issue_date) AS issue_year, greatest(CASE WHEN last_payment_date IS NULL THEN 0
        ELSE {_MI.format("last_payment_date")} - {_MI.format("issue_date")} END, 0) AS dm, {_NET_LOSS} AS loss
      FROM {_M} WHERE is_default AND issue_date IS NOT NULL),
m AS (SELECT unnest(range(0, 61)) AS month)
SELECT CAST(v.issue_year AS INTEGER) AS issue_year, CAST(m.month AS INTEGER) AS month, v.n_loans, v.funded,
  coalesce((SELECT sum(loss) FROM d WHERE d.issue_year = v.issue_year AND d.dm <= m.month), 0) AS cum_net_loss,
  CASE WHEN v.funded <> 0 THEN 100.0 * coalesce((SELECT sum(loss) FROM d WHERE d.issue_year = v.issue_year
    AND d.dm <= m.month), 0) / v.funded END AS cum_loss_pct
FROM v, m"""

PROVISION_BACKTEST_SQL = f"""WITH l AS (SELECT year(issue_date) AS y, grade, is_default, coalesce(funded_amount, 0) AS funded, {_NET_LOSS} AS loss FROM {_M}),
own AS (SELECT y, grade, count(*) AS n_loans, sum(funded) AS total_funded, sum(loss) AS actual_loss FROM l GROUP BY ALL),
past AS (SELECT own.y, own.grade, count_if(is_default) / count(*) AS rate,
    sum(loss) / nullif(sum(funded) FILTER (is_default), 0) AS severity
  FROM own JOIN l ON l.grade IS NOT DISTINCT FROM own.grade AND l.y < own.y GROUP BY ALL)
SELECT CAST(own.y AS INTEGER) AS issue_year, own.grade, n_loans, total_funded, rate * severity * total_funded AS expected_loss, actual_loss,
  rate * severity * total_funded / nullif(actual_loss, 0) AS expected_to_actual
FROM own LEFT JOIN past ON past.y = own.y AND past.grade IS NOT DISTINCT FROM own.grade"""
