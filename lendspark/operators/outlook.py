"""What loans are expected to do: default over their life, pay in the coming months, drift from the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.parsing import month_index
from lendspark.operators.scorecard import scorecard_features


def lifetime_default_curve(loans: DataFrame, months: int = 60) -> DataFrame:
    """Share of loans that default by each month of their life, per grade, from loans of every age.

    A repaid loan can't default later, and an open one counts only for the months it was observed.
    Loans are first counted by duration, so each grade's curve runs over a few counts.
    """
    loans = loans.where(F.col("issue_date").isNotNull())
    ended = F.col("risk_status").isin("default", "paid")
    until = F.when(ended, F.col("last_payment_date")).otherwise(loans.select(F.max("issue_date")).scalar())
    duration = F.greatest(F.coalesce(month_index(until) - month_index("issue_date"), F.lit(0)), F.lit(0))
    counts = loans.groupBy("grade", F.least(duration, F.lit(months + 1)).alias("month")).agg(
        F.count("*").alias("n"), F.count_if(F.col("risk_status") == "default").alias("bad"),
        F.count_if(F.col("risk_status") == "paid").alias("paid"))
    every = counts.select("grade").distinct().select("grade", F.explode(F.sequence(F.lit(0), F.lit(months + 1))).alias("month"))
    zero = every.withColumns({c: F.lit(0).cast("long") for c in ("n", "bad", "paid")})
    filled = counts.unionByName(zero).groupBy("grade", "month").agg(*[F.sum(c).alias(c) for c in ("n", "bad", "paid")])
    later = Window.partitionBy("grade").orderBy(F.desc("month"))
    risk = filled.withColumn("at_risk", F.sum("n").over(later)).where(F.col("month") <= months)
    steps = risk.groupBy("grade").agg(F.sort_array(F.collect_list(F.struct("month", "at_risk", "bad", "paid"))).alias("steps"))

    def step(state: Column, x: Column) -> Column:
        curve, alive, failed = state["curve"], state["alive"], state["failed"]
        now = F.when(x["at_risk"] > 0, failed + alive * x["bad"] / x["at_risk"]).otherwise(failed)
        left = F.when(x["at_risk"] > 0, alive * (1 - (x["bad"] + x["paid"]) / x["at_risk"])).otherwise(alive)
        return F.struct(F.concat(curve, F.array(100 * now)).alias("curve"), left.alias("alive"), now.alias("failed"))

    start = F.struct(F.array().cast("array<double>").alias("curve"), F.lit(1.0).alias("alive"), F.lit(0.0).alias("failed"))
    curves = steps.withColumn("curve", F.aggregate("steps", start, step, lambda s: s["curve"]))
    return curves.select("grade", F.inline(F.arrays_zip("steps", "curve"))).select(
        "grade", "steps.month", "steps.at_risk", F.col("steps.bad").alias("n_defaults"), F.col("steps.paid").alias("n_paid"),
        F.col("curve").alias("cum_default_pct"))


def cash_flow_forecast(loans: DataFrame, months: int = 60) -> DataFrame:
    """Scheduled interest, principal and closing balance of all open loans in each coming month.

    Each loan's schedule is worked out from month to month within its row and summed where it is,
    so only one row per month and task is shuffled. ``month_start`` counts from the newest issue month of ``loans``.
    """
    newest = F.to_date(loans.select(F.max("issue_date")).scalar())
    open_loans = loans.where(F.col("risk_status").isin("current", "late", "grace_period") & (F.col("outstanding_principal") > 0))
    balance, rate = F.col("outstanding_principal"), F.col("interest_rate") / 1200
    pays = F.coalesce(F.col("installment") > balance * rate, F.lit(False))

    def month(state: Column, _: Column) -> Column:
        left = state["left"]
        interest = F.when(F.col("_pays"), left * F.col("_rate")).otherwise(0.0)
        principal = F.when(F.col("_pays"), F.least(left, F.col("installment") - interest)).otherwise(0.0)
        paid = F.struct(interest.alias("interest"), principal.alias("principal"), (left - principal).alias("balance"))
        return F.struct((left - principal).alias("left"), F.concat(state["paid"], F.array(paid)).alias("paid"))

    start = F.struct(balance.alias("left"), F.array().cast("array<struct<interest:double,principal:double,balance:double>>").alias("paid"))
    flows = open_loans.select("installment", "outstanding_principal", rate.alias("_rate"), pays.alias("_pays")).select(
        F.posexplode(F.aggregate(F.sequence(F.lit(1), F.lit(months)), start, month, lambda s: s["paid"])).alias("at", "flow"))
    sums = flows.groupBy((F.col("at") + 1).alias("month")).agg(*[F.sum(f"flow.{c}").alias(c) for c in ("interest", "principal", "balance")])
    calendar = loans.sparkSession.range(1, months + 1).select(F.col("id").cast("int").alias("month"))
    cents = lambda c: F.round(F.coalesce(F.col(c), F.lit(0.0)), 2)
    return calendar.join(sums, "month", "left").select(
        "month", F.add_months(newest, F.col("month")).alias("month_start"), cents("interest").alias("interest"),
        cents("principal").alias("principal"), cents("balance").alias("closing_balance"))


def _bins(loans: DataFrame, *by: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("bin")) for n, e in scorecard_features()])
    return loans.select(*by, F.inline(cells)).groupBy(*by, "feature", "bin").agg(F.count("*").alias("n"))


def population_drift(known: DataFrame, new: DataFrame, by: str, least: float = 0.0001) -> DataFrame:
    """How far each group of new loans lies from the known ones: a stability index per scorecard feature.

    The index adds, over all bins, the difference of both shares times the log of their ratio. It
    is 0 for equal shares. A bin that one side lacks has a share of ``least`` there.
    """
    feature = Window.partitionBy("feature")
    old = _bins(known).select("feature", "bin", (F.col("n") / F.sum("n").over(feature)).alias("p"))
    now = _bins(new, by).withColumn("n_loans", F.sum("n").over(Window.partitionBy(by, "feature")))
    groups = now.select(by, "feature", "n_loans").distinct()
    cells = old.select("feature", "bin").unionByName(now.select("feature", "bin")).distinct().join(groups, "feature")
    cells = cells.join(old, ["feature", "bin"], "left").join(now.select(by, "feature", "bin", "n"), [by, "feature", "bin"], "left")
    p, q = (F.when(F.coalesce(c, F.lit(0.0)) > 0, c).otherwise(least) for c in (F.col("p"), F.col("n") / F.col("n_loans")))
    seen = F.col("p").isNotNull() | F.col("n").isNotNull()
    return cells.where(seen).groupBy(by, "feature").agg(F.max("n_loans").alias("n_loans"), F.sum((q - p) * F.ln(q / p)).alias("psi"))


def annual_return(loans: DataFrame, *by: str) -> DataFrame:
    """Yearly return on the money lent in each group, by when it came back.

    A loan's last payment comes in its last month, what it paid before in equal parts in the months up to
    then. Receipts are first summed by the loans' number of months, then spread over the months, and the rate at
    which they are worth what was lent is found by halving an interval.
    """
    def amount(c: str) -> Column:
        return F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0))

    length = F.greatest(F.coalesce(month_index("last_payment_date") - month_index("issue_date"), F.lit(1)), F.lit(1))
    last = F.least(amount("last_payment_amount"), amount("total_payment"))
    sums = loans.groupBy(*by, length.alias("_months")).agg(
        F.count("*").alias("_n"), F.sum(amount("funded_amount")).alias("_lent"), F.sum(last).alias("_last"),
        F.sum(amount("total_payment") - last).alias("_rest"))
    spread = F.greatest(F.col("_months") - 1, F.lit(1))
    parts = F.transform(F.sequence(F.lit(1), spread), lambda m: F.struct(m.alias("month"), (F.col("_rest") / spread).alias("paid")))
    flows = F.concat(parts, F.array(F.struct(F.col("_months").alias("month"), F.col("_last").alias("paid"))))
    groups = sums.groupBy(*by).agg(F.sum("_n").alias("n_loans"), F.sum("_lent").alias("total_funded"),
                                   F.sum(F.col("_last") + F.col("_rest")).alias("total_received"), F.flatten(F.collect_list(flows)).alias("_flows"))

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        worth = F.aggregate("_flows", F.lit(0.0), lambda total, f: total + f["paid"] * F.exp(f["month"] * middle))
        more = worth < F.col("total_funded")
        return F.struct(F.when(more, middle).otherwise(ends["low"]).alias("low"), F.when(more, ends["high"]).otherwise(middle).alias("high"))

    # The unknown is the log of a month's discount: 0 if exactly the money lent came back.
    ends = F.aggregate(F.sequence(F.lit(1), F.lit(70)), F.struct(F.lit(-40.0).alias("low"), F.lit(40.0).alias("high")), halve)
    yearly = F.round(100 * (F.exp(-12 * (ends["low"] + ends["high"]) / 2) - 1), 4) + 0.0
    some = (F.col("total_funded") > 0) & (F.col("total_received") > 0)
    return groups.select(*by, "n_loans", "total_funded", "total_received", F.when(some, yearly).alias("annual_return_pct"))
