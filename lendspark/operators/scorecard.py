"""Scorecard statistics over matured loans: weight of evidence, information value, and a
monotone default curve by sub-grade.

The six features are unpivoted into (feature, bin) pairs and counted in one aggregation with
map-side combining; totals come from windows over the few aggregated bins. The monotone fit
runs Spark ML's isotonic regression on one weighted point per sub-grade.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.classify import dti_bucket, employment_bucket, utilization_bucket


def scorecard_features() -> list[tuple[str, Column]]:
    """The scorecard's features as text bins, NULL written as 'missing'."""
    feats = [
        ("grade", F.col("grade")),
        ("term_months", F.col("term_months").cast("string")),
        ("home_ownership", F.col("home_ownership")),
        ("dti_bucket", dti_bucket("dti")),
        ("revolving_utilization_bucket", utilization_bucket("revolving_utilization")),
        ("employment_length_bucket", employment_bucket("employment_length_raw")),
    ]
    return [(name, F.coalesce(expr, F.lit("missing"))) for name, expr in feats]


def _bin_counts(loans: DataFrame) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("bin")) for n, e in scorecard_features()])
    long = loans.select("is_default", F.inline(cells))
    agg = long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n_loans"),
                                             F.count_if("is_default").alias("n_bad"))
    feature = Window.partitionBy("feature")
    good = F.col("n_loans") - F.col("n_bad")
    return agg.select(
        "feature", "bin", "n_loans", "n_bad",
        F.try_divide(good.cast("double"), F.sum(good).over(feature)).alias("_good_share"),
        F.try_divide(F.col("n_bad").cast("double"), F.sum("n_bad").over(feature)).alias("_bad_share"))


def _woe() -> Column:
    both = (F.col("n_bad") > 0) & (F.col("n_loans") > F.col("n_bad"))
    return F.when(both, F.ln(F.col("_good_share") / F.col("_bad_share")))


def scorecard_woe_bins(loans: DataFrame) -> DataFrame:
    """n_loans, n_bad and weight of evidence per feature and bin."""
    return _bin_counts(loans).select("feature", "bin", "n_loans", "n_bad", _woe().alias("woe"))


def information_value_by_feature(loans: DataFrame) -> DataFrame:
    """Bins present and information value per feature; bins without a WoE add nothing."""
    bins = _bin_counts(loans).withColumn("woe", _woe())
    part = F.when(F.col("woe").isNotNull(), (F.col("_good_share") - F.col("_bad_share")) * F.col("woe"))
    return bins.groupBy("feature").agg(F.count(F.lit(1)).alias("n_bins"),
                                       F.coalesce(F.sum(part), F.lit(0.0)).alias("iv"))


SUB_GRADE_PATTERN = r"^[A-G][1-5]\z"


def isotonic_default_by_subgrade(loans: DataFrame) -> DataFrame:
    """Default rate per sub-grade and its non-decreasing weighted least-squares fit.

    Sub-grades A1..G5 are placed on an ordinal axis (A1 = 0 ... G5 = 34). The fit pools
    adjacent sub-grades whose rates fall, weighted by loan count, so it keeps the overall
    default count.
    """
    valid = loans.where(F.col("sub_grade").rlike(SUB_GRADE_PATTERN))
    order = ((F.ascii(F.substring("sub_grade", 1, 1)) - F.lit(ord("A"))) * 5
             + F.substring("sub_grade", 2, 1).cast("int") - 1).cast("double")
    points = (valid.groupBy("sub_grade")
              .agg(F.count(F.lit(1)).alias("n_loans"), F.count_if("is_default").alias("_bad"))
              .select("sub_grade", "n_loans", (F.col("_bad") / F.col("n_loans")).alias("default_rate"),
                      order.alias("_x"), F.col("n_loans").cast("double").alias("_w")))
    model = IsotonicRegression(featuresCol="_x", labelCol="default_rate", weightCol="_w",
                               predictionCol="fitted_rate", isotonic=True).fit(points)
    return model.transform(points).select("sub_grade", "n_loans", "default_rate", "fitted_rate")

