"""Credit models trained with Spark ML: probability of default, expected loss, and segments.

Training and scoring are distributed Spark ML stages. Missing values never drop a loan:
categories fall into a 'missing' level, and numbers are imputed with the training median
and flagged with an indicator feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.classify import employment_bucket, net_loss
from lendspark.functions.parsing import month_index

CATEGORICAL = ("grade", "sub_grade", "home_ownership", "purpose", "verification_status",
               "employment_length_bucket")
NUMERIC = ("term_months", "interest_rate", "dti", "revolving_utilization", "log_income")
OPEN_STATUSES = ("current", "late", "grace_period")


def pd_features(loans: DataFrame) -> DataFrame:
    """Model inputs of staged loans: categories as text with 'missing', numbers as doubles."""
    cats = [F.coalesce(F.col(c), F.lit("missing")).alias(f"cat_{c}") for c in CATEGORICAL if c != "employment_length_bucket"]
    cats.append(employment_bucket("employment_length_raw").alias("cat_employment_length_bucket"))
    nums = [F.col(c).cast("double").alias(f"num_{c}") for c in NUMERIC if c != "log_income"]
    nums.append(F.log1p(F.greatest(F.col("annual_income"), F.lit(0.0))).alias("num_log_income"))
    missing = [F.col(c).isNull().cast("double").alias(f"miss_{c}")
               for c in ("term_months", "interest_rate", "dti", "revolving_utilization", "annual_income")]
    return loans.select("*", *cats, *nums, *missing)


def pd_pipeline(reg: float = 0.1) -> Pipeline:
    cat_cols = [f"cat_{c}" for c in CATEGORICAL]
    num_cols = [f"num_{c}" for c in NUMERIC]
    miss_cols = [f"miss_{c}" for c in ("term_months", "interest_rate", "dti", "revolving_utilization", "annual_income")]
    indexer = StringIndexer(inputCols=cat_cols, outputCols=[f"{c}_ix" for c in cat_cols], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cat_cols], outputCols=[f"{c}_oh" for c in cat_cols],
                            handleInvalid="keep")
    imputer = Imputer(inputCols=num_cols, outputCols=[f"{c}_im" for c in num_cols], strategy="median")
    numbers = VectorAssembler(inputCols=[f"{c}_im" for c in num_cols], outputCol="_num_vec")
    scaler = StandardScaler(inputCol="_num_vec", outputCol="_num_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[f"{c}_oh" for c in cat_cols] + ["_num_scaled"] + miss_cols,
                               outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg,
                               elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[indexer, encoder, imputer, numbers, scaler, features, model])


def fit_pd_model(train: DataFrame, reg: float = 0.1) -> PipelineModel:
    """Fit the default model on staged loans carrying ``is_default``."""
    data = pd_features(train).withColumn("label", F.col("is_default").cast("double"))
    return pd_pipeline(reg).fit(data)


def predict_pd(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Staged loans with ``pd``, the modelled probability of default, added."""
    scored = model.transform(pd_features(loans))
    keep = loans.columns
    return scored.select(*keep, vector_to_array("probability")[1].alias("pd"))


def holdout_split(matured: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows issued before the latest issue year of the matured loans, and that year."""
    latest = matured.select(F.max(F.year("issue_date"))).scalar()
    year = F.year("issue_date")
    return matured.where(year < latest), matured.where(year == latest)


def pd_logistic_model(matured: DataFrame, every: DataFrame) -> DataFrame:
    """Holdout-year and still-open loans scored by a model trained on earlier matured loans.

    ``matured`` and ``every`` are staged loans with flags: the matured loans, and all loans.
    """
    train, holdout = holdout_split(matured)
    model = fit_pd_model(train)
    open_loans = every.where(F.col("risk_status").isin(*OPEN_STATUSES))
    held = predict_pd(model, holdout).select("loan_id", F.lit("holdout").alias("row_set"), "grade",
                                            "is_default", "pd")
    live = predict_pd(model, open_loans).select("loan_id", F.lit("open").alias("row_set"), "grade",
                                                F.lit(None).cast("boolean").alias("is_default"), "pd")
    return held.unionByName(live)


def loss_given_default(matured: DataFrame) -> DataFrame:
    """Per grade: net loss over funded amount of defaulted matured loans (NULL grade included)."""
    bad = matured.where(F.col("is_default"))
    return bad.groupBy("grade").agg(
        F.try_divide(F.sum(net_loss()), F.sum(F.coalesce(F.col("funded_amount"), F.lit(0.0)))).alias("lgd"))


def expected_loss_current_loans(matured: DataFrame, every: DataFrame) -> DataFrame:
    """Expected loss of each open loan: pd x loss given default of its grade x outstanding.

    A grade without defaulted matured loans takes the book-wide loss given default. Grades are
    free text, so the per-grade table has no fixed bound; adaptive execution broadcasts it
    when its measured size is small.
    """
    model = fit_pd_model(matured)
    open_loans = every.where(F.col("risk_status").isin(*OPEN_STATUSES))
    scored = predict_pd(model, open_loans)
    book = matured.where(F.col("is_default")).select(
        F.try_divide(F.sum(net_loss()), F.sum(F.coalesce(F.col("funded_amount"), F.lit(0.0))))).scalar()
    lgd = loss_given_default(matured)
    joined = scored.join(lgd, scored["grade"].eqNullSafe(lgd["grade"]), "left").drop(lgd["grade"])
    rate = F.coalesce(F.col("lgd"), book)
    outstanding = F.coalesce(F.col("outstanding_principal"), F.lit(0.0))
    return joined.select("loan_id", "grade", "risk_status", "pd", rate.alias("lgd"),
                         outstanding.alias("outstanding_principal"),
                         (F.col("pd") * rate * outstanding).alias("expected_loss"))


SEGMENT_FEATURES = ("log_income", "dti", "revolving_utilization", "interest_rate", "credit_history_years")


def segment_features(loans: DataFrame) -> DataFrame:
    history = (month_index("issue_date") - month_index("earliest_credit_line_date")) / 12.0
    return loans.select("*",
                        F.log1p(F.greatest(F.col("annual_income"), F.lit(0.0))).alias("seg_log_income"),
                        F.col("dti").alias("seg_dti"),
                        F.col("revolving_utilization").alias("seg_revolving_utilization"),
                        F.col("interest_rate").alias("seg_interest_rate"),
                        history.alias("seg_credit_history_years"))


def borrower_segments_kmeans(loans: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Assign each loan's borrower to one of k segments by k-means on standardised features.

    Returns loan_id, grade, segment, the segment's loan count and default rate, and the
    features. Segment summaries have k rows and are broadcast back.
    """
    cols = [f"seg_{c}" for c in SEGMENT_FEATURES]
    data = segment_features(loans)
    stages = [Imputer(inputCols=cols, outputCols=[f"{c}_im" for c in cols], strategy="median"),
              VectorAssembler(inputCols=[f"{c}_im" for c in cols], outputCol="_vec"),
              StandardScaler(inputCol="_vec", outputCol="_scaled", withMean=True, withStd=True),
              KMeans(featuresCol="_scaled", predictionCol="segment", k=k, seed=seed, maxIter=50)]
    assigned = Pipeline(stages=stages).fit(data).transform(data)
    summary = assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("segment_loans"),
        F.try_divide(F.count_if("is_default") * 100.0, F.count(F.lit(1))).alias("segment_default_rate_pct"))
    return (assigned.join(F.broadcast(summary), "segment")
            .select("loan_id", "grade", F.col("segment").cast("int").alias("segment"), "segment_loans",
                    "segment_default_rate_pct", *[F.col(c).alias(c[4:]) for c in cols]))
