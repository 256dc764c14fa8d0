"""Models over the sales: rating prediction, member propensity, daily forecasts, store clusters.

Training and scoring use Spark ML estimators, which fit with distributed
passes over the rows; features are indexed and one-hot encoded inside the
fitted pipeline, so the saved model scores new deliveries without retraining.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import time_hour


def sale_features(staging: DataFrame) -> DataFrame:
    """Model inputs of each staged sale; numbers as doubles, hour and weekday from date and time."""
    return staging.select(
        "invoice_id",
        "date",
        F.year("date").alias("year"),
        F.col("branch").alias("f_branch"),
        F.col("city").alias("f_city"),
        F.col("customer_type").alias("f_customer_type"),
        F.col("gender").alias("f_gender"),
        F.col("product_line").alias("f_product_line"),
        F.col("payment_method").alias("f_payment_method"),
        F.col("weekday").alias("f_weekday"),
        time_hour("time").cast("string").alias("f_hour"),
        F.col("unit_price").cast("double").alias("n_unit_price"),
        F.col("quantity").cast("double").alias("n_quantity"),
        F.col("total").cast("double").alias("n_total"),
        F.col("rating").cast("double").alias("n_rating"),
    )


def _encoded_pipeline(categorical: list[str], numeric: list[str], estimator) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in categorical] + numeric, outputCol="_raw",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, estimator])


RATING_CATEGORICAL = ["f_branch", "f_city", "f_customer_type", "f_gender", "f_product_line",
                      "f_payment_method", "f_weekday", "f_hour"]
RATING_NUMERIC = ["n_unit_price", "n_quantity"]


def fit_rating_model(train: DataFrame) -> PipelineModel:
    """Linear regression of the rating on one-hot sale attributes, price and quantity."""
    lr = LinearRegression(featuresCol="features", labelCol="n_rating", regParam=0.01, elasticNetParam=0.0)
    return _encoded_pipeline(RATING_CATEGORICAL, RATING_NUMERIC, lr).fit(train)


def score_rating(model: PipelineModel, sales: DataFrame) -> DataFrame:
    return model.transform(sales).select("invoice_id", F.col("prediction").cast("double").alias("predicted_rating"))


MEMBER_CATEGORICAL = ["f_branch", "f_city", "f_gender", "f_product_line", "f_payment_method", "f_weekday", "f_hour"]
MEMBER_NUMERIC = ["n_unit_price", "n_quantity", "n_total", "n_rating"]


def member_labelled(features: DataFrame) -> DataFrame:
    """Sales whose customer type is exactly 'Member' (1) or 'Normal' (0)."""
    label = F.when(F.col("f_customer_type") == "Member", 1.0).when(F.col("f_customer_type") == "Normal", 0.0)
    return features.withColumn("label", label).where(F.col("label").isNotNull())


def fit_member_model(train: DataFrame) -> PipelineModel:
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return _encoded_pipeline(MEMBER_CATEGORICAL, MEMBER_NUMERIC, lr).fit(train)


def score_member(model: PipelineModel, sales: DataFrame) -> DataFrame:
    scored = model.transform(sales)
    return scored.select("invoice_id", vector_to_array("probability")[1].cast("double").alias("member_score"))


def forecast_daily_sales(daily: DataFrame, start: str, end: str, window_days: int = 90) -> DataFrame:
    """Forecast each branch's daily total for the dates start..end from history before start.

    forecast = level x seasonal lift.  The level is the branch's median daily
    total over the ``window_days`` days before ``start``, days without sales
    counting 0: branch-day totals are few sales each, skewed and often zero, so
    the median is the forecast with the least absolute error.  The lift is how
    much more the whole chain sold per day in the same dates a year earlier
    than in the 30 days before them (the December rush).
    """
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    history = daily.where(F.col("date") < s)
    branches = history.select("branch_code", "city").distinct()
    recent_days = branches.select(
        "branch_code", "city", F.explode(F.sequence(F.date_sub(s, window_days), F.date_sub(s, 1))).alias("date")
    )
    level = (
        recent_days.join(history.select("branch_code", "city", "date", "total_sales"),
                         ["branch_code", "city", "date"], "left")
        .groupBy("branch_code", "city")
        .agg(F.median(F.coalesce(F.col("total_sales").cast("double"), F.lit(0.0))).alias("level"))
    )
    last_year_start = F.add_months(s, -12)
    last_year_end = F.add_months(e, -12)
    totals = history.agg(
        F.sum(F.when((F.col("date") >= last_year_start) & (F.col("date") <= last_year_end), F.col("total_sales")))
        .cast("double").alias("season"),
        F.sum(F.when((F.col("date") >= F.date_sub(last_year_start, 30)) & (F.col("date") < last_year_start),
                     F.col("total_sales"))).cast("double").alias("prior"),
    ).first()
    lift = 1.0
    if totals["season"] and totals["prior"]:
        lift = (totals["season"] / _days(start, end)) / (totals["prior"] / 30)
    days = branches.select("branch_code", "city", F.explode(F.sequence(s, e)).alias("date"))
    return days.join(level, ["branch_code", "city"], "left").select(
        "branch_code",
        "city",
        "date",
        (F.coalesce(F.col("level"), F.lit(0.0)) * F.lit(lift)).alias("forecast"),
    )


def _days(start: str, end: str) -> int:
    return (date.fromisoformat(end) - date.fromisoformat(start)).days + 1


def branch_mix(star: DataFrame) -> DataFrame:
    """Each branch's share of sales value per product line, as one row per (branch, line)."""
    by_line = star.groupBy("branch_code", "city", "product_line").agg(F.sum("total").cast("double").alias("value"))
    w = Window.partitionBy("branch_code", "city")
    return by_line.withColumn("share", F.try_divide(F.col("value"), F.sum("value").over(w)))


def cluster_branches(mix: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """K-means over product-line share vectors: (branch_code, city, cluster, top_line)."""
    lines = [r[0] for r in mix.select("product_line").distinct().orderBy("product_line").collect()]
    wide = mix.groupBy("branch_code", "city").pivot("product_line", lines).agg(F.first("share")).na.fill(0.0)
    cols = [c for c in wide.columns if c not in ("branch_code", "city")]
    n = wide.count()
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(wide)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    clustered = model.transform(vec).select("branch_code", "city", F.col("cluster").cast("int"))
    top = mix.groupBy("branch_code", "city").agg(F.max_by("product_line", "share").alias("top_line"))
    return clustered.join(top, ["branch_code", "city"])
