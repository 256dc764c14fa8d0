"""Model training and scoring jobs over the clean staging and the star."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import learning as M
from tallyhouse.operators import reports as R
from tallyhouse.operators.corrections import latest_versions
from tallyhouse.plans import jobs
from tallyhouse.plans.corrections import valid_corrections
from tallyhouse.session import scratch_path
from tallyhouse.sources.kept import keep, kept, kept_name


def _train_rating(spark: SparkSession, data_dir: str, features: DataFrame) -> PipelineModel:
    return _kept_model(spark, "rating-model", data_dir, M.fit_rating_model(features.where(F.col("year") == 2019)))


def _kept_model(spark: SparkSession, kind: str, data_dir: str, model: PipelineModel) -> PipelineModel:
    path = scratch_path(spark, kind)
    model.write().save(path)
    keep(spark, kept_name(kind, data_dir), path)
    return model


def load_model(spark: SparkSession, kind: str, data_dir: str) -> PipelineModel | None:
    """The 'rating-model' or 'member-model' that an earlier run kept for a data folder, or None."""
    path = kept(spark, kept_name(kind, data_dir))
    return PipelineModel.load(path) if path else None


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2019 sales, keep the model, and predict the rating of every 2020 sale."""
    features = M.sale_features(jobs.load_staging_quarantine(spark, data_dir))
    return M.score_rating(_train_rating(spark, data_dir, features), features.where(F.col("year") == 2020))


def score_later_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of sales that only later deliveries hold, with the kept model; train only if there is none."""
    staged = jobs.load_staging_quarantine(spark, data_dir)
    model = load_model(spark, "rating-model", data_dir) or _train_rating(spark, data_dir, M.sale_features(staged))
    later = latest_versions(valid_corrections(spark, data_dir)).join(staged.select("invoice_id"), "invoice_id", "left_anti")
    return M.score_rating(model, M.sale_features(later))


def member_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled 2019 sales, keep the model, and score labelled 2020 sales."""
    labelled = M.member_labelled(M.sale_features(jobs.load_staging_quarantine(spark, data_dir)))
    model = _kept_model(spark, "member-model", data_dir, M.fit_member_model(labelled.where(F.col("year") == 2019)))
    return M.score_member(model, labelled.where(F.col("year") == 2020))


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = R.daily_sales_by_branch(
        jobs.star_columns(spark, data_dir, "date", "branch_code", "city", "quantity", "total")
    )
    return M.forecast_daily_sales(daily, "2020-12-01", "2020-12-31")


def branch_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cluster_branches(
        M.branch_mix(jobs.star_columns(spark, data_dir, "branch_code", "city", "product_line", "total"))
    )
