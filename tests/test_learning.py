"""Model quality on held-out data: the later year or month is scored, never trained on."""

import math

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import reports as R
from tallyhouse.plans import jobs, learning


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def test_rating_model_beats_the_mean(spark, mid_dir):
    staging = jobs.load_staging_quarantine(spark, mid_dir)
    mean_2019 = staging.where(F.year("date") == 2019).agg(F.avg(F.col("rating").cast("double"))).first()[0]
    scored = learning.rating_model(spark, mid_dir).join(staging.select("invoice_id", "rating"), "invoice_id")
    row = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_rating") - F.col("rating").cast("double"), 2))),
        F.sqrt(F.avg(F.pow(F.lit(mean_2019) - F.col("rating").cast("double"), 2))),
        F.count(F.lit(1)),
    ).first()
    assert row[2] == staging.where(F.year("date") == 2020).count()
    assert row[0] <= 0.95 * row[1]


def _auc(pairs):
    pairs = sorted(pairs)
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(pairs) if y == 1]
    n_pos, n_neg = len(pos), len(pairs) - len(pos)
    return (sum(pos) - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_member_propensity_auc(spark, mid_dir):
    staging = jobs.load_staging_quarantine(spark, mid_dir)
    labels = staging.where(F.col("customer_type").isin("Member", "Normal")).select(
        "invoice_id", (F.col("customer_type") == "Member").cast("int").alias("y"))
    scored = learning.member_propensity(spark, mid_dir).join(labels, "invoice_id")
    pairs = [(r["member_score"], r["y"]) for r in scored.collect()]
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert len(pairs) == labels.join(staging.where(F.year("date") == 2020).select("invoice_id"), "invoice_id").count()
    assert _auc(pairs) >= 0.60


def test_forecast_beats_the_recent_average(spark, mid_dir):
    daily = R.daily_sales_by_branch(jobs.star_view(spark, mid_dir))
    forecast = learning.daily_sales_forecast(spark, mid_dir)
    actual = daily.where(F.col("date") >= "2020-12-01").select(
        "branch_code", "city", "date", F.col("total_sales").cast("double").alias("actual"))
    nov = daily.where((F.col("date") >= "2020-11-01") & (F.col("date") < "2020-12-01")).groupBy(
        "branch_code", "city").agg((F.sum("total_sales").cast("double") / 30).alias("baseline"))
    rows = (forecast.join(actual, ["branch_code", "city", "date"], "left").join(nov, ["branch_code", "city"], "left")
            .select(F.coalesce("actual", F.lit(0.0)).alias("a"), "forecast",
                    F.coalesce("baseline", F.lit(0.0)).alias("b")).collect())
    assert len(rows) == forecast.select("branch_code", "city").distinct().count() * 31
    mae = sum(abs(r["a"] - r["forecast"]) for r in rows) / len(rows)
    base = sum(abs(r["a"] - r["b"]) for r in rows) / len(rows)
    assert not math.isnan(mae) and mae <= base


def test_branch_clusters_cover_every_branch(spark, small_dir):
    clusters = learning.branch_mix_clusters(spark, small_dir)
    branches = jobs.star_view(spark, small_dir).select("branch_code", "city").distinct().count()
    assert clusters.count() == branches
    assert clusters.select("cluster").distinct().count() <= 3
