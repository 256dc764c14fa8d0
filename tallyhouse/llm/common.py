"""Helpers the training-data operators share: saved intermediate tables, bounded samples, fitting a logistic model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.session import saved, scratch_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def bounded_side(df: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``df``, a saved table of ids, marked for broadcast if it has at most ``most`` rows; beyond that joins shuffle."""
    return F.broadcast(df) if df.count() <= most else df


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each repeated doc_id, chosen by a hash of the text; rows without doc_id all stay."""
    repeated = saved(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    ids = bounded_side(repeated)
    chosen = F.min_by(F.struct(*docs.columns), F.coalesce(F.xxhash64("text"), F.lit(0))).alias("_row")
    once = saved(docs.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(chosen).select("_row.*"), "once")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sample_by_label(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` documents of each label, chosen by a hash of the id: (doc_id, text, label).

    ``labels`` has the columns doc_id and label.  Every label is in the sample,
    so its size grows with the number of labels.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "label")
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= per_label)
        .drop("_rank")
    )
    return docs.join(bounded_side(saved(picked, "picked")), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1.0, weight: np.ndarray | None = None) -> np.ndarray:
    """Coefficients (the last one is the intercept) of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    ridge = np.full(x.shape[1], l2)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (weight * (p - y)) + ridge * w
        hess = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hess, grad)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))
