"""Cleaning and mixing a document corpus for language-model training, in five stages.

Each stage takes (spark, docs, sf_dir), with the documents that its
predecessor kept, and returns those it keeps itself.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import free_name, one_row_per_id, read_table, saved
from tallyhouse.llm.leaks import without_leaks
from tallyhouse.llm.mixing import training_mix
from tallyhouse.llm.neardup import near_duplicates
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents at least as likely worth keeping as not."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "score")
    return score_quality(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not clearly toxic."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "score")
    return score_toxicity(docs, model, score).where(F.col(score) < 0.7).drop(score)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates (five-word shingles); one row of each doc_id."""
    docs = one_row_per_id(docs)
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, sources mixed to their target weights; one row for each pass over a document."""
    return training_mix(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, saving what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
