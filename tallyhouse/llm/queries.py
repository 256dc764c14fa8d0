"""The training-data operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import load_vocabulary, token_codec
from tallyhouse.llm.common import held_out, read_table
from tallyhouse.llm.language import predict_language, train_language_model
from tallyhouse.llm.leaks import find_leaks
from tallyhouse.llm.mixing import mix_sources, training_order
from tallyhouse.llm.neardup import near_duplicates
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.resample import importance_resample
from tallyhouse.llm.search import top_k
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.llm.warc import RECORD, plan_revisits, read_archives, write_archives
from tallyhouse.session import saved, scratch_path

TOXIC_FROM = 0.7


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in training documents: doc_id, item_id, score, question_overlap, answer_overlap."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document: doc_id, held_out, lang_pred, score."""
    docs = _documents(spark, data_dir)
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    folder = scratch_path(spark, "archives")
    write_archives(plan_revisits(read_table(spark, data_dir, "pages")), folder)

    def page(record: str) -> F.Column:
        return F.substring(record, len(RECORD) + 1, 20).cast("long")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the mix uses each document: doc_id, size, source_size, target, taken, first_at, second_at.

    What is taken of a document, and when, is read from the sorted training order.
    """
    docs = _documents(spark, data_dir).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "source")
    docs = saved(docs, "numbered")  # saved, so that the numbers stay
    mixed = saved(mix_sources(docs, key="row"), "mixed")
    order = saved(training_order(docs.select("row"), mixed, "row"), "training-order")
    at = [F.min(F.when(F.col("pass") == n, F.col("position"))).alias(name) for n, name in ((1, "first_at"), (2, "second_at"))]
    read = order.groupBy("row").agg(F.sum("words").alias("taken"), *at)
    used = mixed.select("row", "size", "source_size", "target").join(read, "row", "left")
    return docs.select("row", "doc_id").join(used, "row").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_at", "second_at"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document: doc_id, held_out, score, predicted; held-out labels are not learned from."""
    docs, labels = _documents(spark, data_dir), read_table(spark, data_dir, "labels")
    model = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_quality(docs.select("doc_id", "text", "source", "lang"), model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups by four-word shingles: doc_id, n_shingles, component_id, kept."""
    return near_duplicates(_documents(spark, data_dir), k=4)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document: doc_id, held_out, score, predicted; held-out labels are not learned from."""
    docs, labels = _documents(spark, data_dir), read_table(spark, data_dir, "labels")
    model = train_toxicity_model(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector: query_id, rank, vec_id, score."""
    return top_k(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark by single words: doc_id, n_features, weight, score, rank."""
    return importance_resample(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), runs=1, seed=2024)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Each document encoded and decoded again: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``vocabulary`` is a file of tokens and ranks; by default the multilingual
    one in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encode, decode = token_codec(spark, load_vocabulary(path))
    return _documents(spark, data_dir).select("doc_id", encode(F.col("text")).alias("ids")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )
