"""Language, quality, toxicity and language-model scores: held-out accuracy on the given tables, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.common import sample_by_label
from tallyhouse.llm.language import UNDETERMINED, predict_language, train_language_model
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.queries import document_languages, document_quality, document_toxicity
from tallyhouse.llm.toxicity import (
    fit_toxicity, kernel, length_norm, passage_scores, passage_text, score_toxicity, split_words, subsequences, text_scores, train_toxicity_model,
)

ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
ODD = [(1, None, None, None, None, 0.5), (2, "", "en", "a", 0, None), (3, "12 34 !!", "en", None, 8, None), (3, "12 34 !!", "en", None, 8, None), (None, "word " * 50_000, "en", "a", 1, None)]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, ODD_SCHEMA)


def held_out_pairs(spark, tables, scored, label, column):
    truth = spark.read.parquet(f"{tables}/{label}.parquet").select("doc_id", F.col(column).alias("truth"))
    return scored.where("held_out").join(truth.where("truth IS NOT NULL"), "doc_id").toPandas()


def test_every_label_is_sampled_in_full(spark):
    docs = spark.range(26_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 40).alias("label"))
    sizes = sample_by_label(docs, labels, 600).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in sizes} == dict.fromkeys(range(40), 600)


def test_languages_of_unseen_documents(spark, tables):
    pairs = held_out_pairs(spark, tables, document_languages(spark, tables), "documents", "lang")
    assert (pairs["lang_pred"] == pairs["truth"]).mean() > 0.98
    assert pairs["score"].between(0, 1).all()


def test_quality_of_unseen_documents(spark, tables):
    pairs = held_out_pairs(spark, tables, document_quality(spark, tables), "labels", "quality")
    assert (pairs["predicted"] == pairs["truth"]).mean() > 0.97


def test_toxicity_of_unseen_documents(spark, tables):
    pairs = held_out_pairs(spark, tables, document_toxicity(spark, tables), "labels", "toxic")
    toxic, clean = pairs[pairs["truth"] == 1]["score"].to_numpy(), pairs[pairs["truth"] == 0]["score"].to_numpy()
    assert (toxic[:, None] > clean[None]).mean() > 0.8
    assert (clean >= 0.7).mean() < 0.03
    assert (toxic >= 0.7).sum() >= 15  # of 18


def test_odd_rows_get_defined_results(spark, odd, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train_language_model(docs.limit(200), 30)
    rows = predict_language(odd, model).select("doc_id", "language.*").collect()
    assert len(rows) == len(ODD)
    assert all((r["lang_pred"], r["score"]) == (UNDETERMINED, 0.0) for r in rows if r["doc_id"] in (1, 2, 3))
    signs = spark.createDataFrame([("12 ½ ² ① Ⅷ _ !",), ("½ a",)], "text string")
    assert [r["language"]["lang_pred"] == UNDETERMINED for r in predict_language(signs, model).collect()] == [True, False]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["q"] for r in score_quality(odd, train_quality_model(odd, labels), "q").collect()} == {1.0}
    assert {r["t"] for r in score_toxicity(odd, train_toxicity_model(odd, labels), "t").collect()} == {0.0}
    assert score_toxicity(odd.limit(0), None, "t").count() == 0


def test_kernel_tolerates_gaps_and_inserted_characters():
    # Made-up insult spellings.
    close, far = kernel(["idxiot", "idiiot"], ["idiot"]).min(), kernel(["edition", "table"], ["idiot"]).max()
    assert close > 0.5 > far
    assert words_of("I-D.I0OT, a b c d") == ["idiot", "abcd"] and words_of("you f**k. No") == ["you", "fk", "no"]
    assert "".join(words_of("x" * 100)) == "x" * 100


def words_of(text):
    words = split_words([text])
    return [passage_text(words, k, 1) for k in range(len(words.start))]


def test_insults_of_two_ordinary_words_are_learned():
    # Made up: harmful texts hold both words side by side, harmless ones hold them apart.
    r = np.random.default_rng(4)
    usual = ["".join(r.choice(list("abdeghilnorstu"), 5)) for _ in range(60)]

    def text(toxic):
        words = list(r.choice(usual, 40))
        words[9:9], words[25:25] = (["get", "lost"], []) if toxic else (["get"], ["lost"])
        return " ".join(words[:20]) + ". " + " ".join(words[20:]) + "."

    label = np.arange(240) % 2
    model = fit_toxicity(label, [text(k) for k in label], np.ones(240))
    scores = text_scores([text(k) for k in label] + [None, "", "12 !"], model)
    assert ((scores[:240] > 0.5) == label).mean() > 0.95 and (scores[240:] < 0.5).all()


def test_running_sums_equal_the_machine_on_each_passage():
    weights = np.random.default_rng(1).standard_normal(1 << 16).astype(np.float32)
    words = split_words(["One two. Three", None, "four five six"])
    scores, length = passage_scores(words, weights, 0.5)
    for k, (score, n) in enumerate(zip(scores, length)):
        inside = [m for m in (1, 2) if k + m <= len(scores) and words.sentence[k] == words.sentence[k + m - 1]]
        plain = {}
        for m in inside:
            _, feature, value = subsequences([passage_text(words, k, m)])
            plain[m] = value @ weights[feature] + 0.5
        assert score == pytest.approx(max(plain.values()), abs=1e-4) and plain[n] == max(plain.values())


def test_kernel_equals_the_sum_over_all_triples():
    from itertools import combinations

    def triples(word):
        word, out = f" {word} ", {}
        for i, j, k in combinations(range(len(word)), 3):
            if j - i <= 3 and k - j <= 3:
                key = word[i] + word[j] + word[k]
                out[key] = out.get(key, 0) + 0.6 ** (k - i - 2)
        return out

    def dot(a, b):
        return sum(v * b.get(t, 0) for t, v in a.items())

    a, b = triples("banana"), triples("bandana")
    assert kernel(["banana"], ["bandana"])[0, 0] == pytest.approx(dot(a, b) / np.prod(length_norm(np.array([8, 9]))), abs=1e-3)
