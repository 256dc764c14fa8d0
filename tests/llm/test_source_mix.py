"""The mix of a folder's documents is read from the sorted training order."""

from tallyhouse.llm import queries


def test_the_plan_of_a_mix_comes_from_the_sorted_documents(spark, tmp_path, monkeypatch):
    # Texts made up for this test; document 5 has no words and is never read.
    rows = [(i, "word " * (i % 5), "web" if i % 3 else "books") for i in range(1, 41)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    orders, training_order = [], queries.training_order
    monkeypatch.setattr(queries, "training_order", lambda *args: orders.append(training_order(*args)) or orders[-1])
    mix = {r["doc_id"]: r for r in queries.source_mix(spark, str(tmp_path)).collect()}
    passes = orders[0].collect()
    assert [r["position"] for r in passes] == sorted(r["position"] for r in passes)
    assert sum(r["words"] for r in passes) == sum(r["taken"] for r in mix.values()) > 0
    assert len(mix) == 40 and (mix[5]["size"], mix[5]["taken"], mix[5]["first_at"]) == (0, 0, None)
