"""Documents with missing and repeated ids on their way through the corpus stages."""

from collections import Counter

import corpus_pipeline
from tallyhouse.llm.mixing import training_mix

DOCS = "doc_id long, text string, source string"


def test_rows_without_or_with_repeated_id_are_mixed_once_a_pass(spark):
    rows = [(None, "a b c", "s"), (None, "d e f", "s"), (7, "g h i", "s"), (7, "g h i", "s"), (8, "j k l", "s")]
    passes = training_mix(spark.createDataFrame(rows, DOCS), share=2.0).collect()
    assert Counter(r["text"] for r in passes) == {"a b c": 2, "d e f": 2, "g h i": 4, "j k l": 2}
    assert sum(r["words"] for r in passes) == 30


def test_one_row_of_each_id_is_kept(spark):
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (2, "d e f", "s"), (3, "a b c", "s"), (4, "a b c", "s"), (4, "x y z", "s"), (None, "q", "s"), (None, "q", "s")]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[1] == ids[2] == 1 and ids[3] == 0 and ids[4] <= 1 and ids[None] == 2
