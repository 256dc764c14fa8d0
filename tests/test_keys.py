import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.keys import (
    ConstraintViolation,
    conform_text,
    key_violations,
    orphan_rows,
    require_empty,
    surrogate_keys,
)


def test_surrogate_keys_match_a_brute_force_rank_for_any_partitioning(spark):
    rng = random.Random(7)
    keys = sorted({(rng.choice(["b", "a", "B", " a", "é", "z"]) * rng.randint(1, 3), rng.randint(0, 500))
                   for _ in range(3000)})
    expected = {k: i + 1 for i, k in enumerate(keys)}
    shuffled = keys[:]
    rng.shuffle(shuffled)
    for parts in (1, 3, 8):
        df = spark.createDataFrame(shuffled, "line string, price int").repartition(parts)
        got = {(r["line"], r["price"]): r["id"] for r in surrogate_keys(df, "id", ["line", "price"], 5).collect()}
        assert got == expected


def test_surrogate_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert surrogate_keys(df, "id", ["k"]).count() == 0


def test_key_violations_primary_and_unique(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    primary = {r["k"]: r["rows"] for r in key_violations(df, ["k"]).collect()}
    assert primary == {"a": 2, None: 2}
    unique = {r["k"]: r["rows"] for r in key_violations(df, ["k"], primary=False).collect()}
    assert unique == {"a": 2}


def test_orphan_rows_ignore_null_keys(spark):
    child = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z"), (3, "w")], "id int, v string")
    parent = spark.createDataFrame([(1,), (3,)], "id int")
    assert [r["v"] for r in orphan_rows(child, parent, "id").collect()] == ["y"]
    with pytest.raises(ConstraintViolation):
        require_empty(orphan_rows(child, parent, "id"), "foreign key")


def test_conform_text_fails_rather_than_cuts(spark):
    df = spark.createDataFrame([("A",), ("AB",)], "b string")
    assert df.where(F.col("b") == "A").select(conform_text("b", "branch", 1)).collect()[0][0] == "A"
    with pytest.raises(Exception, match="branch longer than 1"):
        df.select(conform_text(F.col("b"), "branch", 1)).collect()
