"""Column functions and the distributed ordinal against plain Python."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludex.functions.parse import parse_integer
from ludex.functions.text import contains_like, fold_identity
from ludex.operators.ordering import ordinal, top_k


def like_model(name: str, text: str) -> bool:
    """SQL LIKE '%text%' without escape, folding only ASCII letters."""
    def fold(s):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)

    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in fold(text))
    return re.search(pattern, fold(name), re.DOTALL) is not None


NAMES = ["Arena Wars", "ARENA", "árena", "Rune_Quest", "R%n", "back\\slash", "two\nlines", "Ωmega", "  spaced ", ""]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.text(alphabet="aArRnN_%\\ á\nΩ", max_size=4))
def test_search_matches_like_semantics(spark, text):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = sorted(r.name for r in df.where(contains_like(F.col("name"), text)).collect())
    assert got == sorted(n for n in NAMES if like_model(n, text))


def test_parse_integer_accepts_what_a_form_would(spark):
    cases = {
        " 42 ": 42, "+5": 5, "-3": -3, "９": 9, "٣٤": 34, " 7　": 7, "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None, "1.5": None, "": None, "12abc": None, "1e3": None, "4111 1111": None, "1_000": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.n for r in df.select("s", parse_integer(F.col("s")).alias("n")).collect()}
    assert got == cases


def test_fold_identity(spark):
    df = spark.createDataFrame([("  Foo@X ",), ("\tfoo@x　",), ("ÄRGER",)], "s string")
    assert [r.f for r in df.select(fold_identity(F.col("s")).alias("f")).collect()] == ["foo@x", "foo@x", "ärger"]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10_000)), unique_by=lambda t: t[1], max_size=60))
def test_ordinal_is_the_position_in_the_order(spark, rows):
    df = spark.createDataFrame(rows, "v long, k long")
    got = sorted((r.rank, r.v, r.k) for r in ordinal(df, [F.col("v").desc(), F.col("k")]).collect())
    expected = [(i + 1, v, k) for i, (v, k) in enumerate(sorted(rows, key=lambda t: (-t[0], t[1])))]
    assert got == expected


def test_ordinal_on_a_hot_value(spark):
    # One value held by most rows: the range partitioner splits it by the tie-breaker.
    df = spark.range(0, 5000).select(F.when(F.col("id") < 4000, 1).otherwise(F.col("id")).alias("v"), F.col("id").alias("k"))
    ranked = ordinal(df, [F.col("v"), F.col("k")]).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 5001))
    assert [r.k for r in ranked[:4000]] == list(range(4000))


def test_top_k(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "v long, k long")
    got = [(r.rank, r.k) for r in top_k(df, [F.col("v").desc(), F.col("k")], 5).orderBy("rank").collect()]
    assert got == [(1, 6), (2, 13), (3, 20), (4, 27), (5, 34)]
