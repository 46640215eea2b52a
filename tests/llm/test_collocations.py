"""Collocations against a plain count of every phrase in invented texts."""

import random
import re
from collections import Counter

import pytest

from ludex.llm import queries
from ludex.llm.collocations import collocations


def expected(rows, min_count, top, longest=3):
    counts, found = {}, []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q)))]
            if longer and 2 * max(longer) >= a:
                continue
            score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def invented():
    draw = random.Random(11)
    words = ["New", "york", "CITY", "state", "of", "the", "art", "é", "naïve", " x", "中文", "a", "b", "c"]
    marks = [" ", "  ", "\t", " \t ", ". ", ",", "\n", "\r\n", "! "]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choices(marks, [30, 3, 2, 1, 2, 2, 1, 1, 1])[0] for _ in range(draw.randrange(1, 80)))) for _ in range(400)]
    rows += [("en", "new york city is new york city"), *[("en", "rare pair here")] * 12, ("fr", "one"), (None, None), ("en", ""), ("en", " \n."), ("de", "w " * 30_000)]
    return rows


@pytest.mark.parametrize("options", [{"shards": 4}, {"shards": 1}, {"shards": 3, "longest": 4, "min_count": 25}, {"longest": 2}])
def test_collocations_equal_a_plain_count(spark, options):
    rows = invented()
    table = spark.createDataFrame([(k, t, n, 3) for k, (n, t) in enumerate(rows)], "doc_id long, text string, lang string, n int")
    found = collocations(table, **{"min_count": 10, "top": 60} | options).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, options.get("min_count", 10), 60, options.get("longest", 3))


def test_counts_beyond_32_bits_are_multiplied_exactly(spark):
    a, left, right = 3_000_000_017, 4_000_000_007, 5_000_000_029
    row = spark.sql(f"SELECT CAST(1000000 AS DECIMAL(38, 0)) * a * a DIV (CAST(l AS DECIMAL(38, 0)) * r) AS s FROM VALUES ({a}L, {left}L, {right}L) AS t(a, l, r)")
    assert row.first().s == 1_000_000 * a * a // (left * right)


def test_report_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.phrase_collocations(spark, str(tmp_path)).count() == 0
