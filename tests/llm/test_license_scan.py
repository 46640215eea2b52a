"""The licence report against a plain reading of its rules, and signatures on real licence texts."""

import random
import re

import pytest

from ludex.llm import queries
from ludex.llm.license_rules import CONFIDENCE, RULES
from ludex.llm.license_scan import PHRASES, find_licenses, signature

RULE_LINES = [line.split(maxsplit=3) for line in RULES.splitlines() if line]


def labels(text: str) -> list[str]:
    return sorted({m[0] for m in find_licenses(text.encode().lower().decode("latin-1"))})


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("Released under the MIT License.", ["mit"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("the GNU Lesser General\n * Public License v2.1", ["lgpl-2.1"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa-4.0"]),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("# SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("Tous droits réservés", ["reserved"]),
        ("under either of the MIT license or the Mozilla Public License 2.0", ["mit", "mpl-2.0"]),
        ("Das kommt mit der Lizenz; a committed smith", []),
        ("She was licensed to drive, and the public general left.", []),
    ],
)
def test_known_notices(text, expected):
    assert labels(text) == expected


def test_every_rule_can_match_and_needs_its_keyword():
    assert len(RULE_LINES) > 200
    for label, kind, keyword, pattern in RULE_LINES:
        assert kind in CONFIDENCE and "," not in label
        assert all(keyword in part for part in re.split(r"\|(?![^(]*\))", pattern)), pattern
        signature(pattern)


def test_report_equals_a_plain_search(spark, tmp_path):
    draw = random.Random(8)
    parts = ["cc", "by", "CC-BY", "General", "public", "License", "all rights reserved.", "All  Rights\nReserved", "é", "ccé by", "word", "a_b", "\x7f", "x9", "—"]
    texts = [None, "", "  \n", "cc by" * 40_000] + [draw.choice([" ", "", ", "]).join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(300)]
    rows = [(k, t, "clash", 1.0) for k, t in enumerate(texts)] + [(7, texts[7], "clash", 1.0), (None, "cc by", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, labels string, score double").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_licenses(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] if r.doc_id is not None else "cc by"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places] or [None]
        base = ",".join(sorted({label for _, label in places}))
        assert tuple(r)[1:6] == (len(words), len(places), at[0] if at == [None] else min(at), at[0] if at == [None] else max(at), base)
        assert set(filter(None, base.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_licenses(spark, str(tmp_path)).count() == 0
