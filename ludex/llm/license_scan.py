"""Licences and rights that documents mention, by an ordered list of signatures.

A keyword automaton runs over each text once, and only signatures whose keyword occurs are
searched for. Where a match lies within one of a signature further up the list, it goes: the
'General Public License' inside a 'Lesser General Public License' is no licence of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.license_rules import CONFIDENCE, RULES
from ludex.llm.words import as_strings

# Phrases that are reported wherever their words follow each other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_CONFIDENCE = 0.5

# Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
_WORD = r"[0-9a-z\x80-\xff]"
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_PLACE = pa.struct([("label", pa.string()), ("word", pa.int64())])
_MATCH = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64())])


def signature(pattern: str) -> re.Pattern[str]:
    """A pattern in which a space stands for whatever parts two words, matched at whole words."""
    gap = f"(?:{_WORD.replace('[', '[^')}+)"
    return re.compile(f"(?<!{_WORD})(?:{pattern.replace(' ', gap)})(?!{_WORD})", re.DOTALL)


@cache
def _rules() -> tuple[ahocorasick.Automaton, list[tuple[str, float, re.Pattern[str]]]]:
    """The automaton of keywords, each with the numbers of its rules, and the rules in order."""
    rules, numbers, automaton = [], defaultdict(list), ahocorasick.Automaton()
    for line in filter(None, RULES.splitlines()):
        label, kind, keyword, pattern = line.split(maxsplit=3)
        numbers[keyword].append(len(rules))
        rules.append((label, CONFIDENCE[kind], signature(pattern)))
    for keyword, own in numbers.items():
        automaton.add_word(keyword, tuple(own))
    automaton.make_automaton()
    return automaton, rules


class _Kept:
    """Intervals of which none lies within another, in order, to tell whether one holds a new one."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Add an interval unless one of those before holds it."""
        at = bisect_right(self.starts, start)
        if at and self.ends[at - 1] >= end:
            return False
        first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[first:last], self.ends[first:last] = [start], [end]
        return True


def find_licenses(text: str) -> list[tuple[str, int, int, float]]:
    """Label, start, end and confidence of every match that none further up the list holds.

    `text` has one character for each byte, in lower case.
    """
    automaton, rules = _rules()
    wanted = {own for _, own in automaton.iter(text)}
    kept, found = _Kept(), []
    for number in sorted(k for own in wanted for k in own):
        label, confidence, pattern = rules[number]
        found += [(label, *m.span(), confidence) for m in pattern.finditer(text) if kept.add(*m.span())]
    return sorted(found, key=lambda m: m[1:3])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = [(label, phrase.split()[0], signature(phrase)) for phrase, label in PHRASES.items()]
    for batch in batches:
        words, places, matches = [], [], []
        for value in as_strings(batch.column("text")):
            raw = value.as_py().encode()
            letters = np.frombuffer(raw, np.uint8)
            word = _IS_WORD[letters]
            begins = word.copy()
            begins[1:] &= ~word[:-1]
            words.append(int(np.count_nonzero(begins)))
            text = raw.lower().decode("latin-1")
            stated = [(label, m.start()) for label, first, pattern in phrases if first in text for m in pattern.finditer(text)]
            found = find_licenses(text)
            if stated:
                starts = np.flatnonzero(begins)
                stated = [{"label": label, "word": int(np.searchsorted(starts, at))} for label, at in sorted(stated, key=lambda s: s[1])]
            if found:
                # Characters begin at all bytes that don't continue one.
                characters = np.append(0, np.cumsum(letters & 0xC0 != 0x80))
                found = [{"label": n, "start": int(characters[a]), "end": int(characters[b]), "confidence": c} for n, a, b, c in found]
            places.append(stated)
            matches.append(found)
        columns = [batch.column("id"), pa.array(words, pa.int64()), pa.array(places, pa.list_(_PLACE)), pa.array(matches, pa.list_(_MATCH))]
        yield pa.record_batch(columns, names=["id", "n_words", "places", "matches"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id, n_words, places, matches, labels and score.

    places are the fixed phrases, each with the number of its first word, counted from 0. matches
    are the signatures found, with their range in characters and how sure each is. labels are the
    distinct labels of both, sorted, and score is that of the surest one, from 0 (none) to 1.
    Null and empty texts have no words and no labels. Repeated rows and rows without an id are
    scanned like any other, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, places array<struct<label:string,word:bigint>>"
    found = rows.mapInArrow(_scan, f"{schema}, matches array<struct<label:string,start:bigint,end:bigint,confidence:double>>")
    stated = F.when(F.size("places") > 0, PHRASE_CONFIDENCE).otherwise(0.0)
    return found.select(
        F.col("id").alias(id_col), "n_words", "places", "matches",
        F.array_sort(F.array_union("places.label", "matches.label")).alias("labels"),
        F.greatest(stated, F.coalesce(F.array_max("matches.confidence"), F.lit(0.0))).alias("score"),
    )
