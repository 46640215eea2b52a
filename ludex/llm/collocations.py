"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in turn, again and again. Words are counted from
the start; a longer phrase is counted from the scan after both of its parts, without the last and
without the first word, have reached the threshold, until it reaches the threshold itself or has
been through one full cycle. Long phrases are thus counted while shorter ones still are.

Phrases are counted by hash, and arrays of fixed size say where one has reached the threshold. A
last scan spells and counts the phrases of these places. Phrases that share a place by chance cost
work there but change no result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.sources.intermediate import saved
from ludex.llm.words import as_strings, blocks, byte_ranges, digest_ranges, mix

MIN_COUNT = 10
LONGEST = 3
TOP = 2000
SHARDS = 2
UNKNOWN_LANGUAGE = "und"
_PLACE_BITS = 24
_NEVER = 255

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: between words, 2: ends a piece
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", *range(10, 14)]] = 2


class _Phrases:
    """The words and phrases of a block of texts."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        """`seeds` has a number for the language of each text."""
        raw, kind = _LOWER[raw], _KIND[raw]
        word = kind == 0
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1] | edge[1:-1]
        closes[:-1] &= ~word[1:] | edge[1:-1]
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.text = np.searchsorted(offsets, opens, side="right") - 1
        breaks = np.append(0, np.cumsum(kind == 2, dtype=np.int32))
        # Whether a word goes on to the next one.
        self.joined = np.append((self.text[1:] == self.text[:-1]) & (breaks[opens[1:]] == breaks[closes[:-1]]), False)
        self.words = digest_ranges(raw, opens, closes)
        self.seeds = seeds[self.text]
        # With one space left between words, each phrase is one range of bytes.
        kept = word.copy()
        kept[1:] |= word[:-1]
        place = np.append(0, np.cumsum(kept, dtype=np.int32))
        self.plain, self.opens, self.closes = np.where(word, raw, 32)[kept], place[opens], place[closes]

    def of_length(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the first words of all phrases and their hashes."""
        begins, hashes = np.arange(len(self.words)), mix(self.words ^ self.seeds)
        yield 1, begins, hashes
        for length in range(2, longest + 1):
            going_on = self.joined[begins + length - 2]
            begins, hashes = begins[going_on], hashes[going_on]
            hashes = mix(hashes * _BASE + self.words[begins + length - 1])
            yield length, begins, hashes

    def spelled(self, begins: np.ndarray, length: int) -> pa.Array:
        starts, ends = self.opens[begins], self.closes[begins + length - 1]
        offsets = np.append(0, np.cumsum(ends - starts, dtype=np.int64))
        places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(self.plain[places])).cast(pa.string())


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, _Phrases]]:
    """Languages, that of each text, and phrases of all blocks of texts."""
    for batch in batches:
        texts, languages = as_strings(batch.column("text")), batch.column("lang").dictionary_encode()
        seeds = [int.from_bytes(hashlib.blake2b(n.as_py().encode(), digest_size=8).digest()) for n in languages.dictionary]
        codes = languages.indices.to_numpy()
        for first, last in blocks(texts):
            raw, offsets = byte_ranges(texts, first, last)
            if len(raw):
                yield languages.dictionary, codes[first:last], _Phrases(raw, offsets, np.array(seeds, np.uint64)[codes[first:last]])


def _counter(step: int, shards: int, packed: list[bytes]):
    """Counts the phrases that are due in a scan. The arrays say for each length in which scan a
    phrase of each place reached the threshold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = [np.frombuffer(zlib.decompress(places), np.uint8) for places in packed]
        for _, _, phrases in _phrases(batches):
            before = None
            for length, begins, hashes in phrases.of_length(len(reached)):
                own = reached[length - 1][_places(hashes)]
                since = np.zeros(len(begins), np.int64)
                if before is not None:
                    since = np.maximum(before[begins], before[begins + 1]).astype(np.int64) + 1
                before = np.full(len(phrases.words) + 1, _NEVER, np.uint8)
                before[begins] = own
                due = (own == _NEVER) & (since <= step) & (step < since + shards)
                found, at, n = np.unique(hashes[due], return_index=True, return_counts=True)
                if len(found):
                    columns = [found.view(np.int64), np.full(len(found), length, np.int32), (since[due][at] + shards).astype(np.int32), n]
                    yield pa.record_batch([pa.array(c) for c in columns], names=["hash", "length", "until", "n"])

    return count


def _speller(packed: list[bytes]):
    """Spells and counts the phrases of all places that reached the threshold, and all words of each
    language as a phrase of length 0."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = [np.frombuffer(zlib.decompress(places), np.uint8) for places in packed]
        for languages, codes, phrases in _phrases(batches):
            codes = codes[phrases.text]
            total = np.bincount(codes, minlength=len(languages))
            yield pa.record_batch([languages, pa.array([""] * len(total)), pa.array(np.zeros(len(total), np.int32)), pa.array(total)], names=["lang", "phrase", "length", "n"])
            for length, begins, hashes in phrases.of_length(len(reached)):
                own = reached[length - 1][_places(hashes)] != _NEVER
                _, at, n = np.unique(hashes[own], return_index=True, return_counts=True)
                at = begins[own][at]
                if len(at):
                    columns = [languages.take(pa.array(codes[at])), phrases.spelled(at, length), pa.array(np.full(len(at), length, np.int32)), pa.array(n)]
                    yield pa.record_batch(columns, names=["lang", "phrase", "length", "n"])

    return spell


def frequent_phrases(texts: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """Columns lang, phrase, length and n: all phrases of up to `longest` words with at least
    `min_count` occurrences in texts with the columns lang and text, not null. A phrase of length 0
    has the number of all words of its language."""
    dealt = saved(texts.select("lang", "text", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")), "shard")
    reached = [np.full(1 << _PLACE_BITS, _NEVER, np.uint8) for _ in range(longest)]
    packed = [zlib.compress(places, 1) for places in reached]
    waiting, step, end = None, 0, shards
    while step < end:
        scanned = dealt.where(F.col("shard") == step % shards).select("lang", "text")
        found = scanned.mapInArrow(_counter(step, shards, packed), "hash long, length int, until int, n long")
        found = found if waiting is None else found.union(waiting)
        counts = found.groupBy("hash", "length").agg(F.max("until").alias("until"), F.sum("n").alias("n"))
        # What neither reached the threshold nor has more shards to come is done with.
        counts = saved(counts.where((F.col("n") >= min_count) | (F.col("until") > step + 1)))
        waiting = counts.where(F.col("n") < min_count).select("hash", "length", "until", "n")
        place = F.shiftrightunsigned("hash", 64 - _PLACE_BITS).cast("int")
        risen = counts.where(F.col("n") >= min_count).select("length", place.alias("place")).distinct().toArrow()
        lengths, places = (risen.column(c).to_numpy() for c in ("length", "place"))
        for length in np.unique(lengths):
            own = places[lengths == length]
            reached[length - 1][own[reached[length - 1][own] == _NEVER]] = step
            packed[length - 1] = zlib.compress(reached[length - 1], 1)
        if (lengths < longest).any():
            end = step + 1 + shards
        step += 1
    counts = dealt.select("lang", "text").mapInArrow(_speller(packed), "lang string, phrase string, length int, n long")
    return counts.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("length") == 0))


def _inner(phrase: Column, longest: int) -> Column:
    """All shorter phrases of at least two words inside a phrase."""
    words = F.split(phrase, " ")
    parts = [F.when(F.size(words) >= max(n + 1, k + n), F.array_join(F.slice(words, k + 1, n), " ")) for n in range(2, longest) for k in range(longest - n + 1)]
    return F.array_distinct(F.array_compact(F.array(*parts))) if parts else F.array().cast("array<string>")


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    longest: int = LONGEST,
    top: int = TOP,
    shards: int = SHARDS,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The strongest collocations of each language: lang, rank, phrase, a, l, r, n and score.

    Phrases have two to `longest` words within one piece of a text; pieces end at `.,;:!?` and at
    line breaks, and A-Z are lower-cased. a is how often a phrase occurs, at least `min_count`
    times, and l and r how often the two parts do into which its weakest cut splits it. The score
    of a cut is a * a / (l * r) in millionths, and the first of equally weak cuts counts. n are all
    words of the language. A phrase goes if half of its occurrences or more may stand in one
    longer phrase. Ranks go by score, then a, then phrase.

    A null language is taken as 'und', and null and empty texts have no words. Repeated rows count
    each time. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    frequent = saved(frequent_phrases(texts.where(F.length("text") > 0), min_count, longest, shards))
    candidates = frequent.where("length > 1").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - length)"))
    parts = cuts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    parts = parts.join(frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Products of counts may have more than 64 bits.
    score = F.expr("CAST(1000000 AS DECIMAL(38, 0)) * a * a DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    weakest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = candidates.where("length > 2").select("lang", F.explode(_inner(F.col("phrase"), longest)).alias("phrase"), "a")
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = weakest.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (2 * F.col("longer") < F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = frequent.where("length = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
