"""Passages of evaluation sets inside training documents, found with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.intermediate import saved

WINDOW_WORDS = 10
# Hashes of so many distinct windows travel with a scan as one set. Larger benchmarks are searched
# for in blocks of this size.
BLOCK_WINDOWS = 200_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORDS = r"filter(split(coalesce({text}, ''), r'[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'), w -> w <> '')"

# The windows of `n` words in the array `ws` that satisfy `known`. Their hash ignores case beyond
# A-Z as well, so equal windows always have equal hashes, and the words decide. An array of one
# element passed through transform() names a value that is computed once and used often.
_WINDOWS = """transform(array(transform(ws, w -> xxhash64(lower(w)))), hs ->
  transform(
    filter(if(size(hs) < {n}, array(), sequence(0, size(hs) - {n})), k -> {known}),
    k -> struct(k AS position, {n} AS length, {hash} AS hash, transform(slice(ws, k + 1, {n}),
      w -> translate(w, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS words)))[0]"""


def _windows(n: int, hashes: list[int] | None = None) -> str:
    key = f"xxhash64({', '.join(f'hs[k + {i}]' for i in range(n))})"
    known = "true" if hashes is None else f"{key} IN ({', '.join(map(str, hashes)) or 'NULL'})"
    return _WINDOWS.format(n=n, hash=key, known=known)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_item_words: int = 1,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """One row for each document: its id, n_words, n_hit (words inside passages that are also in
    a benchmark item), items (the sorted ids of those items, as strings) and hits (position and
    length of each matching window, in words).

    A passage is a window of ten consecutive words, or a whole item of fewer words but no fewer
    than `min_item_words`. Null and empty texts have no words and match nothing; items without
    an id count for n_hit but are not listed. Repeated documents or items give the same result
    as single ones. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.selectExpr("item", f"{_WORDS.format(text='text')} AS ws").where(F.size("ws") >= max(1, min_item_words))
    short = items.where(F.size("ws") < WINDOW_WORDS).select(F.size("ws")).distinct().collect()
    lengths = sorted({WINDOW_WORDS, *(r[0] for r in short)})
    windows = None
    for n in lengths:
        part = items.where(F.size("ws") >= n if n == WINDOW_WORDS else F.size("ws") == n)
        part = part.selectExpr("item", f"explode({_windows(n)}) AS w").select("item", "w.length", "w.hash", "w.words")
        windows = part if windows is None else windows.union(part)
    windows = saved(windows.distinct())
    n_blocks = -(-windows.select("length", "hash").distinct().count() // block_windows) or 1

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sizes, scanned = None, None
    for block in range(n_blocks):
        hashes = windows.where(F.pmod("hash", F.lit(n_blocks)) == block).select("length", "hash").distinct().collect()
        found = ", ".join(_windows(n, [r.hash for r in hashes if r.length == n]) for n in lengths)
        scan = f"transform(array({_WORDS.format(text='text')}), ws -> struct(size(ws) AS n_words, concat({found}) AS windows))[0]"
        part = saved(texts.selectExpr("id", f"{scan} AS s").select("id", "s.n_words", "s.windows"))
        sizes = part.select("id", "n_words") if sizes is None else sizes
        part = part.where(F.size("windows") > 0).select("id", "windows")
        scanned = part if scanned is None else scanned.union(part)
    hits = (
        scanned.select("id", F.explode("windows").alias("w"))
        .select("id", "w.*")
        .join(windows, ["length", "hash", "words"])
        .groupBy("id")
        .agg(F.collect_set(F.struct("position", "length")).alias("hits"), F.array_sort(F.collect_set("item")).alias("items"))
    )
    inside = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["position"], h["position"] + h["length"] - 1))))
    return (
        sizes.join(hits, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n_words").cast("long").alias("n_words"),
            F.when(F.col("hits").isNull(), 0).otherwise(F.size(inside)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("hits", F.array().cast("array<struct<position:int,length:int>>")).alias("hits"),
        )
    )
