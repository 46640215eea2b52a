"""Passages that repeat across documents, found with content-defined chunks.

A rolling gear hash over the last 16 bytes picks the white space at which a text is cut, about
one in four. Cuts depend on the words around them alone, so an insertion moves only the chunks
that it touches, and a passage is cut alike wherever it stands. What is compared is not a single
chunk, which may be a common phrase, but the run of chunks from each on that has 20 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.intermediate import saved
from ludex.llm.words import as_strings, blocks, byte_ranges, digest_ranges, mix

# Compared runs of chunks have at least this many words. With cuts every four words on average, a
# repeated passage of 50 words loses some eight at its ends.
MIN_WORDS = 20

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def _gear(raw: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: h = (h << 1) + gear[byte] over 16 bits, by doubling."""
    h = _GEAR[raw]
    for k in (1, 2, 4, 8):
        longer = h.copy()
        longer[k:] += h[:-k] << np.uint16(k)
        h = longer
    return h


def runs(texts: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end byte (in its text) and digest of the run of chunks from each chunk on of
    rows first to last. Chunks with too few words after them have none."""
    raw, offsets = byte_ranges(texts, first, last)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    cut = np.zeros(len(raw) + 1, bool)
    if len(raw):
        cut[:-1] = ((raw == 32) | (raw == 10)) & (_gear(raw) >> np.uint16(14) == 0)
        # There the hash would reach into the text before.
        cut[np.minimum(offsets[:-1, None] + np.arange(15), len(raw))] = False
    # Words end before a space or at the end of a text, so none reaches over an edge.
    ends = np.append(space, True)
    ends[offsets] = True
    ending = ~space & ends[1:]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    words = np.append(0, np.cumsum(ending))[edges]
    row = np.searchsorted(offsets, edges[:-1], side="right") - 1
    until = np.searchsorted(words, words[:-1] + MIN_WORDS)
    whole = (until < len(edges)) & (edges[np.minimum(until, len(edges) - 1)] <= offsets[row + 1])
    row, starts, ends = row[whole], edges[:-1][whole], edges[until[whole]]
    return row, starts - offsets[row], ends - offsets[row], digest_ranges(raw, starts, ends)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_strings(batch.column(1))
        for first, last in blocks(texts):
            row, start, end, digests = runs(texts, first, last)
            columns = [pa.array(digests.view(np.int64)), batch.column(0).take(pa.array(row + first)), pa.array(start), pa.array(end)]
            yield pa.record_batch(columns, names=["digest", "id", "start", "end"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        texts = as_strings(batch.column("text"))
        for k, starts in enumerate(batch.column("repeats")):
            text, spans = batch.column("text")[k].as_py(), []
            if starts.is_valid:
                _, begins, ends, _ = runs(texts, k, k + 1)
                again = np.isin(begins, starts.values.to_numpy())
                for begin, end in zip(begins[again].tolist(), ends[again].tolist(), strict=True):
                    if spans and begin <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], end)
                    else:
                        spans.append((begin, end))
                raw = text.encode()
                pieces = [raw[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(raw)], strict=True)]
                text = b"".join(pieces).decode() if spans else text
            kept.append(text)
            removed.append([{"start": a, "end": b} for a, b in spans])
        yield pa.record_batch(
            [batch.column("id"), pa.array(kept, pa.string()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["id", "text", "removed"],
        )


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id, text without passages that stand in an earlier one, and
    removed, the byte ranges that were taken out.

    A passage is a run of chunks with at least 20 words. It repeats another if their digests are
    equal; the one in the smallest id, and there the first, stays, and so does what overlaps it.
    Phrases of fewer words stay, however common. Null texts stay null, and empty ones empty. Ids are
    64-bit numbers; repeated rows with one id count as one document. Texts without an id stay
    whole and are not compared. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    passages = texts.where("id IS NOT NULL").mapInArrow(_runs, "digest long, id long, start long, end long")
    first = passages.groupBy("digest").agg(F.min(F.struct("id", "start", "end")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # A written table lets Spark split the join at passages that very many texts share.
    first = saved(first)
    again = passages.join(first, "digest").where("id > first.id OR (id = first.id AND start >= first.end)")
    repeats = again.groupBy("id").agg(F.collect_set("start").alias("repeats"))
    schema = "id long, text string, removed array<struct<start:bigint,end:bigint>>"
    kept = texts.join(repeats, "id", "left").mapInArrow(_without, schema)
    return kept.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "removed")
