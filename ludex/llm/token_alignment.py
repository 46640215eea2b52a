"""How the tokens of two tokenizers line up over the same texts.

Both cut a text into byte ranges. Where a token of each ends at the same byte, the ranges up to
there cover the same text, so common ends cut the tokens into groups. Each needs one look into
the longer list of ends: an exponential search from where the token should lie, then a binary
one. Tokens of one group are linked, and links counted over all documents show which token of one
vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.intermediate import saved
from ludex.llm.words import as_strings, blocks

# Links are counted in blocks of documents of about so many tokens, each with one list of its pairs.
BLOCK_TOKENS = 500_000
# Groups with more pairs than this are counted by distinct tokens instead of one by one.
_LARGE_GROUP = 4096

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LINKS = "block long, pairs array<long>, documents array<long>, rows array<long>, bounds array<long>, places array<int>, times array<long>"


def read_vocabulary(path: str | None = None) -> bytes:
    """A byte-level BPE file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_bytes()


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def _byte_level(vocabulary: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a vocabulary whose ids are in merging order, and the bytes of each token."""
    letters = _byte_letters()
    ids = json.loads(vocabulary)["model"]["vocab"]
    ranks = {bytes(letters[c] for c in token): k for token, k in ids.items() if all(c in letters for c in token)}
    table = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        table[k] = token
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}), table


@cache
def _piece_level(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = []
    for k in range(processor.get_piece_size()):
        piece = processor.id_to_piece(k)
        table.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(k) else piece.replace("▁", " ").encode())
    return processor, table


@cache
def _marked(tokens: int) -> list[str]:
    """Every token id followed by a comma, a bar and a semicolon."""
    return [f"{k}{mark}" for k in range(tokens) for mark in ",|;"]


def common_ends(a: np.ndarray, b: np.ndarray, guesses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two rising lists hold the same values: positions in each, by galloping.

    `guesses` says for each value of the shorter list `a` near which position of `b` to begin.
    """
    low, high = guesses.copy(), guesses.copy()  # b[low - 1] < a <= b[high], ends included
    step, up = 1, np.flatnonzero(b[guesses] < a)
    while len(up):
        low[up] = high[up] + 1
        high[up] = np.minimum(high[up] + step, len(b))
        step, up = 2 * step, up[(high[up] < len(b)) & (b[np.minimum(high[up], len(b) - 1)] < a[up])]
    step, down = 1, np.flatnonzero((low > 0) & (b[np.maximum(low - 1, 0)] >= a))
    while len(down):
        high[down] = low[down] - 1
        low[down] = np.maximum(low[down] - step, 0)
        step, down = 2 * step, down[(low[down] > 0) & (b[np.maximum(low[down] - 1, 0)] >= a[down])]
    while len(wide := np.flatnonzero(low < high)):
        middle = (low[wide] + high[wide]) >> 1
        before = b[middle] < a[wide]
        low[wide[before]] = middle[before] + 1
        high[wide[~before]] = middle[~before]
    found = np.flatnonzero((low < len(b)) & (b[np.minimum(low, len(b) - 1)] == a))
    return found, low[found]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where those of each list begin (and the last one's end)."""
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int32, bounds[-1]), bounds


def _group_ends(first: np.ndarray, second: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The last token of each group in both lists; the texts of a block lie end to end."""
    shorter = int(len(second) < len(first))
    lists, (own, other) = (first, second), (bounds[shorter], bounds[1 - shorter])
    # A token should lie as far into its text in one list as in the other.
    share = np.diff(other) / np.maximum(np.diff(own), 1)
    text = np.repeat(np.arange(len(share)), np.diff(own))
    guesses = (other[text] + (np.arange(len(text)) - own[text]) * share[text]).astype(np.int64)
    found = common_ends(lists[shorter], lists[1 - shorter], guesses)
    return [found[shorter], found[1 - shorter]]


def _pairs(ids: list[np.ndarray], sizes: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, token pair and number of every link of the groups, large groups by distinct tokens."""
    p, q = (s.astype(np.int64) for s in sizes)
    starts = [np.cumsum(s) - s for s in (p, q)]
    small = p * q <= _LARGE_GROUP
    n = np.where(small, p * q, 0)
    group = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(group)) - (np.cumsum(n) - n)[group]
    a, b = ids[0][starts[0][group] + place // q[group]], ids[1][starts[1][group] + place % q[group]]
    found = [(text[group], a.astype(np.int64) << 32 | b, np.ones(len(group), np.int64))]
    for g in np.flatnonzero(~small):
        (a, m), (b, n) = (np.unique(i[s[g] : s[g] + z[g]], return_counts=True) for i, s, z in zip(ids, starts, (p, q), strict=True))
        pairs = (a.astype(np.int64)[:, None] << 32 | b).ravel()
        found.append((np.full(len(pairs), text[g]), pairs, np.outer(m, n).ravel()))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _written(ids: list[np.ndarray], sizes: list[np.ndarray], bounds: np.ndarray, marked: list[str]) -> list[str]:
    """The groups of each text, whose tokens of both kinds begin at `bounds` when counted together."""
    ends = [np.cumsum(s) for s in sizes]
    tokens = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    of_first = np.repeat(ends[1] - sizes[1], sizes[0]) + np.arange(len(ids[0]))
    of_second = np.repeat(ends[0], sizes[1]) + np.arange(len(ids[1]))
    tokens[of_first], tokens[of_second] = ids[0], ids[1]
    tokens *= 3
    tokens[of_first[ends[0] - 1]] += 1
    tokens[of_second[ends[1] - 1]] += 2
    pieces = [marked[t] for t in tokens.tolist()]
    return ["".join(pieces[a:b])[:-1] for a, b in pairwise(bounds.tolist())]


def _link_block(number: int, held: list[tuple[np.ndarray, ...]]) -> list[pa.Array]:
    """The distinct token pairs of some documents, how many of them hold each, and the pairs of
    each document by their place in that list."""
    rows, text, pairs, times = (np.concatenate(x) for x in zip(*held, strict=True))
    distinct, place = np.unique(pairs, return_inverse=True)
    # One entry for each document and pair.
    key = text * len(distinct) + place
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    if len(starts):
        text, place, times = key[starts] // len(distinct), key[starts] % len(distinct), np.add.reduceat(times[order], starts)
    documents = np.bincount(place, minlength=len(distinct))
    columns = [distinct, documents, rows, np.searchsorted(text, np.arange(len(rows) + 1)), place.astype(np.int32), times]
    return [pa.array([number]), *(pa.array([c]) for c in columns)]


def _aligner(vocabulary: bytes, model: bytes, block_tokens: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents with their groups and, in rows without these, blocks of links."""
        (encoder, first_bytes), (processor, second_bytes) = _byte_level(vocabulary), _piece_level(model)
        lengths = [np.array([len(t) for t in table]) for table in (first_bytes, second_bytes)]
        marked = _marked(max(map(len, lengths)))
        names = ["row", "id", "n_first", "n_second", "n_groups", "groups", *(c.split()[0] for c in _LINKS.split(", "))]
        kinds = [pa.int64(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.int32()), pa.list_(pa.int64())]
        number, held, tokens, texts_held = TaskContext.get().partitionId() << 32, [], 0, 0
        id_kind = pa.null()

        def links() -> pa.RecordBatch:
            none = [pa.nulls(1, kind) for kind in (pa.int64(), id_kind, *[pa.int64()] * 3, pa.string())]
            return pa.record_batch([*none, *_link_block(number, held)], names=names)

        for batch in batches:
            column, id_kind = as_strings(batch.column("text")), batch.column("id").type
            for begin, end in blocks(column):
                texts = column.slice(begin, end - begin).to_pylist()
                first = [encoder.encode_ordinary(f" {t}") if t else [] for t in texts]
                second = processor.encode(texts, num_threads=1)
                for k, text in enumerate(texts):
                    whole = f" {text}".encode()
                    if not text or b"".join([first_bytes[t] for t in first[k]]) != whole or b"".join([second_bytes[t] for t in second[k]]) != whole:
                        first[k] = second[k] = []
                (first, starts), (second, other_starts) = _flat(first), _flat(second)
                last = [np.empty(0, np.int64)] * 2
                if len(first):
                    last = _group_ends(np.cumsum(lengths[0][first]), np.cumsum(lengths[1][second]), (starts, other_starts))
                # A text ends with a group, so the groups of each text are those up to its last token.
                groups = np.searchsorted(last[0], starts - 1, side="right")
                sizes = [np.diff(x, prepend=-1) for x in last]
                rows, ids = (batch.column(c).slice(begin, end - begin) for c in ("row", "id"))
                written = _written([first, second], sizes, starts + other_starts, marked)
                counts = [pa.array(np.diff(x)) for x in (starts, other_starts, groups)]
                yield pa.record_batch([rows, ids, *counts, pa.array(written, pa.string()), *(pa.nulls(len(texts), kind) for kind in kinds)], names=names)

                found = _pairs([first, second], sizes, np.repeat(np.arange(len(texts)), np.diff(groups)))
                held.append((rows.to_numpy(), found[0] + texts_held, *found[1:]))
                texts_held, tokens = texts_held + len(texts), tokens + len(found[0])
                if tokens >= block_tokens:
                    yield links()
                    number, held, tokens, texts_held = number + 1, [], 0, 0
        if held:
            yield links()

    return align


@dataclass
class Alignment:
    """Aligned documents, and their links in blocks for count_links()."""

    documents: DataFrame
    links: DataFrame


def align_tokens(
    docs: DataFrame, vocabulary: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS
) -> Alignment:
    """One row for each document: row (a number of its own), its id, n_first and n_second (its tokens
    by a byte-level vocabulary and by a SentencePiece model), n_groups, and groups as text: first
    ids, a bar and second ids, with semicolons between groups ('1,2|3;4|5,6').

    A text is encoded with one space before it, and special tokens written in it are plain text.
    Null and empty texts have no tokens and an empty `groups`, and so have texts that a tokenizer
    does not keep byte for byte. Repeated rows and rows without an id are aligned like any other.
    Other columns are ignored. The result is written once, so the row numbers stay the same.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"row long, id {docs.schema[id_col].dataType.simpleString()}, n_first long, n_second long, n_groups long, groups string, {_LINKS}"
    found = saved(rows.mapInArrow(_aligner(vocabulary, model, block_tokens), schema))
    documents = found.where("block IS NULL").select("row", F.col("id").alias(id_col), "n_first", "n_second", "n_groups", "groups")
    return Alignment(documents, found.where("block IS NOT NULL").select(*(c.split()[0] for c in _LINKS.split(", "))))


def _summed(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """The links of each document of a block, given how many documents hold each of its pairs."""
    count, best = np.zeros((2, len(pairs)), np.int64)
    place = pairs.column("place").to_numpy()
    count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    rows, bounds, places, times = (block.column(c).combine_chunks().flatten().to_numpy() for c in ("rows", "bounds", "places", "times"))
    sums = [np.append(0, np.cumsum(x)) for x in (times, times * best[places], times * count[places])]
    return pa.table([rows, *(s[bounds[1:]] - s[bounds[:-1]] for s in sums)], names=["row", "n_links", "n_best", "count_sum"])


def count_links(aligned: Alignment) -> DataFrame:
    """Columns row, n_links, n_best and count_sum for each aligned document.

    Every token of a group is linked with all of the other tokenizer's in it. A pair of token ids
    counts once for each document that holds it linked, repeated rows included. n_best are the
    links whose pair has the highest count of all with its first token, ties included, and
    count_sum adds up the counts of all links. Documents without tokens have zeros.

    Documents are taken in blocks, so a common pair is sent once for each block and not once for
    each document.
    """
    links = aligned.links
    pairs = links.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held")).select("block", "place", F.col("held.pairs").alias("pair"), "held.documents")
    counts = saved(pairs.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn("first", F.shiftright("pair", 32)))
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    counts = saved(counts.join(highest, "first").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best")))
    found = pairs.join(counts, "pair").select(F.col("block").alias("of"), "place", "count", "best")
    documents = links.drop("pairs", "documents").groupBy("block")
    return documents.cogroup(found.groupBy("of")).applyInArrow(_summed, "row long, n_links long, n_best long, count_sum long")
