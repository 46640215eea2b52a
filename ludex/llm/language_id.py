"""The language of a text, by averaged embeddings of its hashed subwords and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.words import as_strings, blocks, byte_ranges

UNDETERMINED = "und"
# About so many labelled texts, of at most so many characters, are collected for training: equal
# numbers of different texts for each language, or all that a rare one has.
SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARACTERS = 50_000

_BUCKETS = 1 << 15
_WIDTH = 12
_ORDERS = (2, 3, 4)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _subwords(raw: np.ndarray) -> list[np.ndarray]:
    """Hash buckets of the byte sequences of two to four bytes that begin at each byte."""
    padded = np.concatenate([raw, np.full(4, 32, np.uint8)]).astype(np.uint32)
    padded[(padded >= 65) & (padded <= 90)] += 32
    code, found = padded[: len(raw)], []
    for k in range(1, max(_ORDERS)):
        code = code * np.uint32(0x01000193) + padded[k : k + len(raw)]
        if k + 1 in _ORDERS:
            found.append(((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32))
    return found


@dataclass
class LanguageModel:
    """Scores of every bucket for each language, how sharp the softmax is, and the least score of
    an accepted text."""

    languages: list[str]
    scores: np.ndarray
    sharpness: float
    least: float


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang", epochs: int = 6, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit the model to a bounded sample of the labelled texts.

    Texts are chosen by a hash, so the sample is the same in every run. Each step takes a random
    passage of one text, so that short texts are learned as well. A tenth of the sample is held
    back: it sets the sharpness of the softmax and the least score of an accepted text, half of
    what all but one in a thousand of its right answers reach, so texts in two languages stay.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull() & (F.length(text_col) <= SAMPLE_CHARACTERS))
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label"))
    texts = {r.label: r.n for r in labelled.groupBy("label").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    share = F.create_map(*(F.lit(x) for label, n in texts.items() for x in (label, min(1.0, sample_documents / len(texts) / max(n, 1)))))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * F.coalesce(share[F.col("label")], F.lit(0.0)) if texts else F.lit(False)
    # Copies of a chosen text are all chosen, so they are dropped before they are collected.
    rows = sorted((t, n) for t, n in labelled.where(chosen).distinct().collect() if has_letter(t))
    languages = sorted({n for _, n in rows})
    if not languages:
        return LanguageModel([], np.zeros((_BUCKETS, 0), np.float32), 1.0, 0.0)
    random = np.random.default_rng(7)
    random.shuffle(rows)
    texts = [np.stack(_subwords(np.frombuffer(t.encode(), np.uint8))) for t, _ in rows]
    labels = np.array([languages.index(n) for _, n in rows])
    inner = random.uniform(-1 / _WIDTH, 1 / _WIDTH, (_BUCKETS, _WIDTH))
    outer = np.zeros((_WIDTH, len(languages)))
    held = len(rows) // 10

    def passage(text: np.ndarray) -> np.ndarray:
        size = int(min(text.shape[1], random.integers(12, 400)))
        start = random.integers(0, text.shape[1] - size + 1)
        return text[:, start : start + size].ravel()

    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        for k in random.permutation(np.arange(held, len(rows))):
            ids = passage(texts[k])
            mean = inner[ids].mean(0)
            error = -_softmax(mean @ outer)
            error[labels[k]] += 1
            step = rate * (outer @ error)
            outer += rate * np.outer(mean, error)
            np.add.at(inner, ids, step * (20 / len(ids)))
    scores = (inner @ outer).astype(np.float32)
    if not held:
        return LanguageModel(languages, scores, 1.0, 0.0)
    logits = np.array([scores[t.ravel()].mean(0) for t in texts[:held]])
    right = labels[:held]

    def loss(sharpness: float) -> float:
        return -np.log(_softmax(logits * sharpness)[np.arange(held), right] + 1e-9).mean()

    sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    found = _softmax(logits * sharpness)
    sure = found.max(1)[found.argmax(1) == right]
    return LanguageModel(languages, scores, sharpness, float(np.quantile(sure, 0.001)) / 2 if len(sure) else 0.0)


def _predictor(model: LanguageModel):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_strings(batch.column("text"))
            for first, last in blocks(texts):
                raw, offsets = byte_ranges(texts, first, last)
                sizes = np.maximum(np.diff(offsets), 1)[:, None] * len(_ORDERS)
                sums = np.zeros((last - first, len(model.languages)))
                filled = np.flatnonzero(np.diff(offsets))
                if len(filled) and model.languages:
                    for ids in _subwords(raw):
                        sums[filled] += np.add.reduceat(model.scores[ids], offsets[filled], axis=0, dtype=np.float64)
                found = _softmax(sums / sizes * model.sharpness) if model.languages else np.zeros((last - first, 1))
                names = [*model.languages, UNDETERMINED]
                best = found.argmax(1)
                letters = np.array([has_letter(t.as_py()) for t in texts.slice(first, last - first)], bool)
                best[~letters] = len(names) - 1
                score = np.where(letters, found.max(1), 0.0)
                yield pa.record_batch(
                    [
                        *(c.slice(first, last - first) for c in batch.columns[:-1]),
                        pa.array([names[k] for k in best], pa.string()),
                        pa.array(score),
                        pa.array(letters & (score >= model.least) & bool(model.languages)),
                    ],
                    names=[*batch.schema.names[:-1], "lang_pred", "score", "accepted"],
                )

    return predict


def identify(docs: DataFrame, model: LanguageModel, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The columns in `keep`, and lang_pred, score and accepted, for each document.

    score is the calibrated probability of the language, and texts below the model's least score
    are not accepted. A text that is null or has no letter is undetermined, with score 0, and
    never accepted. Repeated rows are judged one by one.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("kept").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return rows.mapInArrow(_predictor(model), schema).select("kept.*", "lang_pred", "score", "accepted")
