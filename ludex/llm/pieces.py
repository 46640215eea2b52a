"""Texts as SentencePiece ids and back.

A very long text is cut into chunks that are encoded in different tasks. Cuts lie before a space
that follows another character: no piece reaches across such a place, so the chunks' ids joined
are exactly those of the whole text. A stretch without such a place is one chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARACTERS = 32_768
_SPACE = "▁"


def read_model(path: str | None = None) -> bytes:
    """A model file, by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def _cuts(text: str, size: int) -> list[str]:
    """The text in chunks; each but the first lacks the space that it begins with, which the
    encoder puts before any text."""
    chunks, start = [], 0
    while start < len(text):
        end = start + size
        while 0 < end < len(text) and not (text[end] == " " and text[end - 1] != " "):
            end = text.find(" ", end + 1)
        end = end if 0 < end < len(text) else len(text)
        chunks.append(text[start:end])
        start = end + 1 if end < len(text) else end
        if start == len(text) and end < len(text):
            chunks.append("")
    return chunks or [""]


def _chunks(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch.column("digest"), batch.column("text"), strict=True):
                for k, chunk in enumerate(_cuts(text.as_py(), size)):
                    yield pa.record_batch([[digest.as_py()], pa.array([k], pa.int32()), [chunk]], names=["digest", "chunk", "text"])

    return cut


def _encoder(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = processor.encode([t or "" for t in part.column("text").to_pylist()], num_threads=1)
                yield pa.record_batch([*part.columns[:-1], pa.array(ids, pa.list_(pa.int32()))], names=[*part.schema.names[:-1], "ids"])

    return encode


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", chunk_characters: int = CHUNK_CHARACTERS) -> DataFrame:
    """One row for each document: its id and ids, the piece ids of its whole text.

    Null and empty texts have no ids. Repeated rows and rows without an id are encoded like any
    other; the chunks of equal long texts are encoded once. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    long = F.length("text") > chunk_characters
    short = rows.where(~long).mapInArrow(_encoder(model), f"row {kind}, ids array<int>")
    digested = rows.where(long).withColumn("digest", F.sha2("text", 256))
    chunks = digested.select("digest", "text").mapInArrow(_chunks(chunk_characters), "digest string, chunk int, text string")
    parts = chunks.dropDuplicates(["digest", "chunk"]).mapInArrow(_encoder(model), "digest string, chunk int, ids array<int>").groupBy("digest")
    encoded = parts.agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts")).select("digest", F.flatten("parts.ids").alias("ids"))
    return short.union(digested.select("row", "digest").join(encoded, "digest").select("row", "ids")).withColumnRenamed("row", id_col)


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row for each document: its id and the text that its piece ids spell (null: null)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            lists = batch.column("ids")
            ids, end, texts = lists.flatten().to_numpy(), 0, []
            for length in lists.value_lengths().to_pylist():
                start, end = end, end + (length or 0)
                texts.append(None if length is None else processor.decode(ids[start:end].tolist()))
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = encoded.select(F.col(id_col).alias("row"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(decode, f"row {rows.schema['row'].dataType.simpleString()}, text string").withColumnRenamed("row", id_col)
