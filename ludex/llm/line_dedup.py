"""Lines that many documents share, such as navigation and licence notes, removed everywhere."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.sources.intermediate import saved

MIN_DOCUMENTS = 10


def line_key(line: bytes) -> bytes:
    """What two lines share that count as the same: A-Z lower-cased, no white space at the ends."""
    return line.lower().strip(b" \t\n\x0b\x0c\r")


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, position, first, keys = [], [], [], []
        for k, text in enumerate(batch.column(1).cast(pa.large_binary())):
            seen = set()
            for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                if key := line_key(line):
                    digest = hashlib.blake2b(key, digest_size=16).digest()
                    row.append(k)
                    position.append(place)
                    first.append(digest not in seen)
                    keys.append(digest)
                    seen.add(digest)
        yield pa.record_batch(
            [batch.column(0).take(pa.array(row, pa.int64())), pa.array(position, pa.int32()), pa.array(first, pa.bool_()), pa.array(keys, pa.binary())],
            names=["id", "position", "first", "key"],
        )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, total, gone = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("dropped"), strict=True):
            lines = (text or "").split("\n")
            dropped = set(places.as_py() or ())
            total.append(len(lines))
            gone.append(len(dropped))
            texts.append("\n".join(x for k, x in enumerate(lines) if k not in dropped) if dropped else text)
        yield pa.record_batch(
            [batch.column("rest"), pa.array(texts, pa.string()), pa.array(np.array(total, np.int64)), pa.array(np.array(gone, np.int64))],
            names=["rest", "text", "n_lines", "n_dropped"],
        )


def drop_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without the lines whose key occurs in at least `min_documents` of them.

    Lines end at a line feed. Blank lines have no key and always stay, as does a null text,
    which counts as one empty line. All columns are kept; n_lines (before dropping) and
    n_dropped are added, in place of input columns of these names. Rows that repeat an id are
    cleaned alike and count as one document. Rows without an id are not counted and keep their
    lines.
    """
    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    lines = saved(named.mapInArrow(_lines, "id string, position int, first boolean, key binary"))
    # Rows are cheaper to count than documents, and only lines in enough rows can be in enough documents.
    # Written tables of keys let Spark split the joins at very common lines.
    rows = saved(lines.where("first").groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents))
    # The documents of a very common line are told apart in many tasks.
    pairs = lines.where("first").join(rows.select("key"), "key").select("key", "id").repartition("key", "id").distinct()
    documents = pairs.groupBy("key").agg(F.count("*").alias("n"))
    common = saved(documents.where(F.col("n") >= min_documents).select("key"))
    dropped = lines.join(common, "key").groupBy("id").agg(F.collect_set("position").alias("dropped"))
    rest = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*rest).alias("rest"), F.col(text_col).cast("string").alias("text"), F.col(id_col).cast("string").alias("id"))
    schema = T.StructType(
        [
            T.StructField("rest", T.StructType([docs.schema[c] for c in rest])),
            T.StructField("text", T.StringType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("n_dropped", T.LongType()),
        ]
    )
    cleaned = rows.join(dropped, "id", "left").select("rest", "text", "dropped").mapInArrow(_without, schema)
    kept = [F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(*kept, "n_lines", "n_dropped")
