"""Balanced shards: contiguous ranges of one global order, cut at equal shares of the bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir

SHARDS = 16


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and rows of the partition, and which group it ends with, how far back that begins."""
    part, total, rows, last, tail = -1, 0, 0, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes, groups = (batch.column(c).to_numpy() for c in ("size", "group"))
        part = batch.column("part")[0].as_py()
        cut = int(np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))[-1])
        if cut or groups[-1] != last:
            tail = 0
        last = int(groups[-1])
        tail += int(sizes[cut:].sum())
        total, rows = total + int(sizes.sum()), rows + len(sizes)
    if rows:
        yield pa.record_batch([[part], [total], [rows], [last], [tail]], names=["part", "bytes", "rows", "last", "tail"])


def _placing(starts: dict[int, tuple[int, int, int | None, int]], heavy: list[int], total: int, shards: int):
    """Shards and global row numbers, counted on from where each partition starts.

    The first groups, of the sizes `heavy`, have a shard each; the others share what is left.
    """
    ends = np.cumsum([0, *heavy])[1:]
    taken, left = sum(heavy), shards - len(heavy)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, groups, weights = (batch.column(c).to_numpy() for c in ("size", "group", "group_bytes"))
            before, row, group, begun = before or starts[batch.column("part")[0].as_py()]
            sums = before + np.cumsum(sizes) - sizes
            opens = np.append(groups[0] != group, groups[1:] != groups[:-1])
            begins = np.maximum.accumulate(np.where(opens, sums, begun))
            # A group goes where its middle lies.
            shared = np.minimum((2 * (begins - taken) + weights) * left // (2 * max(total - taken, 1)), left - 1)
            shard = np.where(begins < taken, np.searchsorted(ends, begins, "right"), len(heavy) + shared)
            yield pa.record_batch(
                [batch.column("id"), batch.column("size"), batch.column("crc"), pa.array(shard.astype(np.int32)), pa.array(row + np.arange(len(sizes)))],
                names=["id", "size", "crc", "shard", "row"],
            )
            before = (int(sums[-1] + sizes[-1]), row + len(sizes), int(groups[-1]), int(begins[-1]))

    return place


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: id, size, text_crc32, shard and slot.

    A document's size is the length of its text in UTF-8 (null: none) plus one, its checksum
    that of the same bytes. Equal texts stay together, the heaviest groups of them first, so
    shards differ by little more than the groups at their borders. A group larger than an equal
    share has a shard to itself, and the others share the rest of the bytes and shards equally.
    slot numbers the documents of a shard from 0 without gaps. With fewer groups than shards some shards are empty.
    Repeated rows are placed one by one; other columns are ignored.

    Prefix sums run inside the partitions of the sorted table; only their totals, a few numbers
    for each partition, pass through the driver.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("crc"), F.xxhash64(text, F.crc32(text)).alias("group")
    )
    weights = rows.groupBy("group").agg(F.sum("size").alias("group_bytes"))
    order = [F.desc("group_bytes"), F.asc("group"), F.asc("id")]
    ordered = rows.join(weights, "group")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(partitions, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id().cast("long"))
    checkpoint_dir(docs.sparkSession)
    ordered = ordered.checkpoint()
    totals = sorted(ordered.mapInArrow(_totals, "part long, bytes long, rows long, last long, tail long").collect())
    starts, before, row, group, begun = {}, 0, 0, None, 0
    for t in totals:
        starts[t.part] = (before, row, group, begun)
        whole = t.tail == t.bytes and t.last == group
        before, row = before + t.bytes, row + t.rows
        group, begun = t.last, begun if whole else before - t.tail
    heavy: list[int] = []
    largest = ordered.select("group", "group_bytes").distinct().orderBy(*order[:2]).limit(shards)
    for group_row in largest.collect():
        if group_row.group_bytes * (shards - len(heavy)) <= before - sum(heavy):
            break
        heavy.append(group_row.group_bytes)
    placed = ordered.mapInArrow(_placing(starts, heavy, before, shards), "id {}, size long, crc long, shard int, row long".format(rows.schema["id"].dataType.simpleString()))
    counts = dict(placed.groupBy("shard").count().collect())
    firsts = [0, *accumulate(counts.get(s, 0) for s in range(shards - 1))]
    first = F.array(*map(F.lit, firsts))[F.col("shard")]
    return placed.select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("row") - first).cast("long").alias("slot")
    )
