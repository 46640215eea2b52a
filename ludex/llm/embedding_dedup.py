"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors of a label by the signs of random projections, read as one number,
so close vectors tend to be neighbours. Every vector is compared with the next few; while a
vector keeps finding links its window slides on, so dense groups are compared whole. Pairs of
all passes together are the links. Equal vectors of a label are one node from the start.

The order is cut into blocks of fixed size, each with the first rows after it. A vector whose
window slides past these goes on in the next block, so the links do not depend on the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.tables import whole_groups
from ludex.operators.components import connected_components
from ludex.operators.ordering import ordinal
from ludex.sources.intermediate import saved

MIN_COSINE = 0.98
PASSES = 12
WINDOW = 32
BLOCK_ROWS = 2048

_GROUP = ["pass", "label", "size"]


def _ordered(passes: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for each pass, with its place in the order of that pass."""
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                vectors = rows.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.float64)
                for k in range(passes):
                    planes = np.random.default_rng([k, int(size)]).standard_normal((size, 63))
                    places = (vectors @ planes > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                    columns = [*(rows.column(c) for c in ("id", "label", "size")), pa.array(np.full(len(places), k, np.int32)), pa.array(places)]
                    yield pa.record_batch(columns, names=["id", "label", "size", "pass", "place"])

    return place


def _neighbours(window: int, block: int, least: float, skipped: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs (id, other) of close vectors, and without `other` the vectors that go on in the next block.

        Rows with `last`, the position of their latest link or their own, are compared with the
        rows after them, from `skipped` rows after the start of the block.
        """
        for table in whole_groups(batches, "key"):
            ids, position, last, *group = (table.column(c).to_numpy() for c in ("id", "position", "last", *_GROUP, "block"))
            starts = np.flatnonzero(np.concatenate([[True], np.any([g[1:] != g[:-1] for g in group], axis=0)]))
            for start, stop in zip(starts, [*starts[1:], len(ids)], strict=True):
                vectors = table.column("vector").slice(start, stop - start).combine_chunks().flatten().to_numpy()
                vectors = vectors.reshape(stop - start, -1).astype(np.float64)
                vectors /= np.abs(vectors).max(1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                names, places, latest = ids[start:stop], position[start:stop], last[start:stop].copy()
                active = np.flatnonzero(latest >= 0)
                at = np.maximum(active + 1, np.searchsorted(places, group[-1][start] * block + skipped))
                left, right, beyond = [names[:0]], [names[:0]], [active[:0]]
                while len(active):
                    inside = at < len(names)
                    beyond.append(active[~inside])
                    active, at = active[inside], at[inside]
                    near = np.einsum("ij,ij->i", vectors[active], vectors[at]) >= least
                    latest[active[near]] = places[at[near]]
                    left.append(names[active[near]])
                    right.append(names[at[near]])
                    going = places[at] + 1 - latest[active] <= window
                    active, at = active[going], at[going] + 1
                a, b, rest = map(np.concatenate, (left, right, beyond))
                if places[-1] + 1 < (group[-1][start] + 1) * block + window:
                    rest = rest[:0]  # The group ends here.
                if len(a) + len(rest):
                    none = pa.nulls(len(a), pa.int64())
                    going_on = [places[rest], latest[rest], *(np.full(len(rest), g[start], np.int64) for g in group[:-1]), np.full(len(rest), group[-1][start] + 1)]
                    columns = [np.concatenate([np.minimum(a, b), names[rest]]), pa.chunked_array([pa.array(np.maximum(a, b)), pa.nulls(len(rest), pa.int64())]).combine_chunks()]
                    columns += [pa.chunked_array([none, pa.array(c)]).combine_chunks() for c in going_on]
                    yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["id", "other", "position", "last", *_GROUP, "block"])

    return links


def _links(nodes: DataFrame, passes: int, window: int, block: int, least: float) -> DataFrame:
    """The distinct pairs (a, b) of close nodes that the passes bring together."""
    placed = nodes.select("id", "label", "size", "vector").mapInArrow(_ordered(passes), "id long, label long, size int, pass int, place long")
    order = ordinal(placed, [F.col(c) for c in (*_GROUP, "place", "id")], "position", 0)
    order = order.select("id", "position", *(F.col(c).cast("long").alias(c) for c in _GROUP))
    own = F.floor(F.col("position") / block)
    blocks = F.when((F.col("position") % block < window) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    rows = order.withColumn("block", F.explode(blocks)).withColumn("last", F.when(F.col("block") == own, F.col("position")).otherwise(F.lit(-1)))
    schema = "id long, other long, position long, last long, pass long, label long, size long, block long"
    links, skipped = None, 0
    while True:
        sides = rows.join(nodes.select("id", "vector"), "id").withColumn("key", F.xxhash64(*_GROUP, "block"))
        sides = sides.repartition("key").sortWithinPartitions("key", *_GROUP, "block", "position")
        found = saved(sides.mapInArrow(_neighbours(window, block, least, skipped), schema))
        pairs = found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b"))
        links = pairs if links is None else links.union(pairs)
        going_on = found.where("other IS NULL").drop("other")
        if going_on.isEmpty():
            return saved(links.distinct())
        skipped = window
        following = order.withColumn("block", F.floor((F.col("position") - window) / block)).withColumn("last", F.lit(-1).cast("long"))
        rows = going_on.unionByName(following.join(going_on.select(*_GROUP, "block").distinct(), [*_GROUP, "block"], "left_semi"))


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    passes: int = PASSES,
    window: int = WINDOW,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row for each vector: its id, n_links, component_id and kept.

    Vectors of one label, not null, and of one length are linked when a pass brings them
    together and their cosine in double precision is at least `min_cosine`. n_links counts the
    other vectors linked directly, component_id is the smallest id reachable by links, and the
    vector with that id is the one kept. Null, empty and zero vectors and those with null or
    non-finite components are linked with nothing. Ids are unique 64-bit numbers; other columns
    are ignored.

    The search may miss pairs of different vectors: they have to lie within the window in one of
    the passes. Equal vectors are always linked. `block_rows` changes only how the work is cut.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(~odd & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("vector", F.col("vector").cast(vectors.schema[vector_col].dataType)).withColumn("size", F.size("vector"))
    nodes = saved(usable.groupBy("label", "size", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    links = _links(nodes, passes, window, max(block_rows, window), min_cosine)
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("id")).union(links.select("b", "a"))
    copied = nodes.where("copies > 1").select("id", "copies")
    degrees = ends.join(copied, "id", "left").groupBy("node").agg(F.sum(F.coalesce("copies", F.lit(1))).alias("degree")).withColumnRenamed("node", "id")
    components = connected_components(links).withColumnRenamed("node", "id")
    classes = nodes.join(degrees, "id", "left").join(components, "id", "left").select(
        "label", "vector", (F.coalesce("degree", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    linked = usable.join(classes, ["label", "vector"]).select("id", "n_links", "component")
    component = F.coalesce("component", "id")
    return (
        rows.select("id")
        .join(linked, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
    )
