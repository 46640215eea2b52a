"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each set of shingles is hashed into parity sketches: a shingle flips one bit, so the Hamming
distance of two sketches never exceeds the number of shingles that only one set holds. Sets of
similarity 3/4 differ in at most a seventh of their summed sizes. Cut into lanes of a few
shingles each, their sketches therefore agree in many lanes, and equal lanes within a band of
sizes bring candidates together. A second, denser sketch rejects most of them, and the
shingles themselves decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.tables import whole_groups
from ludex.operators.components import connected_components
from ludex.sources.intermediate import saved
from ludex.llm.words import as_strings, blocks, mix, shingle_sets

SHINGLE_WORDS = 5
# A pair at the threshold agrees in about a third of the lanes or more, so all 64 differ with a
# probability below 1e-10.
LANES = 64
# Groups of equal lanes are compared in tiles of about this many rows on either side.
TILE_ROWS = 4096

_SEEDS = mix(np.arange(1, LANES + 1, dtype=np.uint64))


def _lanes(hashes: np.ndarray, row: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys of the non-empty lanes of sets in the given size bands (below 0: none).

    Band b splits the hash range into about two thirds of 2**b lanes, of which 64 are used;
    where there are fewer, further splits by other hashes make up the number.
    """
    split = ((2 << np.maximum(bands, 0)) - 1) // 3 + 1
    split[bands < 0] = LANES * LANES
    rows, keys = [], []
    for k in range(LANES):
        part = (k * split < LANES)[row] & (bands[row] >= 0)
        if not part.any():
            break
        r, h = row[part], hashes[part]
        h = h if k == 0 else mix(h ^ _SEEDS[k])
        lane = k * split[r] + ((h >> np.uint64(32)) * split[r].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        used = lane < LANES
        r, h, lane = r[used], h[used], lane[used]
        slot = r * LANES + lane
        if k:
            order = np.argsort(slot, kind="stable")
            slot, h = slot[order], h[order]
        if len(slot):
            starts = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
            slot = slot[starts]
            name = (bands[slot // LANES] * LANES + slot % LANES).astype(np.uint64)
            rows.append(slot // LANES)
            keys.append(mix(np.bitwise_xor.reduceat(mix(h), starts) ^ mix(name)))
    if not rows:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(rows), np.concatenate(keys)


def _sketch(hashes: np.ndarray) -> bytes:
    """One parity bit for each value of the low hash bits, four to eight bits for each shingle."""
    bits = max(64, 8 << (len(hashes).bit_length() - 1)) if len(hashes) else 64
    flips = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        texts = as_strings(batch.column(1))
        for first, last in blocks(texts):
            hashes, bounds = shingle_sets(texts, first, last, SHINGLE_WORDS)
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(last - first), sizes)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ s))]) for s in _SEEDS[:2]]
            names = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            # Copies within a task share one set of lanes: only the first seen carries them.
            fresh = np.zeros(last - first, bool)
            ids = batch.column(0).slice(first, last - first)
            for k, name in enumerate(zip(*(n.tolist() for n in names), strict=True)):
                if sizes[k] and name not in seen and ids[k].is_valid:
                    seen.add(name)
                    fresh[k] = True
            bands = np.where(fresh, np.frexp(sizes)[1] - 1, -1)
            lower = np.where((bands > 0) & (3 * sizes < 4 << np.maximum(bands, 0)), bands - 1, -1)
            found = [_lanes(hashes, row, b) for b in (bands, lower)]
            rows, keys = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(last - first + 1))
            yield pa.record_batch(
                [
                    ids,
                    pa.array(sizes),
                    *map(pa.array, names),
                    pa.array([_sketch(hashes[a:b]) if f else None for a, b, f in zip(bounds[:-1], bounds[1:], fresh, strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order].view(np.int64))),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "sketch", "lanes"],
            )


def _matrix(sketches: list[bytes], width: int) -> np.ndarray:
    """Sketches of one width; a wider one is folded, which keeps the bound on the distance."""
    rows = []
    for sketch in sketches:
        while len(sketch) > width:
            half = len(sketch) // 2
            sketch = (int.from_bytes(sketch[:half]) ^ int.from_bytes(sketch[half:])).to_bytes(half)
        rows.append(sketch)
    return np.frombuffer(b"".join(rows), np.uint64).reshape(len(rows), -1)


def _candidates(every: bool):
    """Pairs of a group whose sketches allow the similarity: each row's closest earlier one, or
    every pair that is not yet in one component."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            key, node, size, group = (table.column(c).to_numpy() for c in ("tile", "node", "n_shingles", "component"))
            sketches = table.column("sketch").to_pylist()
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            counts = np.diff(np.append(starts, len(key)))
            widths = np.repeat(np.minimum.reduceat([len(s) for s in sketches], starts), counts)
            stops = np.repeat(starts + counts, counts)
            left, right = [], []
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                bits = _matrix([sketches[r] for r in rows], width)
                stop = np.searchsorted(rows, stops[rows])
                n, names, groups = size[rows], node[rows], group[rows]
                closest = np.full(len(rows), np.iinfo(np.int64).max)
                a, step = np.arange(len(rows)), 0
                while len(a := a[a + step + 1 < stop[a]]):
                    step += 1
                    b = a + step
                    apart = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
                    near = (7 * apart <= n[a] + n[b]) & (4 * np.minimum(n[a], n[b]) >= 3 * np.maximum(n[a], n[b]))
                    near &= groups[a] != groups[b]
                    if every:
                        left.append(names[a[near]])
                        right.append(names[b[near]])
                    else:
                        closest[b[near]] = np.minimum(closest[b[near]], (apart[near] << 32) + a[near])
                if not every:
                    b = np.flatnonzero(closest < np.iinfo(np.int64).max)
                    left.append(names[closest[b] & 0xFFFFFFFF])
                    right.append(names[b])
            found = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1) if left else np.empty((2, 0), np.int64)
            yield pa.record_batch([pa.array(np.minimum(*found)), pa.array(np.maximum(*found))], names=["a", "b"])

    return pairs


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_strings(batch.column(1))
        for first, last in blocks(texts):
            hashes, bounds = shingle_sets(texts, first, last, SHINGLE_WORDS)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.record_batch([batch.column(0).slice(first, last - first), lists], names=["id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("set_of_a"), batch.column("set_of_b"), strict=True):
            x, y = a.values.to_numpy(), b.values.to_numpy()
            shared = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * shared >= 75 * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose shingle sets, built again from the texts, are similar enough."""
    pairs = saved(pairs.distinct())
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = saved(texts.join(ids, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"))
    joined = pairs.join(sets.toDF("a", "set_of_a"), "a").join(sets.toDF("b", "set_of_b"), "b")
    return saved(joined.mapInArrow(_similar, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id, n_shingles and component_id.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
    at least 3/4; component_id is the smallest id that a document reaches by links. A text of
    one to four words has one shingle. Null, empty and blank texts have none and are linked
    with nothing. Ids are 64-bit numbers; rows that share one are one document, linked by any of
    their texts, and each has a row in the result. A row with a null id has no component and links
    nothing. Other columns are ignored.

    Equal sets are one node from the start, so a text copied any number of times is compared
    once. A first pass over some groups of equal lanes links each node to the closest of its
    group; a second one over all of them tests every remaining pair across components.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, set_a long, set_b long, sketch binary, lanes array<long>"
    profiles = saved(texts.mapInArrow(_profiles, schema).withColumn("row", F.monotonically_increasing_id()))
    sets = ["n_shingles", "set_a", "set_b"]
    classes = saved(
        profiles.where("n_shingles > 0").groupBy(*sets).agg(F.min("id").alias("node"), F.min(F.when(F.col("sketch").isNotNull(), F.col("row"))).alias("row"))
    )
    nodes = saved(profiles.select("row", "sketch", "lanes").join(classes.select("row", "node", "n_shingles"), "row"))
    lanes = nodes.select("node", F.explode("lanes").alias("lane"))
    shared = lanes.groupBy("lane").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TILE_ROWS)
    part = F.pmod(F.xxhash64("node"), parts)
    members = saved(
        lanes.join(shared, "lane")
        .select("lane", "node", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
        .select(F.xxhash64("lane", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "node")
    )
    ids = nodes.select("node").distinct()
    components = ids.select("node", F.col("node").alias("component"))
    links = None
    for every in (False, True):
        known = nodes.select("node", "n_shingles", "sketch").join(components, "node")
        # Near copies share so many lanes that a quarter of the groups links most of them.
        tiles = members if every else members.where(F.pmod("tile", F.lit(4)) == 0)
        groups = tiles.join(known, "node").repartition("tile").sortWithinPartitions("tile", "node")
        found = _verified(groups.mapInArrow(_candidates(every), "a long, b long"), texts)
        links = found if links is None else links.union(found)
        reached = connected_components(links)
        components = ids.join(reached, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    placed = classes.select(*sets, "node").join(components, "node").select(*sets, "component")
    return profiles.select("id", *sets).join(placed, sets, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )
