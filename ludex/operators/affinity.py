"""What the same buyers bought together: close games, recommendations, pairs of genre tags.

Everything rests on how many buyers two items share. A buyer of k items shares out k * k pairs, so
the items of heavy buyers are dealt into tiles, and each pair of tiles is worked off on its own.
Pairs are counted before they are shuffled.

Most pairs of games share some buyer, so counts of game pairs are never written. Games are dealt into
blocks; a task counts the pairs between two blocks, one game at a time, and passes on its closest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, islice
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.sources.intermediate import saved

TILE_ITEMS = 500
NEIGHBOURS = 20
RECOMMENDED = 10
# Purchases that one block of games would hold if there were only one.
BLOCK_ROWS = 250_000
LIST_ROWS = 8_000_000
# Closeness is at most a million, so it fits into these bits below what marks an owned game.
BITS = 20
OWN = (1 << BITS) - 1


def shared_counts(owned: DataFrame, owner: str, item: str, tile_items: int = TILE_ITEMS) -> DataFrame:
    """Columns a, b (a < b) and both: how many owners have both items.

    `owned` has each (owner, item) once. No task takes more than about `tile_items` squared pairs
    of one owner at a time.
    """
    sizes = owned.groupBy(owner).agg(F.ceil(F.count(F.lit(1)) / tile_items).cast("int").alias("_tiles"), F.count(F.lit(1)).alias("_items"))
    tiled = owned.join(sizes.where("_items > 1"), owner).select(
        F.col(owner).alias("owner"), F.col(item).alias("item"), F.pmod(F.xxhash64(item), "_tiles").cast("int").alias("tile"), "_tiles"
    )
    first = tiled.select("owner", F.col("item").alias("x"), F.col("tile").alias("i"), F.explode(F.sequence("tile", F.col("_tiles") - 1)).alias("j"))
    second = tiled.select("owner", F.col("item").alias("y"), F.col("tile").alias("j"), F.explode(F.sequence(F.lit(0), "tile")).alias("i"))
    # Few bytes make many pairs here, so the number of tasks must not follow the bytes.
    tasks, tile = int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["owner", "i", "j"]
    pairs = first.repartition(tasks, *tile).join(second.repartition(tasks, *tile), tile).where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("both"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) of shared_counts() also as (b, a)."""
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "both").select("p.*", "both")


def _blocks(purchases: DataFrame, block_rows: int) -> int:
    """How many blocks to deal the games into. Two blocks meet in one task, so the number of tasks
    grows with the purchases, and what a task holds with their square root."""
    return max(1, ceil(sqrt(purchases.count() / block_rows)))


def _dealt(owned: DataFrame, blocks: int) -> DataFrame:
    """Each (user_id, game_id) once, in folders by block of games and part of users. There are twice
    as many parts as blocks."""
    folders = [F.pmod(F.xxhash64("game_id"), F.lit(blocks)).cast("int").alias("block"), F.pmod(F.xxhash64("user_id"), F.lit(2 * blocks)).cast("int").alias("part")]
    # Copies of a purchase belong to the same folder, so one shuffle serves both.
    return saved(owned.select("user_id", "game_id", *folders).repartition("block", "part").distinct(), "block", "part")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _reached(values: np.ndarray, k: int) -> float:
    """A bound that at least `k` of the values reach, and few more: the k-th largest of the maxima of
    small groups, as a search through all values would take most of the time."""
    groups = len(values) // 16
    if groups >= 2 * k:
        values = values[: groups * 16].reshape(16, groups).max(axis=0)
    return np.partition(values, -k)[-k]


class _Block:
    """The games of a block in order of their ids, with their buyers, and the games of each buyer."""

    def __init__(self, games: np.ndarray, users: np.ndarray, n_users: int):
        """`users` are numbers below `n_users`, or -1 for a buyer that is not known."""
        self.ids, game = np.unique(games, return_inverse=True)
        self.n_buyers = np.bincount(game)
        game, users = game[users >= 0], users[users >= 0]
        self.buyers = users[np.argsort(game, kind="stable")]
        self.game_ends = np.cumsum(np.bincount(game, minlength=len(self.ids)))
        self.games = game[np.argsort(users, kind="stable")]
        self.n_games = np.bincount(users, minlength=n_users)
        self.user_starts = np.cumsum(self.n_games) - self.n_games

    def closest(self, other: _Block, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each game, its id, the ids of the `k` closest games of the other block and their closeness."""
        start = 0
        for place, end in enumerate(self.game_ends):
            buyers, start = self.buyers[start:end], end
            both = np.bincount(other.games[_ranges(other.user_starts[buyers], other.n_games[buyers])])
            if other is self and len(both) > place:
                both[place] = 0
            shared = np.flatnonzero(both > 0)
            both = both[shared]
            # Exact: the dividend is below 2 ** 53.
            closeness = np.floor(1e6 * both / (self.n_buyers[place] + other.n_buyers[shared] - both))
            if len(shared) > k:
                near = np.flatnonzero(closeness >= _reached(closeness, k))
                shared, closeness = shared[near], closeness[near]
            best = np.argsort(-closeness, kind="stable")[:k]
            yield np.full(len(best), self.ids[place]), other.ids[shared[best]], closeness[best].astype(np.int64)


def _closest(first: int, second: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From the purchases of two blocks: for each game of one, the `k` closest of the other."""

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (received := list(batches)):
            return
        rows = pa.Table.from_batches(received)
        users = rows["user_id"].combine_chunks().dictionary_encode()
        numbers, games, block = users.indices.fill_null(-1).to_numpy(), rows["game_id"].to_numpy(), rows["block"].to_numpy()
        one, *others = [_Block(games[block == b], numbers[block == b], len(users.dictionary)) for b in sorted({first, second})]
        found = [one.closest(one, k)] if not others else [one.closest(others[0], k), others[0].closest(one, k)]
        lists = chain(*found)
        while some := list(islice(lists, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*some)], ["game_id", "neighbour", "closeness"])

    return closest


def _side_by_side(tasks: list[DataFrame]) -> DataFrame:
    """The rows of frames of one partition each, as so many tasks.

    Where all frames of a union are partitioned alike, Spark joins their partitions into one, so an
    empty frame without partitions is added.
    """
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in tasks[0].schema]
    return reduce(DataFrame.union, [*tasks, tasks[0].sparkSession.range(0).select(none)])


def _close_games(dealt: DataFrame, blocks: int, neighbours: int) -> DataFrame:
    pairs = [
        dealt.where(F.col("block").isin(i, j)).select("user_id", "game_id", "block").coalesce(1).mapInArrow(_closest(i, j, neighbours), "game_id long, neighbour long, closeness long")
        for i in range(blocks) for j in range(i, blocks)
    ]
    order = Window.partitionBy("game_id").orderBy(F.desc("closeness"), "neighbour")
    return _side_by_side(pairs).withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= neighbours).drop("_place")


def _scored(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From purchases (without a neighbour) and close games: each user's `k` best games and their scores."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (received := list(batches)):
            return
        rows = pa.Table.from_batches(received)
        close, owned = rows.filter(pc.is_valid(rows["neighbour"])), rows.filter(pc.is_null(rows["neighbour"]))
        if not close.num_rows or not owned.num_rows:
            return
        game, neighbour, closeness = (close[c].to_numpy() for c in ("game_id", "neighbour", "closeness"))
        ids = np.unique(np.concatenate([np.unique(game), np.unique(neighbour)]))
        order = np.argsort(game, kind="stable")
        sizes = np.bincount(np.searchsorted(ids, game), minlength=len(ids))
        starts = np.cumsum(sizes) - sizes
        # A candidate's number and its closeness in one integer; that of an owned game is above all others.
        listed = (np.searchsorted(ids, neighbour[order]) << BITS) + closeness[order]
        users = owned["user_id"].combine_chunks().dictionary_encode("encode")
        user, game = users.indices.to_numpy(), owned["game_id"].to_numpy()
        order = np.argsort(user, kind="stable")
        user, game = user[order], game[order]
        place = np.minimum(np.searchsorted(ids, game), len(ids) - 1)
        user, place = user[ids[place] == game], place[ids[place] == game]
        ends = np.flatnonzero(np.diff(user, append=-1)) + 1
        work = np.cumsum(sizes[place] + 1)[ends - 1]
        start = 0
        # Whole users, about a million candidates at a time.
        for end in ends[np.flatnonzero(np.diff(work // 1_000_000, append=-1))]:
            own, codes, start = place[start:end], user[start:end], end
            codes, who = np.unique(codes, return_inverse=True)
            candidates = np.repeat(who * len(ids) << BITS, sizes[own]) + listed[_ranges(starts[own], sizes[own])]
            candidates = np.sort(np.concatenate([candidates, (who * len(ids) + own << BITS) + OWN]))
            keys, closeness = candidates >> BITS, candidates & OWN
            last = np.flatnonzero(np.diff(keys, append=-1))
            scores = np.add.reduceat(closeness, np.append(0, last[:-1] + 1))
            free = closeness[last] != OWN
            whose, what = np.divmod(keys[last[free]], len(ids))
            best = np.lexsort((-scores[free], whose))
            best = best[np.arange(len(whose)) - np.searchsorted(whose, whose) < k]
            columns = [users.dictionary.take(pa.array(codes[whose[best]])), pa.array(ids[what[best]]), pa.array(scores[free][best])]
            yield pa.RecordBatch.from_arrays(columns, ["user_id", "game_id", "score"])

    return scored


def close_games(owned: DataFrame, neighbours: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Columns game_id, neighbour and closeness: the closest games of each game with a common buyer.

    Closeness is the share of buyers of either game who bought both, in whole millionths. Equally
    close games are taken by their id. All pairs of games with a common buyer are counted, but each
    task keeps only the closest of a game.
    """
    blocks = _blocks(owned, block_rows)
    return _close_games(_dealt(owned, blocks), blocks, neighbours)


def recommended_games(
    purchases: DataFrame, catalog: DataFrame, neighbours: int = NEIGHBOURS, k: int = RECOMMENDED, block_rows: int = BLOCK_ROWS, list_rows: int = LIST_ROWS
) -> DataFrame:
    """Up to `k` catalog games for each buyer: user_id, game_id, score and rank.

    Candidates are the neighbours of the games that a user owns, scored by the sum of their closeness
    to these. Owned games are left out, and users without candidates have no rows. Each task scores
    a part of the users, for at most about `list_rows` rows of close games.
    """
    blocks = _blocks(purchases, block_rows)
    dealt = _dealt(purchases.select("user_id", "game_id").join(catalog.select("game_id"), "game_id", "left_semi"), blocks)
    close = saved(_close_games(dealt, blocks, neighbours))
    shares = max(1, ceil(close.count() / list_rows))
    none = F.lit(None).cast("long")
    owned = dealt.select("user_id", "game_id", none.alias("neighbour"), none.alias("closeness"), "part")
    lists = close.select(none.alias("user_id"), "game_id", "neighbour", "closeness")
    best = [
        owned.where(F.col("part") == part).drop("part").union(lists.where(F.pmod(F.xxhash64("neighbour"), F.lit(shares)) == share)).coalesce(1).mapInArrow(_scored(k), "user_id long, game_id long, score long")
        for part in range(2 * blocks) for share in range(shares)
    ]
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "game_id")
    return _side_by_side(best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def genre_affinity(purchases: DataFrame, games: DataFrame, genres: DataFrame) -> DataFrame:
    """Each ordered pair of genre tags with a common buyer: genre, other_genre, buyers (of genre),
    both_buyers and their share. Tags are taken as stored, and a buyer counts once for each."""
    known = genres.join(games.select("game_id"), "game_id", "left_semi").distinct()
    tagged = purchases.select("user_id", "game_id").join(known, "game_id").select("user_id", "genre").distinct()
    buyers = tagged.groupBy("genre").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = both_ways(shared_counts(tagged, "user_id", "genre")).toDF("genre", "other_genre", "both_buyers")
    return pairs.join(buyers, "genre").select("genre", "other_genre", "buyers", "both_buyers", (F.col("both_buyers") / F.col("buyers")).alias("share"))
