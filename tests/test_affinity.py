"""Shared buyers, close games and recommendations against a plain count in invented stores."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from ludex.operators import affinity


def invented_purchases():
    draw = random.Random(4)
    owned = {(user, min(int(draw.expovariate(0.08)), 69)) for user in range(200) for _ in range(draw.randrange(1, 12))}
    # One buyer owns every game but two, and one game is owned by almost everyone.
    return sorted(owned | {(1000, game) for game in range(68)} | {(user, 0) for user in range(180)})


@pytest.mark.parametrize("tile_items", [3, 500])
def test_shared_counts_equal_all_pairs(spark, tile_items):
    owned = invented_purchases()
    expected = Counter(pair for user in {u for u, _ in owned} for pair in combinations(sorted(g for u, g in owned if u == user), 2))
    found = affinity.shared_counts(spark.createDataFrame(owned, "user_id long, game_id long"), "user_id", "game_id", tile_items).collect()
    assert {(r.a, r.b): r.both for r in found} == expected


def test_recommendations_equal_a_plain_model(spark):
    owned = [(u, g) for u, g in invented_purchases() if g != 5]  # Game 5 is bought, but not in the catalog.
    purchases = spark.createDataFrame([*invented_purchases(), owned[0]], "user_id long, game_id long")
    catalog = spark.createDataFrame([(g,) for g in range(80) if g != 5], "game_id long")
    buyers = {g: {u for u, h in owned if h == g} for _, g in owned}
    near = {}
    for g in buyers:
        close = [(-(1_000_000 * len(buyers[g] & buyers[h]) // len(buyers[g] | buyers[h])), h) for h in buyers if h != g and buyers[g] & buyers[h]]
        near[g] = sorted(close)[:4]
    expected = set()
    for user in {u for u, _ in owned}:
        games = {g for u, g in owned if u == user}
        scores = Counter()
        for g in games:
            for closeness, h in near[g]:
                scores[h] -= closeness
        best = sorted((-score, h) for h, score in scores.items() if h not in games)[:3]
        expected |= {(user, h, -score, rank) for rank, (score, h) in enumerate(best, 1)}
    assert {tuple(r) for r in affinity.recommended_games(purchases, catalog, neighbours=4, k=3).collect()} == expected


def test_recommendations_do_not_depend_on_how_games_and_users_are_dealt(spark):
    # An unknown buyer counts as a buyer, but links no games.
    purchases = spark.createDataFrame([*invented_purchases(), (None, 3), (None, 8)], "user_id long, game_id long")
    catalog = spark.createDataFrame([(g,) for g in range(80)], "game_id long")
    together, apart = (affinity.recommended_games(purchases, catalog, 4, 3, *rows).collect() for rows in [(1_000_000, 1_000_000), (150, 100)])
    assert sorted(together, key=str) == sorted(apart, key=str)
    assert None in {r.user_id for r in together}


def test_a_task_passes_on_only_the_closest_games():
    # One buyer of 300 games shares out 44,850 pairs.
    rows = pa.RecordBatch.from_pydict({"user_id": [1] * 300, "game_id": list(range(300)), "block": pa.array([g % 2 for g in range(300)], pa.int32())})
    found = pa.Table.from_batches(affinity._closest(0, 1, 4)(iter([rows]))).to_pylist()
    near = {g: [r["neighbour"] for r in found if r["game_id"] == g] for g in range(300)}
    assert near == {g: [1, 3, 5, 7] if g % 2 == 0 else [0, 2, 4, 6] for g in range(300)}
