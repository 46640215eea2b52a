"""Cart operators against a plain sequential model of the store's cart.

The model walks each user's events one at a time in (ts, event_id) order, the way the store
handled clicks; the Spark operators compute the same carts with joins and windows.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ludex.operators import carts
from ludex.sources import schemas

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)
KNOWN_GAMES = {1, 2, 3, 4}
GAMES = [(g, f"game {g}", 75, 19 + g, 2, dt.date(2020, 1, 1)) for g in sorted(KNOWN_GAMES)]
# Owned before the log starts: user 1 owns game 2.
PURCHASES = [(dt.date(2024, 1, 1), 2, 1)]


def model(events):
    """(open items, checkout items, abandoned carts, bought, rejected) of a click log."""
    seen, clean = set(), []
    for e in events:
        if e in seen:
            continue
        seen.add(e)
        event_id, ts, user, kind, game = e
        if kind not in ("add", "checkout", "logout"):
            continue
        if kind == "add" and game is None:
            continue
        clean.append((event_id, ts, user, kind, game if kind == "add" else None))
    open_items, checkout_items, abandoned = set(), [], set()
    for user in {e[2] for e in clean}:
        cart = set()
        for event_id, ts, _, kind, game in sorted((e for e in clean if e[2] == user), key=lambda e: (e[1], e[0])):
            if kind == "add":
                cart.add(game)
            elif kind == "checkout":
                checkout_items += [(event_id, user, g, ts) for g in cart]
                cart = set()
            else:
                if cart:
                    abandoned.add((event_id, user, len(cart)))
                cart = set()
        open_items |= {(user, g) for g in cart}
    owned = {(g, u) for _, g, u in PURCHASES}
    bought, rejected = {}, set()
    for event_id, user, game, ts in sorted(checkout_items, key=lambda c: (c[3], c[0])):
        if game not in KNOWN_GAMES:
            rejected.add((event_id, user, game, "unknown_game"))
        elif (game, user) in owned:
            rejected.add((event_id, user, game, "owned"))
        elif (user, game) in bought:
            rejected.add((event_id, user, game, "bought_earlier"))
        else:
            bought[(user, game)] = ts.date()
    bought_rows = {(d, g, u) for (u, g), d in bought.items()}
    checkouts = {(e, u, g, ts.date()) for e, u, g, ts in checkout_items}
    return open_items, checkouts, abandoned, bought_rows, rejected


def run(spark, events, segment_events):
    df = spark.createDataFrame(events, schemas.CART_EVENTS)
    structure = carts.Carts(df, segment_events=segment_events)
    games = spark.createDataFrame(GAMES, schemas.GAMES)
    purchases = spark.createDataFrame(PURCHASES, schemas.PURCHASES)
    items = structure.checkout_items()
    bought, rejected = carts.settle(items, games, purchases)
    return (
        {tuple(r) for r in structure.open_items().collect()},
        {tuple(r) for r in items.drop("ts").collect()},
        {tuple(r) for r in structure.abandoned().collect()},
        {tuple(r) for r in bought.collect()},
        {tuple(r) for r in rejected.collect()},
    )


event = st.tuples(
    st.integers(1, 40),
    st.integers(0, 12).map(lambda m: T0 + dt.timedelta(minutes=20 * m)),
    st.sampled_from([1, 2, 3]),
    st.sampled_from(["add", "add", "add", "checkout", "logout", "ADD", "checkout ", "remove", ""]),
    st.one_of(st.none(), st.sampled_from([1, 2, 3, 4, 9])),
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40, unique_by=lambda e: e[0]), st.data())
def test_carts_match_sequential_model(spark, events, data):
    # Redeliver a few events as identical copies.
    copies = data.draw(st.lists(st.sampled_from(events), max_size=5))
    log = events + copies
    assert run(spark, log, segment_events=data.draw(st.sampled_from([0, 2, 1000]))) == model(log)


def test_hand_made_log(spark):
    def t(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    log = [
        (1, t(0), 1, "add", 1),
        (2, t(1), 1, "add", 1),          # same game twice: counted once
        (3, t(2), 1, "add", 2),          # already owned by user 1
        (4, t(3), 1, "checkout", 7),     # a closing that carries a game: the game is ignored
        (5, t(4), 1, "add", 3),
        (6, t(5), 1, "logout", None),    # drops {3}
        (7, t(6), 1, "checkout", None),  # empty cart: nothing
        (8, t(7), 1, "add", 1),
        (9, t(8), 1, "checkout", None),  # game 1 again: bought earlier
        (10, t(9), 2, "add", None),      # add without a game: ignored
        (11, t(10), 2, "Add", 4),        # odd kind: ignored
        (12, t(11), 2, "add", 9),        # unknown game
        (12, t(11), 2, "add", 9),        # redelivered copy
        (13, t(100), 2, "add", 4),       # a later hour bucket
        (14, t(99), 2, "checkout", None),  # earlier in time than event 13 though later in the log
        (15, t(200), 3, "add", 4),       # stays open
    ]
    got = run(spark, log, segment_events=2)
    assert got == model(log)
    open_items, checkouts, abandoned, bought, rejected = got
    assert open_items == {(2, 4), (3, 4)}
    assert abandoned == {(6, 1, 1)}
    assert bought == {(dt.date(2025, 1, 1), 1, 1)}
    assert rejected == {(4, 1, 2, "owned"), (9, 1, 1, "bought_earlier"), (14, 2, 9, "unknown_game")}


def test_a_busy_hour_of_one_user_is_cut_into_many_segments(spark):
    log = [(k, T0 + dt.timedelta(seconds=k // 3), 7 if k % 10 else 8, "checkout" if k % 17 == 0 else "add", k % 50) for k in range(3000)]
    segments = carts._segmented(spark.createDataFrame(log, schemas.CART_EVENTS), segment_events=500)
    sizes = {(r.user_id, r._segment): r["count"] for r in segments.groupBy("user_id", "_segment").count().collect()}
    assert sizes[8, 0] == 300 and len(sizes) > 900 and max(n for (user, _), n in sizes.items() if user == 7) <= 3


def test_event_quality_reasons(spark):
    log = [
        (1, T0, 1, "add", 1), (1, T0, 1, "add", 1),
        (2, T0, 1, "ADD", 1),
        (3, T0, 1, "add", None),
        (4, T0, 1, "add", 99),
        (5, T0, 1, "logout", 3),
        (6, T0, 1, "checkout", None),
    ]
    df = spark.createDataFrame(log, schemas.CART_EVENTS)
    games = spark.createDataFrame(GAMES, schemas.GAMES)
    got = {tuple(r) for r in carts.event_quality(df, games).collect()}
    assert got == {
        (1, "redelivered", 2), (2, "bad_kind", 1), (3, "add_without_game", 1),
        (4, "unknown_game", 1), (5, "closing_with_game", 1),
    }


def test_line_prices_truncate_per_line(spark):
    open_items = spark.createDataFrame([(1, 1), (1, 2)], "user_id long, game_id long")
    games = spark.createDataFrame(
        [(1, "a", 75, 19, 2, dt.date(2020, 1, 1)), (2, "b", 50, 19, 2, dt.date(2020, 1, 1))], schemas.GAMES
    )
    lines = carts.cart_lines(open_items, games)
    assert sorted(r.line_price for r in lines.collect()) == [9, 14]
    assert [tuple(r) for r in carts.cart_totals(lines).collect()] == [(1, 2, 23)]


def test_kept_carts_give_the_open_ones_without_reading_the_log_again(spark):
    log = [(1, T0, 1, "add", 1), (2, T0, 1, "checkout", None), (3, T0, 1, "add", 2), (3, T0, 1, "add", 2), (4, T0, 1, "add", 3), (5, T0, 2, "add", 1), (6, T0, 2, "logout", None)]
    kept = carts.Carts(spark.createDataFrame(log, schemas.CART_EVENTS), persist=True)
    found = kept.open_items()
    assert "InMemoryTableScan" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, 2), (1, 3)]
    kept.release()
