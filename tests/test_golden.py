"""Golden cases on small hand-built stores: one assertion per rule the store's pages follow."""

from __future__ import annotations

import datetime as dt

import pytest

from ludex.operators import catalog, ingest, reports, views
from ludex.sources import schemas
from ludex.sources.store import Store

D = dt.date


def make_store(spark, **tables) -> Store:
    frames = {name: spark.createDataFrame(tables.get(name, []), schema) for name, schema in schemas.ALL_TABLES.items()}
    return Store(**frames)


@pytest.fixture(scope="module")
def store(spark):
    users = [
        (1, "manager", "m@x", False, False, True),
        (2, "Dev Two", "d2@x", False, True, False),
        (3, "gamer", "g3@x", True, False, False),
        (4, "both", "b4@x", True, True, False),
    ]
    games = [
        # game_id, name, discount, price, developer_id, publish_date
        (10, "Arena 50% Off", 75, 19, 2, D(2025, 2, 28)),
        (11, "arena_two", 100, 50, 2, D(2025, 3, 1)),
        (12, "Ärena", 150, 0, 2, D(2024, 12, 31)),
        (13, "Orphan Arena", 50, 10, 99, D(2026, 1, 1)),   # developer matches no user
        (14, "Back\\slash", -5, 2000, 2, D(2010, 6, 1)),
        (15, "Old", 100, 100, 2, D(2000, 1, 1)),
    ]
    genres = [("action", 10), ("fps", 10), ("Action", 11), (" rpg", 12), ("action", 99)]
    purchases = [(D(2020, 5, 1), 10, 3), (D(2020, 6, 1), 10, 4), (D(2021, 1, 1), 11, 3), (D(2019, 12, 31), 12, 3)]
    reviews = [(1, 5, "great", 3, 10), (2, 1, "", 3, 10), (3, 9, "off scale", 4, 10), (4, 3, "b", 3, 14)]
    # Card numbers and emails here are made up for the test.
    cards = [(4100000000000042, "01/27", "G", 3), (4100000000001234, "1/28", "G", 3)]
    return make_store(spark, users=users, games=games, genres=genres, purchases=purchases, reviews=reviews,
                      payment_information=cards)


def ids(df, col="game_id"):
    return sorted(r[col] for r in df.select(col).collect())


def test_catalog_drops_games_of_unknown_developers(store):
    assert ids(catalog.catalog(store)) == [10, 11, 12, 14, 15]


def test_new_releases_month_end_cutoff(store):
    # 2025-03-31 one month earlier is 2025-02-28 (no 31 February): 28 February itself is out.
    assert ids(catalog.new_releases(store, "2025-03-31")) == [11]
    assert ids(catalog.new_releases(store, "2025-03-15")) == [10, 11]


def test_new_releases_compat_january(store):
    # In January the legacy cutoff is 31 December of the year before: December releases drop.
    assert ids(catalog.new_releases(store, "2025-01-20")) == [10, 11, 12]
    assert ids(catalog.new_releases(store, "2025-01-20", compat=True)) == [10, 11]


def test_search_wildcards_and_case(store):
    assert ids(catalog.search(store, "ARENA")) == [10, 11]          # Ä is not folded
    assert ids(catalog.search(store, "50%")) == [10]                # % in the text is a wildcard
    assert ids(catalog.search(store, "two_")) == []                  # _ needs exactly one character
    assert ids(catalog.search(store, "na_t")) == [11]
    assert ids(catalog.search(store, "ren_")) == [10, 11, 12]
    assert ids(catalog.search(store, "k\\s")) == [14]               # backslash is an ordinary character


def test_facets_are_half_open(store):
    page = catalog.catalog(store)
    assert ids(catalog.facet_year(page, 2000, 2010)) == [14]         # 2000 is out, 2010 is in
    assert ids(catalog.facet_price(page, 0, 50)) == [10, 11]          # free games are out, 50 is in
    assert ids(catalog.facet_price(page, -1, 0)) == [12]
    tagged = catalog.with_genres(page, store)
    assert ids(catalog.facet_genres(tagged, ["action", "fps"])) == [10]
    assert ids(catalog.facet_genres(tagged, [])) == [10, 11, 12, 14, 15]


def test_on_sale_counts_negative_discounts(store):
    ranked = [(r.game_id, r.rank) for r in catalog.on_sale(store).orderBy("rank").collect()]
    assert ranked == [(14, 1), (10, 2)]


def test_display_columns(store):
    shown = {r.game_id: (r.price_change_pct, r.year) for r in catalog.with_display(catalog.catalog(store)).collect()}
    assert shown[10] == (-25, 2025) and shown[12] == (50, 2024)


def test_dashboard_truncates_once_per_game(store):
    rows = {r.game_id: r for r in views.developer_dashboard(store).collect()}
    assert rows[10].copies == 2 and rows[10].income == 28           # 2 * 75 * 19 / 100 = 28.5
    assert rows[15].copies == 0 and rows[15].avg_rating is None and rows[15].genres == []
    compat = {r.game_id: r for r in views.developer_dashboard(store, compat=True).collect()}
    assert compat[10].copies == 6 and compat[10].income == 85       # three reviews triple the sales
    assert compat[10].avg_rating == rows[10].avg_rating


def test_library_hides_empty_comments(store):
    lines = {(r.game_id, r.review_id): r.review_text for r in views.library(store, user_id=3).collect()}
    assert lines[(10, 1)] == '"great", (5) stars '
    assert lines[(10, 2)] is None
    assert lines[(11, None)] is None


def test_masked_cards_keep_leading_zeros(store):
    assert sorted(r.last4 for r in views.masked_cards(store).collect()) == ["0042", "1234"]


def test_roles(store):
    assert {r.user_id: r.role for r in views.user_roles(store).collect()} == {1: "manager", 2: "developer", 3: "gamer", 4: "gamer"}


def test_report_window_is_exclusive(store):
    sales = reports.sales_report(store, "2019-12-31", "2021-01-01", "income")
    assert [(r.game_id, r.copies, r.income, r.rank) for r in sales.orderBy("rank").collect()] == [(10, 2, 28.5, 1)]
    everything = reports.sales_report(store, None, None, "copies")
    assert ids(everything) == [10, 11, 12]
    with pytest.raises(ValueError):
        reports.sales_report(store, None, None, "revenue")


def test_genre_report_counts_each_tag_in_full(store):
    by_genre = {r.genre: (r.copies, r.income) for r in reports.popular_genres(store, None, None, "copies").collect()}
    assert by_genre == {"action": (2, 28.5), "fps": (2, 28.5), "Action": (1, 50.0), " rpg": (1, 0.0)}


def test_enforce_unique(spark):
    table = spark.createDataFrame([("a",)], "email string")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "c")], "seq long, email string")
    accepted, conflicts = ingest.enforce_unique(batch, table, ["email"])
    assert sorted(r.seq for r in accepted.collect()) == [2, 4]
    assert sorted((r.seq, r.reason) for r in conflicts.collect()) == [(1, "in_table"), (3, "earlier_in_batch")]


def test_assign_ids_continue_after_the_maximum(spark):
    table = spark.createDataFrame([(7,), (3,)], "review_id long")
    new = spark.createDataFrame([(30,), (10,), (20,)], "seq long")
    got = sorted((r.seq, r.review_id) for r in ingest.assign_ids(new, table, "review_id").collect())
    assert got == [(10, 8), (20, 9), (30, 10)]
    empty = spark.createDataFrame([], "review_id long")
    assert sorted(r.review_id for r in ingest.assign_ids(new, empty, "review_id").collect()) == [1, 2, 3]


def test_unknown_games_and_users_are_orphans(store):
    from ludex.operators.integrity import orphans

    got = {(r.table_name, r.column_name, r.row_key, r.missing_id) for r in orphans(store).collect()}
    assert ("games", "developer_id", "13", 99) in got
    assert ("genres", "game_id", "action|99", 99) in got
    assert all(r[0] != "purchases" for r in got)
