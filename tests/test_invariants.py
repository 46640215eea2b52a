"""Invariants that hold between jobs on the bundled stores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludex.operators import carts, reports
from ludex.sources.store import load_store
from tests.conftest import store_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(request, spark):
    return load_store(spark, store_root(request.param))


def totals(df):
    row = df.agg(F.sum("copies").alias("c"), F.sum("income").alias("i")).first()
    return row.c, round(row.i, 6)


def test_game_and_developer_reports_reconcile(store):
    window = ("2019-12-31", "2021-01-01")
    assert totals(reports.sales_report(store, *window, "copies")) == totals(reports.top_developers(store, *window, "income"))


def test_unbounded_report_counts_every_purchase_of_a_known_game(store):
    known = store.purchases.join(store.games.select("game_id"), "game_id", "left_semi").count()
    assert totals(reports.sales_report(store, None, None, "copies"))[0] == known


def test_genre_report_never_exceeds_tags_times_sales(store):
    per_game = reports.game_sales(store, None, None)
    tagged = per_game.join(store.genres, "game_id").agg(F.sum("copies")).first()[0]
    assert totals(reports.popular_genres(store, None, None, "copies"))[0] == tagged


def test_replaying_a_settled_log_buys_nothing(store):
    structure = carts.Carts(store.cart_events)
    bought, _ = carts.settle(structure.checkout_items(), store.games, store.purchases)
    recorded = store.purchases.unionByName(bought.select(*store.purchases.columns))
    again, rejected = carts.settle(structure.checkout_items(), store.games, recorded)
    assert again.count() == 0
    assert rejected.where("reason = 'bought_earlier'").count() == 0
