"""Per-key pages: the one-key form equals the all-key form cut to that key, and the
storefront's page dispatcher matches the named pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludex.operators import catalog, views
from ludex.plans import storefront
from ludex.sources.store import load_store
from tests.conftest import rows_of_spark, store_root


@pytest.fixture(scope="module")
def store(spark):
    return load_store(spark, store_root("sf0.01"))


def test_game_detail_one_key(store):
    assert rows_of_spark(views.game_detail(store, game_id=1)) == rows_of_spark(views.game_detail(store).where("game_id = 1"))


def test_library_one_key(store):
    assert rows_of_spark(views.library(store, user_id=2)) == rows_of_spark(views.library(store).where("user_id = 2"))


@pytest.mark.parametrize("compat", [False, True])
def test_dashboard_one_key(store, compat):
    one = views.developer_dashboard(store, compat=compat, developer_id=4)
    everyone = views.developer_dashboard(store, compat=compat).where("developer_id = 4")
    assert rows_of_spark(one) == rows_of_spark(everyone)


def test_cards_and_accounts_one_key(store):
    for view in (views.masked_cards, views.bank_accounts):
        user = view(store).select("user_id").first().user_id
        assert rows_of_spark(view(store, user_id=user)) == rows_of_spark(view(store).where(F.col("user_id") == user))


def test_owned_and_addable_split_the_catalog(store):
    flagged = catalog.with_ownership(catalog.catalog(store), store, 3)
    assert flagged.count() == catalog.catalog(store).count()
    owned = flagged.where("NOT can_add").select("game_id")
    assert rows_of_spark(owned) == rows_of_spark(
        catalog.catalog(store).join(catalog.owned_games(store.purchases, 3), "game_id", "left_semi").select("game_id")
    )


def test_browse_views(store):
    plain = catalog.browse(store, "store", 3)
    assert plain.count() == catalog.catalog(store).count()
    ranked = catalog.browse(store, "high_rating", 3, year=(0, 2020))
    assert ranked.where("rank > 100").count() == 0
    with pytest.raises(ValueError):
        catalog.browse(store, "wishlist", 3)


@pytest.mark.parametrize(("job", "key"), [("masked_cards", "user_id"), ("bank_accounts_by_user", "user_id"), ("game_reviews", "game_id")])
def test_one_keys_page_is_its_part_of_the_whole(spark, job, key):
    root = store_root("sf0.001")
    whole = getattr(storefront, job)(spark, root)
    one = whole.select(key).first()[0]
    assert rows_of_spark(getattr(storefront, job)(spark, root, one)) == rows_of_spark(whole.where(f"{key} = {one}"))
