"""Storefront pages as jobs over a store folder.

Each function takes (spark, root) with `root` holding the store tables, plus the page's
parameters, and returns the page for every key at once where the page is per key. The
defaults describe one demo page each: the reporting date, a signed-in user and a search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import catalog as cat
from ludex.operators import views
from ludex.plans.common import open_store

AS_OF = "2025-03-15"
JANUARY_AS_OF = "2025-01-20"
SIGNED_IN_USER = 3

DECORATED = ["genres", "price_change_pct", "year", "can_add"]


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every game with its developer's name."""
    return cat.catalog(open_store(spark, root))


def new_releases(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Games published after the same day one month before as_of, future dates included."""
    return cat.new_releases(open_store(spark, root), as_of)


def new_releases_compat(spark: SparkSession, root: str, as_of: str = JANUARY_AS_OF) -> DataFrame:
    """New releases with the legacy page's January cutoff (December releases drop out)."""
    return cat.new_releases(open_store(spark, root), as_of, compat=True)


def best_sellers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return cat.best_sellers(open_store(spark, root), k)


def top_rated(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return cat.top_rated(open_store(spark, root), k)


def on_sale(spark: SparkSession, root: str) -> DataFrame:
    return cat.on_sale(open_store(spark, root))


def search_games(spark: SparkSession, root: str, text: str = "arena") -> DataFrame:
    return cat.search(open_store(spark, root), text)


def games_with_genres(spark: SparkSession, root: str) -> DataFrame:
    s = open_store(spark, root)
    return cat.with_genres(cat.catalog(s), s).select("game_id", "genres")


def ownership_flags(spark: SparkSession, root: str, user_id: int = SIGNED_IN_USER) -> DataFrame:
    s = open_store(spark, root)
    return cat.with_ownership(cat.catalog(s), s, user_id).select("game_id", "can_add")


def catalog_display(spark: SparkSession, root: str) -> DataFrame:
    return cat.with_display(cat.catalog(open_store(spark, root)))


def facet_year(spark: SparkSession, root: str, lo: int = 2010, hi: int = 2015) -> DataFrame:
    page = cat.facet_year(cat.catalog(open_store(spark, root)), lo, hi)
    return page.withColumn("year", F.year("publish_date"))


def facet_price(spark: SparkSession, root: str, lo: int = 0, hi: int = 50) -> DataFrame:
    return cat.facet_price(cat.catalog(open_store(spark, root)), lo, hi)


def facet_genres(spark: SparkSession, root: str, wanted: tuple[str, ...] = ("action", "fps")) -> DataFrame:
    s = open_store(spark, root)
    return cat.facet_genres(cat.with_genres(cat.catalog(s), s), wanted).select(*cat.CATALOG_COLUMNS, "genres")


def unowned_on_sale(spark: SparkSession, root: str, user_id: int = SIGNED_IN_USER) -> DataFrame:
    return cat.unowned_on_sale(open_store(spark, root), user_id)


def browse_catalog(
    spark: SparkSession, root: str, user_id: int = SIGNED_IN_USER,
    year: tuple[int, int] = (0, 2020), price: tuple[int, int] = (0, 100), wanted: tuple[str, ...] = ("action",),
) -> DataFrame:
    """The best-seller page for a signed-in user with the year, price and tag filters."""
    page = cat.browse(open_store(spark, root), "best_seller", user_id, year=year, price=price, wanted=wanted)
    return page.select(*cat.CATALOG_COLUMNS, "copies", "rank", *DECORATED)


def browse_search(
    spark: SparkSession, root: str, text: str = "r_n", user_id: int = SIGNED_IN_USER,
    year: tuple[int, int] = (2000, 2020), price: tuple[int, int] = (0, 50), wanted: tuple[str, ...] = (),
) -> DataFrame:
    """A search page for a signed-in user with the year, price and tag filters."""
    page = cat.browse(open_store(spark, root), "search", user_id, text=text, year=year, price=price, wanted=wanted)
    return page.select(*cat.CATALOG_COLUMNS, *DECORATED)


def game_detail(spark: SparkSession, root: str, game_id: int | None = None) -> DataFrame:
    return views.game_detail(open_store(spark, root), game_id)


def game_reviews(spark: SparkSession, root: str, game_id: int | None = None) -> DataFrame:
    return views.game_reviews(open_store(spark, root), game_id)


def gamer_library(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    return views.library(open_store(spark, root), user_id)


def developer_dashboard(spark: SparkSession, root: str, developer_id: int | None = None) -> DataFrame:
    return views.developer_dashboard(open_store(spark, root), developer_id=developer_id)


def developer_dashboard_compat(spark: SparkSession, root: str, developer_id: int | None = None) -> DataFrame:
    return views.developer_dashboard(open_store(spark, root), compat=True, developer_id=developer_id)


def masked_cards(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    return views.masked_cards(open_store(spark, root), user_id)


def bank_accounts_by_user(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    return views.bank_accounts(open_store(spark, root), user_id)


def user_roles(spark: SparkSession, root: str) -> DataFrame:
    return views.user_roles(open_store(spark, root))
