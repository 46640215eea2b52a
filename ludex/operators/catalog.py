"""Catalog views, search and facets.

The catalog is every game whose developer is a known account, shown with that account's name.
Views narrow or rank it; decorations add tags, display columns and the signed-in user's
ownership; facets narrow a page by year, list price and tags. Rankings aggregate the fact
table per game *before* joining the catalog, so the join sees one row per game and a hit
game's millions of purchases are folded map-side by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.money import price_change_pct
from ludex.functions.text import contains_like
from ludex.operators.ordering import ordinal, top_k
from ludex.sources.store import Store

CATALOG_COLUMNS = ["game_id", "name", "discount", "price", "developer", "publish_date"]

# Store presets of the year and list-price filters, as (lo, hi] bounds.
YEAR_PRESETS = [(0, 2000), (2000, 2010), (2010, 2015), (2015, 2020), (0, 2020)]
PRICE_PRESETS = [(0, 50), (0, 100), (100, 2000), (-1, 0), (-1, 2000)]


def catalog(s: Store) -> DataFrame:
    """Every game whose developer_id is a user, with developer = that user's name."""
    developers = s.users.select(F.col("user_id").alias("developer_id"), F.col("name").alias("developer"))
    return s.games.join(developers, "developer_id", "inner").select(*CATALOG_COLUMNS)


def release_cutoff(as_of: Column, compat: bool = False) -> Column:
    """The day new releases must come after: as_of one month earlier (month end if that day
    does not exist). With compat, never earlier than 31 December of the year before as_of,
    as the legacy page computed it (so in January, December releases drop out)."""
    cutoff = F.add_months(as_of, -1)
    if compat:
        cutoff = F.greatest(cutoff, F.date_sub(F.trunc(as_of, "year"), 1))
    return cutoff


def new_releases(s: Store, as_of: str, compat: bool = False) -> DataFrame:
    """Catalog games published strictly after the cutoff, future releases included."""
    cutoff = release_cutoff(F.to_date(F.lit(as_of)), compat)
    return catalog(s).where(F.col("publish_date") > cutoff)


def copies_per_game(purchases: DataFrame) -> DataFrame:
    """Purchase rows per game (partial aggregation absorbs hot games before the shuffle)."""
    return purchases.groupBy("game_id").agg(F.count(F.lit(1)).alias("copies"))


def mean_rating_per_game(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("game_id").agg(F.avg(F.col("rating").cast("double")).alias("rating"))


def best_sellers(s: Store, k: int = 100) -> DataFrame:
    """Top k catalog games by all-time copies, ties by game_id; unsold games are absent."""
    ranked = catalog(s).join(copies_per_game(s.purchases), "game_id", "inner")
    out = top_k(ranked, [F.col("copies").desc(), F.col("game_id")], k)
    return out.select(*CATALOG_COLUMNS, "copies", F.col("rank").cast("int"))


def top_rated(s: Store, k: int = 100) -> DataFrame:
    """Top k catalog games by mean rating over every review; unreviewed games are absent."""
    ranked = catalog(s).join(mean_rating_per_game(s.reviews), "game_id", "inner")
    out = top_k(ranked, [F.col("rating").desc(), F.col("game_id")], k)
    return out.select(*CATALOG_COLUMNS, "rating", F.col("rank").cast("int"))


def _on_sale(df: DataFrame) -> DataFrame:
    discounted = df.where(F.col("discount") < 100)
    out = ordinal(discounted, [F.col("discount"), F.col("game_id")])
    return out.select(*CATALOG_COLUMNS, F.col("rank").cast("int"))


def on_sale(s: Store) -> DataFrame:
    """Catalog games paying under 100% of list price, ranked deepest cut first."""
    return _on_sale(catalog(s))


def owned_games(purchases: DataFrame, user_id: int) -> DataFrame:
    """Distinct games one user owns (the filter reaches the Parquet scan)."""
    return purchases.where(F.col("user_id") == F.lit(user_id)).select("game_id").distinct()


def unowned_on_sale(s: Store, user_id: int) -> DataFrame:
    """Discounted catalog games the user does not own, ranked deepest cut first."""
    unowned = catalog(s).join(owned_games(s.purchases, user_id), "game_id", "left_anti")
    return _on_sale(unowned)


def search(s: Store, text: str) -> DataFrame:
    """Catalog games whose name contains `text` under the store's LIKE rules."""
    return catalog(s).where(contains_like(F.col("name"), text))


def genre_lists(genres: DataFrame) -> DataFrame:
    """Per game, its distinct tags as stored, sorted by code point."""
    return genres.groupBy("game_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))


def with_genres(df: DataFrame, s: Store) -> DataFrame:
    """Attach each game's tag list; an untagged game gets an empty list."""
    tags = genre_lists(s.genres)
    return df.join(tags, "game_id", "left").withColumn(
        "genres", F.coalesce(F.col("genres"), F.array().cast("array<string>"))
    )


def with_ownership(df: DataFrame, s: Store, user_id: int) -> DataFrame:
    """can_add is false for games the user already owns, true otherwise."""
    owned = owned_games(s.purchases, user_id).withColumn("_owned", F.lit(True))
    return (
        df.join(owned, "game_id", "left")
        .withColumn("can_add", F.col("_owned").isNull())
        .drop("_owned")
    )


def with_display(df: DataFrame) -> DataFrame:
    """Add the shown price change and the release year."""
    return df.withColumns(
        {"price_change_pct": price_change_pct(F.col("discount")), "year": F.year("publish_date")}
    )


def facet_year(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Keep lo < year(publish_date) <= hi; a None bound is open."""
    year = F.year("publish_date")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (year > F.lit(lo))
    if hi is not None:
        cond = cond & (year <= F.lit(hi))
    return df.where(cond)


def facet_price(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Keep lo < price <= hi on the list price, ignoring the discount."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("price") > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("price") <= F.lit(hi))
    return df.where(cond)


def facet_genres(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Keep rows whose `genres` list holds every wanted tag, compared exactly.

    This is relational division, done per row as an array difference: no shuffle.
    """
    wanted = sorted(set(wanted))
    if not wanted:
        return df
    want = F.array(*[F.lit(w) for w in wanted])
    return df.where(F.size(F.array_except(want, F.col("genres"))) == 0)


# The storefront's views, by the name a page selects them with.
VIEWS = ("store", "new_release", "best_seller", "high_rating", "on_sale", "search")


def browse(
    s: Store, view: str, user_id: int, text: str | None = None, as_of: str | None = None,
    year: tuple[int | None, int | None] = (None, None), price: tuple[int | None, int | None] = (None, None),
    wanted: Iterable[str] = (),
) -> DataFrame:
    """One storefront page: a view, decorated with tags, display columns and the user's
    ownership, then the year, price and tag filters together. Filters apply after the view
    is cut, so a ranked view keeps its ranks and never gains games beyond its cut."""
    if view == "store":
        page = catalog(s)
    elif view == "new_release":
        if as_of is None:
            raise ValueError("the new-release view needs as_of")
        page = new_releases(s, as_of)
    elif view == "best_seller":
        page = best_sellers(s)
    elif view == "high_rating":
        page = top_rated(s)
    elif view == "on_sale":
        page = on_sale(s)
    elif view == "search":
        page = search(s, text or "")
    else:
        raise ValueError(f"view must be one of {VIEWS}, got {view!r}")
    decorated = with_ownership(with_display(with_genres(page, s)), s, user_id)
    return facet_genres(facet_price(facet_year(decorated, *year), *price), wanted)
