"""From the logs to the storefront's pages in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import carts, catalog, ingest
from ludex.plans.common import given_store, store_warehouse
from ludex.plans.forms import quarantine
from ludex.sources import schemas
from ludex.sources.snapshots import current_version, write_snapshots_together
from ludex.sources.store import Store

SNAPSHOT = "storefront"
# Per table, the route whose posts add rows to it.
ADDING = {
    "users": ("signup", ingest.register_users),
    "games": ("upload", ingest.publish_games),
    "genres": ("add_genre", ingest.tag_genres),
    "reviews": ("add_review", ingest.add_reviews),
}


def storefront_changes(s: Store) -> dict[str, DataFrame]:
    """What the logs add to the store's tables, the new discounts, and the refused posts.

    Every change is worked out from the given tables, so none sees another and a rerun over the
    same logs gives the same.
    """
    changes, refused = {}, []
    for table, (route, apply) in ADDING.items():
        applied = apply(s.table(table), s.form_posts)
        changes[f"{table}_added"] = applied.added.select(*schemas.STORE_TABLES[table].fieldNames())
        refused.append(applied.results.where("status = 'rejected'").select("seq", "status", "reason"))
    discounts = ingest.route_batch(s.form_posts, "update_discount")
    refused.append(discounts.where(~F.col("ok")).select("seq", F.lit("rejected").alias("status"), "reason"))
    changes["discounts"] = ingest.discount_changes(s.games, s.form_posts).select("game_id", "new_discount")
    bought, _ = carts.settle(carts.Carts(s.cart_events).checkout_items(), s.games, s.purchases)
    changes["purchases_added"] = bought.select(*schemas.PURCHASES.fieldNames())
    changes["quarantine"] = quarantine(s.form_posts, reduce(DataFrame.unionByName, refused))
    return changes


def with_changes(s: Store, changes: dict[str, DataFrame]) -> Store:
    """The given tables with the changes of storefront_changes() laid over them."""
    tables = {t: s.table(t).unionByName(changes[f"{t}_added"]) for t in ("users", "genres", "reviews", "purchases")}
    games = s.games.join(changes["discounts"], "game_id", "left").withColumn("discount", F.coalesce("new_discount", "discount"))
    return s.replace(games=games.select(*s.games.columns).unionByName(changes["games_added"]), **tables)


def game_pages(s: Store) -> DataFrame:
    """One row per game of a known developer, with its copies, mean rating and genre tags."""
    pages = catalog.catalog(s).join(catalog.copies_per_game(s.purchases), "game_id", "left")
    pages = pages.join(catalog.mean_rating_per_game(s.reviews).withColumnRenamed("rating", "avg_rating"), "game_id", "left")
    pages = catalog.with_genres(pages, s).withColumn("copies", F.coalesce("copies", F.lit(0)))
    return pages.select("game_id", "name", "discount", "price", "developer", "publish_date", "copies", "avg_rating", "genres")


def published_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages as last refreshed; FileNotFoundError if they never were."""
    current = current_version(spark, store_warehouse(spark, root), SNAPSHOT)
    if current is None:
        raise FileNotFoundError(f"no storefront has been published for {root}")
    return game_pages(with_changes(given_store(spark, root), _Parts(spark, current[1])))


class _Parts(dict):
    """The tables of a published snapshot, each read when it is asked for."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __missing__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def refresh_storefront(spark: SparkSession, root: str) -> DataFrame:
    """Apply the form log and the click log to the store, publish all changes together, and build
    the game pages from what was published.

    Accounts, games, tags, reviews and purchases become visible at once. A run that stops before
    leaves the former pages in place, and a second run on the same logs adds nothing.
    """
    s = given_store(spark, root)
    written = write_snapshots_together(storefront_changes(s), store_warehouse(spark, root), SNAPSHOT)
    return game_pages(with_changes(s, written))
