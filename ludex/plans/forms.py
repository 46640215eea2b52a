"""Form-log ingestion jobs: check posts, apply each route to its table, publish the rows that
it adds or changes and quarantine the refused posts with their reasons.

Every job judges posts by the tables as given, so it gives the same result however often it is
rerun. Rules that hold across routes, such as an email that is free for a signup and for a change
of address, need the whole log in order: see ludex.streaming.forms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import ingest, reports
from ludex.plans.common import given_store, store_warehouse
from ludex.plans.reporting import END, START
from ludex.sources.published import publish_rows
from ludex.sources.snapshots import write_and_reload, write_snapshot

# Which table each route changes, and the operator that applies a batch of its posts.
ROUTE_TABLES: dict[str, tuple[str, Callable[[DataFrame, DataFrame], ingest.Applied]]] = {
    "signup": ("users", ingest.register_users),
    "security": ("users", ingest.update_emails),
    "upload": ("games", ingest.publish_games),
    "add_review": ("reviews", ingest.add_reviews),
    "add_genre": ("genres", ingest.tag_genres),
    "add_card": ("payment_information", ingest.add_cards),
    "bankaccount": ("bank_account", ingest.add_bank_accounts),
}
# Order routes are applied in by the whole-log job: accounts first, so that later posts can
# refer to accounts created in the same log; games before the discounts that change them.
ROUTE_ORDER = ["signup", "security", "upload", "update_discount", "add_review", "add_genre", "add_card", "bankaccount"]


def conform_form_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct post with ok and the name of its first problem."""
    return ingest.conform(given_store(spark, root).form_posts).select("seq", "route", "ok", "reason")


def quarantine(posts: DataFrame, results: DataFrame) -> DataFrame:
    """The refused posts as they arrived (one copy per seq), with the refusal reason."""
    refused = results.where(F.col("status") == "rejected").select("seq", "reason")
    return posts.dropDuplicates(["seq"]).join(refused, "seq", "inner")


def _apply_route(spark: SparkSession, root: str, route: str) -> DataFrame:
    s = given_store(spark, root)
    table, operator = ROUTE_TABLES[route]
    applied = operator(s.table(table), s.form_posts)
    warehouse = store_warehouse(spark, root)
    results = write_and_reload(applied.results, warehouse, f"{route}_results")
    for kind, rows in (("added", applied.added), ("changed", applied.changed)):
        if rows is not None:
            publish_rows(rows, warehouse, table, kind)
    write_snapshot(quarantine(s.form_posts, results), warehouse, f"{route}_quarantine")
    return results


def register_users(spark: SparkSession, root: str) -> DataFrame:
    return _apply_route(spark, root, "signup")


def publish_games(spark: SparkSession, root: str) -> DataFrame:
    return _apply_route(spark, root, "upload")


def add_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _apply_route(spark, root, "add_review")


def tag_genres(spark: SparkSession, root: str) -> DataFrame:
    return _apply_route(spark, root, "add_genre")


def add_cards(spark: SparkSession, root: str) -> DataFrame:
    return _apply_route(spark, root, "add_card")


def add_bank_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _apply_route(spark, root, "bankaccount")


def update_emails(spark: SparkSession, root: str) -> DataFrame:
    return _apply_route(spark, root, "security")


def update_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Old and new discount of each game changed by the discount posts (last post wins)."""
    s = given_store(spark, root)
    warehouse = store_warehouse(spark, root)
    changes = write_and_reload(ingest.discount_changes(s.games, s.form_posts), warehouse, "discount_changes")
    _publish_discounts(s.games, changes, warehouse)
    return changes


def _publish_discounts(games: DataFrame, changes: DataFrame, warehouse: str) -> DataFrame:
    """Publish the changed games; returns them."""
    changed = games.drop("discount").join(changes.select("game_id", F.col("new_discount").alias("discount")), "game_id")
    return publish_rows(changed, warehouse, "games", "changed")


def sales_report_after_discount_updates(
    spark: SparkSession, root: str, start: str | None = START, end: str | None = END
) -> DataFrame:
    """Apply the discount posts, publish the changed games, then rerun the per-game sales
    report with them: past sales are restated at the new discounts."""
    s = given_store(spark, root)
    changed = _publish_discounts(s.games, ingest.discount_changes(s.games, s.form_posts), store_warehouse(spark, root))
    updated = s.games.join(changed.select("game_id"), "game_id", "left_anti").unionByName(changed)
    return reports.sales_report(s.replace(games=updated), start, end, "income")


def apply_route(table: DataFrame, posts: DataFrame, route: str) -> tuple[DataFrame, DataFrame]:
    """Apply one route's posts to the table it changes: (next table, per-post results)."""
    if route == "update_discount":
        changes, next_table = ingest.update_discounts(table, posts)
        return next_table, _discount_results(ingest.route_batch(posts, route), changes)
    applied = ROUTE_TABLES[route][1](table, posts)
    return applied.table, applied.results.select("seq", "status", "reason")


def route_table(route: str) -> str:
    return "games" if route == "update_discount" else ROUTE_TABLES[route][0]


def unrouted_results(posts: DataFrame) -> DataFrame:
    """Posts to a route the store does not have: rejected as bad_route."""
    return (
        posts.where(~F.col("route").isin(*ROUTE_ORDER) | F.col("route").isNull())
        .dropDuplicates(["seq"])
        .select("seq", "route", F.lit("rejected").alias("status"), F.lit("bad_route").alias("reason"))
    )


def _discount_results(batch: DataFrame, changes: DataFrame) -> DataFrame:
    """Per discount post: accepted when it is its game's winning post for a known game."""
    winners = (
        batch.where("ok").groupBy("game_id").agg(F.max("seq").alias("seq"))
        .join(changes.select("game_id"), "game_id", "left_semi")
        .select("seq", F.lit(True).alias("_won"))
    )
    marked = batch.join(winners, "seq", "left")
    status = F.when(F.col("_won").isNotNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    reason = (
        F.when(~F.col("ok"), F.col("reason"))
        .when(F.col("_won").isNull(), F.lit("superseded_or_unknown_game"))
    )
    return marked.select("seq", status.alias("status"), reason.alias("reason"))
