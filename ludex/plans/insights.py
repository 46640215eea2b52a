"""Store insights beyond the storefront pages: monthly sales, the cart funnel per game, and
what each developer is owed and where it would be paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.money import cents, units
from ludex.functions.text import strip_whitespace
from ludex.operators import carts
from ludex.plans.common import open_store


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month of purchase: copies, income at current prices and distinct buyers.

    Purchases are counted per (game, month) first, so the join with games sees one row per
    game and month; buyers are counted per month with a distinct aggregate.
    """
    s = open_store(spark, root)
    bought = s.purchases.join(s.games.select("game_id"), "game_id", "left_semi")
    month = F.trunc("purchase_date", "month").alias("month")
    per_game = s.purchases.groupBy("game_id", month).agg(F.count(F.lit(1)).alias("copies"))
    valued = per_game.join(s.games.select("game_id", "price", "discount"), "game_id", "inner").withColumn(
        "cents", F.col("copies") * cents(F.col("price"), F.col("discount"))
    )
    totals = valued.groupBy("month").agg(F.sum("copies").alias("copies"), F.sum("cents").alias("cents"))
    buyers = bought.groupBy(month).agg(F.count_distinct("user_id").alias("buyers"))
    return totals.join(buyers, "month", "inner").select("month", "copies", units(F.col("cents")).alias("income"), "buyers")


def cart_funnel_by_game(spark: SparkSession, root: str) -> DataFrame:
    """Per game put in any cart: how many carts held it, how many checkouts bought it, how
    many carts holding it were dropped at logout or are still open, and bought / carts."""
    s = open_store(spark, root)
    structure = carts.Carts(s.cart_events)
    held = structure.carts.select(F.explode("games").alias("game_id"), F.col("closing.kind").alias("kind"))
    bought, _ = carts.settle(structure.checkout_items(), s.games, s.purchases)
    per_game = held.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count(F.when(F.col("kind") == "logout", 1)).alias("dropped"),
        F.count(F.when(F.col("kind").isNull(), 1)).alias("still_open"),
    )
    sold = bought.groupBy("game_id").agg(F.count(F.lit(1)).alias("bought"))
    return (
        per_game.join(sold, "game_id", "left")
        .withColumn("bought", F.coalesce("bought", F.lit(0)))
        .select("game_id", "carts", "bought", "dropped", "still_open", (F.col("bought") / F.col("carts")).alias("conversion"))
    )


def developer_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Per developer id with sales: all-time copies and income at current prices, their
    number of default payout accounts, and that account when there is exactly one."""
    s = open_store(spark, root)
    per_game = s.purchases.groupBy("game_id").agg(F.count(F.lit(1)).alias("copies"))
    per_dev = (
        per_game.join(s.games.select("game_id", "developer_id", "price", "discount"), "game_id", "inner")
        .groupBy("developer_id")
        .agg(F.sum("copies").alias("copies"), F.sum(F.col("copies") * cents(F.col("price"), F.col("discount"))).alias("cents"))
    )
    defaults = (
        s.bank_account.where("is_default")
        .groupBy(F.col("user_id").alias("developer_id"))
        .agg(F.count(F.lit(1)).alias("default_accounts"), F.min("account_id").alias("_account"))
    )
    return per_dev.join(defaults, "developer_id", "left").select(
        "developer_id", "copies", units(F.col("cents")).alias("income"),
        F.coalesce("default_accounts", F.lit(0)).alias("default_accounts"),
        F.when(F.col("default_accounts") == 1, F.col("_account")).alias("payout_account"),
    )


def review_quality_by_game(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed game: how many reviews have no text (empty or white space only), how many
    are off the form's 1-5 scale, how many repeat an earlier review by the same user, and the
    mean rating with and without the off-scale ones."""
    s = open_store(spark, root)
    rating = F.col("rating")
    valid = (rating >= 1) & (rating <= 5)
    return s.reviews.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(strip_whitespace(F.col("comment")) == F.lit(""), 1)).alias("blank_comments"),
        F.count(F.when(~valid, 1)).alias("off_scale"),
        (F.count(F.lit(1)) - F.count_distinct("user_id")).alias("repeats"),
        F.avg(rating.cast("double")).alias("avg_rating"),
        F.avg(F.when(valid, rating.cast("double"))).alias("avg_valid"),
    )


def repeat_buyers_by_developer(spark: SparkSession, root: str) -> DataFrame:
    """Per developer id with sales: distinct buyers of their games, buyers of two or more of
    them, and the mean days from a repeat buyer's first to second purchase.

    Purchases are first reduced per (developer, buyer) to a count and the two earliest
    dates, so each developer's row is built from one small row per buyer.
    """
    s = open_store(spark, root)
    per_buyer = (
        s.purchases.join(s.games.select("game_id", "developer_id"), "game_id", "inner")
        .groupBy("developer_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("purchase_date")).alias("_dates"))
        .withColumn("_gap", F.when(F.col("n") >= 2, F.datediff(F.element_at("_dates", 2), F.element_at("_dates", 1))))
    )
    return per_buyer.groupBy("developer_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"),
        F.avg(F.col("_gap").cast("double")).alias("avg_days_to_second"),
    )
