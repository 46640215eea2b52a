"""Data-quality findings a store operator reviews: things the store allowed but should not
have, or that distort its numbers (off-scale ratings, reviews without purchase, repeated
reviews, purchases before release, identities that collide up to case, payout defaults).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import fold_identity
from ludex.sources.store import Store


def default_account_conflicts(s: Store) -> DataFrame:
    """Users whose payout accounts do not have exactly one default."""
    return (
        s.bank_account.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count(F.when(F.col("is_default"), 1)).alias("defaults"),
        )
        .where(F.col("defaults") != 1)
    )


def case_only_duplicates(s: Store) -> DataFrame:
    """Emails and game names unique as stored that collide once surrounding white space is
    removed and letters are lower-cased; ids lists the colliding rows' ids, sorted."""
    emails = s.users.select(F.lit("email").alias("kind"), fold_identity(F.col("email")).alias("folded"), F.col("user_id").alias("id"))
    names = s.games.select(F.lit("game_name").alias("kind"), fold_identity(F.col("name")).alias("folded"), F.col("game_id").alias("id"))
    return (
        emails.unionByName(names)
        .groupBy("kind", "folded")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.size("ids") >= 2)
    )


def ratings_out_of_range(s: Store) -> DataFrame:
    """Games with ratings outside 1..5, and their mean with and without those ratings."""
    rating = F.col("rating")
    valid = (rating >= 1) & (rating <= 5)
    return (
        s.reviews.groupBy("game_id")
        .agg(
            F.count(F.when(~valid, 1)).alias("bad_reviews"),
            F.avg(rating.cast("double")).alias("avg_rating"),
            F.avg(F.when(valid, rating.cast("double"))).alias("avg_valid"),
        )
        .where(F.col("bad_reviews") > 0)
    )


def reviews_without_purchase(s: Store) -> DataFrame:
    """Reviews whose author never bought the reviewed game."""
    bought = s.purchases.select("game_id", "user_id")
    return s.reviews.join(bought, ["game_id", "user_id"], "left_anti").select("review_id", "user_id", "game_id", "rating")


def repeat_reviews(s: Store) -> DataFrame:
    """(user, game) pairs reviewed more than once: how often, and how many distinct texts."""
    return (
        s.reviews.groupBy("user_id", "game_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct(F.col("comment"), F.col("rating")).alias("distinct_texts"),
        )
        .where(F.col("reviews") >= 2)
    )


def purchases_before_release(s: Store) -> DataFrame:
    """Purchases dated before the game's publish date, with how many days early."""
    return (
        s.purchases.join(s.games.select("game_id", "publish_date"), "game_id", "inner")
        .where(F.col("purchase_date") < F.col("publish_date"))
        .select(
            "game_id", "user_id", "purchase_date", "publish_date",
            F.datediff("publish_date", "purchase_date").alias("days_early"),
        )
    )
