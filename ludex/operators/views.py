"""Per-entity pages for every key at once: game detail, reviews, libraries, developer
dashboards, stored cards, payout accounts and sign-in roles.

The store rendered these one key per request; here each is computed for all keys in one
job. Per-game facts are aggregated separately and joined on the game key, so a game's
purchases never multiply by its reviews (which the legacy dashboard query did; the
`compat` variant reproduces that count without running the fan-out).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.money import cents, price_change_pct, truncated_units
from ludex.operators.catalog import copies_per_game, genre_lists
from ludex.sources.store import Store

REVIEW_ENTRY = "array<struct<comment:string,rating:bigint>>"


def _empty_tags():
    return F.array().cast("array<string>")


def _only(df: DataFrame, column: str, value: int | None) -> DataFrame:
    """The rows of one key when a key is given (the filter reaches the Parquet scan)."""
    return df if value is None else df.where(F.col(column) == F.lit(value))


def _one_game(s: Store, game_id: int | None) -> Store:
    if game_id is None:
        return s
    return s.replace(
        games=_only(s.games, "game_id", game_id), purchases=_only(s.purchases, "game_id", game_id),
        reviews=_only(s.reviews, "game_id", game_id), genres=_only(s.genres, "game_id", game_id),
    )


def _review_stats(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("game_id").agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def game_detail(s: Store, game_id: int | None = None) -> DataFrame:
    """One row per game (or the one given): facts, copies (0 if unsold), mean rating (null
    if unreviewed), tags and every review as (comment, rating), sorted, repeats kept.

    The review list of a game is one value, so it is built by collect_list with map-side
    partial aggregation; bulk consumers should read `game_reviews` instead.
    """
    s = _one_game(s, game_id)
    review_lists = s.reviews.groupBy("game_id").agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.array_sort(F.collect_list(F.struct("comment", "rating"))).alias("reviews"),
    )
    return (
        s.games.select("game_id", "name", "price", "discount", "publish_date")
        .join(copies_per_game(s.purchases), "game_id", "left")
        .join(review_lists, "game_id", "left")
        .join(genre_lists(s.genres), "game_id", "left")
        .select(
            "game_id", "name", "price", "discount", "publish_date",
            F.coalesce("copies", F.lit(0)).alias("copies"),
            "avg_rating",
            F.coalesce("genres", _empty_tags()).alias("genres"),
            F.coalesce("reviews", F.array().cast(REVIEW_ENTRY)).alias("reviews"),
        )
    )


def game_reviews(s: Store, game_id: int | None = None) -> DataFrame:
    """Every review's comment and rating with its game, exactly as stored."""
    return _only(s.reviews, "game_id", game_id).select("review_id", "game_id", "comment", "rating")


def review_text(comment: Column, rating: Column) -> Column:
    """The library's review line: "<comment>", (<rating>) stars  - hidden when the comment is empty."""
    return F.when(
        comment != F.lit(""),
        F.concat(F.lit('"'), comment, F.lit('", ('), rating.cast("string"), F.lit(") stars ")),
    )


def library(s: Store, user_id: int | None = None) -> DataFrame:
    """Every owned game of a known title with purchase date and the owner's own reviews, for
    every user or the one given.

    A purchase joins its owner's reviews of that game on both keys in the join condition (a
    later filter would drop unreviewed purchases); several reviews repeat the purchase row.
    """
    owned = _only(s.purchases, "user_id", user_id).join(s.games.select("game_id", "name"), "game_id", "inner")
    own_reviews = _only(s.reviews, "user_id", user_id).select("user_id", "game_id", "review_id", "comment", "rating")
    return owned.join(own_reviews, ["user_id", "game_id"], "left").select(
        "user_id", "game_id", "name", "purchase_date", "review_id",
        review_text(F.col("comment"), F.col("rating")).alias("review_text"),
    )


def developer_dashboard(s: Store, compat: bool = False, developer_id: int | None = None) -> DataFrame:
    """Per game of every developer (or the one given), unsold included: release date, mean
    rating, copies, income truncated once per game, shown price change and tags.

    With compat, copies of a sold game are multiplied by max(1, its review count) as the
    legacy page's join did; the mean rating is unaffected.
    """
    games = _only(s.games, "developer_id", developer_id)
    if developer_id is not None:
        # One developer: cut the facts to their games before aggregating them.
        ids = games.select("game_id")
        s = s.replace(**{t: s.table(t).join(ids, "game_id", "left_semi") for t in ("purchases", "reviews", "genres")})
    stats = _review_stats(s.reviews)
    base = (
        games.select("developer_id", "game_id", "name", "publish_date", "discount", "price")
        .join(copies_per_game(s.purchases), "game_id", "left")
        .join(stats, "game_id", "left")
        .join(genre_lists(s.genres), "game_id", "left")
        .withColumn("copies", F.coalesce("copies", F.lit(0)))
    )
    if compat:
        base = base.withColumn(
            "copies",
            F.when(F.col("copies") > 0, F.col("copies") * F.greatest(F.coalesce("n_reviews", F.lit(0)), F.lit(1)))
            .otherwise(F.col("copies")),
        )
    return base.select(
        "developer_id", "game_id", "name", "publish_date", "avg_rating", "copies",
        truncated_units(F.col("copies") * cents(F.col("price"), F.col("discount"))).alias("income"),
        price_change_pct(F.col("discount")).alias("price_change_pct"),
        F.coalesce("genres", _empty_tags()).alias("genres"),
    )


def masked_cards(s: Store, user_id: int | None = None) -> DataFrame:
    """Each stored card by its last four digits (zero-padded) and expiry; never the number."""
    last4 = F.lpad(F.pmod(F.col("card_id"), F.lit(10000)).cast("string"), 4, "0")
    return _only(s.payment_information, "user_id", user_id).select("user_id", last4.alias("last4"), "exp_date")


def bank_accounts(s: Store, user_id: int | None = None) -> DataFrame:
    """Each payout account with its default flag, exactly as stored."""
    return _only(s.bank_account, "user_id", user_id).select("user_id", "account_id", "routing_id", "is_default")


def user_roles(s: Store) -> DataFrame:
    """The single role an account signs in as: gamer, else developer, else manager."""
    role = (
        F.when(F.col("is_gamer"), F.lit("gamer"))
        .when(F.col("is_developer"), F.lit("developer"))
        .otherwise(F.lit("manager"))
    )
    return s.users.select("user_id", role.alias("role"))
