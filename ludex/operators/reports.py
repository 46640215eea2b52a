"""Revenue reports over a purchase-date window.

Purchases store no price, so every sale is valued at the game's *current* price and
discount. All three reports share one step: filter purchases by date (pushed into the
Parquet scan), count per game with partial aggregation, then join the games dimension on
the one-row-per-game result. Income stays in exact hundredths until the final division.
Both window bounds are exclusive; None leaves a side open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.money import cents, units
from ludex.operators.ordering import ordinal
from ludex.sources.store import Store

SORT_KEYS = ("copies", "income")


def purchases_between(purchases: DataFrame, start: str | None, end: str | None) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("purchase_date") > F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("purchase_date") < F.to_date(F.lit(end)))
    return purchases.where(cond)


def game_sales(s: Store, start: str | None, end: str | None) -> DataFrame:
    """Per known game with a sale in the window: copies and exact hundredths earned."""
    counts = purchases_between(s.purchases, start, end).groupBy("game_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.join(
        s.games.select("game_id", "name", "developer_id", "price", "discount"), "game_id", "inner"
    ).withColumn("cents", F.col("copies") * cents(F.col("price"), F.col("discount")))


def _check_by(by: str) -> None:
    if by not in SORT_KEYS:
        raise ValueError(f"by must be one of {SORT_KEYS}, got {by!r}")


def _ranked(df: DataFrame, key: str, by: str) -> DataFrame:
    _check_by(by)
    return ordinal(df, [F.col(by).desc(), F.col(key)]).withColumn("rank", F.col("rank").cast("int"))


def sales_report(s: Store, start: str | None, end: str | None, by: str) -> DataFrame:
    """Per game: copies sold in the window and income, ranked by `by` then game_id."""
    _check_by(by)
    sales = game_sales(s, start, end).select("game_id", "name", "copies", units(F.col("cents")).alias("income"))
    return _ranked(sales, "game_id", by).select("game_id", "name", "copies", "income", "rank")


def top_developers(s: Store, start: str | None, end: str | None, by: str) -> DataFrame:
    """Per developer id (known account or not): copies and income, ranked by `by`."""
    _check_by(by)
    per_dev = (
        game_sales(s, start, end)
        .groupBy("developer_id")
        .agg(F.sum("copies").alias("copies"), F.sum("cents").alias("cents"))
        .select("developer_id", "copies", units(F.col("cents")).alias("income"))
    )
    return _ranked(per_dev, "developer_id", by).select("developer_id", "copies", "income", "rank")


def popular_genres(s: Store, start: str | None, end: str | None, by: str) -> DataFrame:
    """Per tag as stored: each game's window sales count in full under each of its tags;
    untagged games drop out."""
    _check_by(by)
    per_genre = (
        game_sales(s, start, end)
        .join(s.genres.select("genre", "game_id"), "game_id", "inner")
        .groupBy("genre")
        .agg(F.sum("copies").alias("copies"), F.sum("cents").alias("cents"))
        .select("genre", "copies", units(F.col("cents")).alias("income"))
    )
    return _ranked(per_genre, "genre", by).select("genre", "copies", "income", "rank")
