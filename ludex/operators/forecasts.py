"""Forecasts of monthly sales for each game."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Months after which a month's sales count half as much; past sales decide between them.
HALF_LIVES = (3, 6, 12, 24, 48)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _rates(monthly: DataFrame, start: int) -> DataFrame:
    """Per game with a sale before month `start`: its copies a month by each half-life, as an array.

    A rate is the weighted mean over the months since the game's first sale, those without sales
    included.
    """
    known, age = monthly.where(F.col("month") < start), F.lit(start - 1) - F.col("month")
    decays = [0.5 ** (1 / h) for h in HALF_LIVES]
    life = F.lit(start) - F.min("month")
    means = [F.sum(F.col("copies") * F.pow(F.lit(d), age)) * (1 - d) / (1 - F.pow(F.lit(d), life)) for d in decays]
    return known.groupBy("game_id").agg(F.array(*means).alias("rates"))


def sales_forecast(purchases: DataFrame, games: DataFrame, start: dt.date, months: int) -> DataFrame:
    """Expected copies of each game in each of the `months` months from `start`, a first of a month.

    Only sales before `start` are used. The half-life is the one that would have forecast the last
    `months` months before it with the smallest squared error. Games without an earlier sale have no rows.
    """
    first = start.year * 12 + start.month - 1
    past = purchases.where(F.col("purchase_date") < F.lit(start)).join(games.select("game_id"), "game_id", "left_semi")
    # At most one row for each game and month, read three times.
    monthly = past.groupBy("game_id", _month_number(F.col("purchase_date")).alias("month")).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    recent = monthly.where(F.col("month") >= first - months).groupBy("game_id").agg(F.sum("copies").alias("sold"))
    tried = _rates(monthly, first - months).join(recent, "game_id", "left").withColumn("sold", F.coalesce("sold", F.lit(0)))
    # The squared error over the months, but for the squares of the actual sales, which all share.
    errors = tried.agg(*[F.sum(months * F.pow(F.col("rates")[k], 2) - 2 * F.col("rates")[k] * F.col("sold")) for k in range(len(HALF_LIVES))]).first()
    best = min(range(len(HALF_LIVES)), key=lambda k: errors[k] or 0.0)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    forecast = _rates(monthly, first).select("game_id", ahead.alias("ahead"), F.round(F.col("rates")[best], 6).alias("copies"))
    return forecast.select("game_id", F.add_months(F.lit(start), F.col("ahead")).alias("month"), "copies")
