"""Jobs on what buyers have in common: recommendations, genre affinity, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.operators import affinity
from ludex.operators.catalog import catalog
from ludex.plans.common import open_store


def recommended_games(spark: SparkSession, root: str, neighbours: int = affinity.NEIGHBOURS, k: int = affinity.RECOMMENDED) -> DataFrame:
    """Up to k games for every buyer that they don't own, by what buyers of their games also bought."""
    s = open_store(spark, root)
    return affinity.recommended_games(s.purchases, catalog(s), neighbours, k)


def genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which genre tags the same users buy, with the share of one tag's buyers who also buy the other."""
    s = open_store(spark, root)
    return affinity.genre_affinity(s.purchases, s.games, s.genres)


def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    """For each month of first purchase, how many of its buyers bought in each month since.

    Purchases are reduced to one row for each buyer and month first.
    """
    s = open_store(spark, root)
    bought = s.purchases.join(s.games.select("game_id"), "game_id", "left_semi")
    active = bought.select("user_id", F.trunc("purchase_date", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.withColumn("cohort_month", cohort).groupBy("cohort_month", months.alias("months_since")).agg(F.count(F.lit(1)).alias("active_buyers"))
    # All buyers of a cohort are active in its first month.
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("active_buyers").alias("cohort_buyers"))
    share = (F.col("active_buyers") / F.col("cohort_buyers")).alias("share")
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_buyers", "active_buyers", share)
