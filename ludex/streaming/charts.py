"""Daily charts of the games that most users put in their carts, kept as the click log streams in.

Spark's own keyed state remembers which user added which game on which day, so a micro-batch looks
up only the keys of its events, and late or repeated ones count once. What is new is added up for
each game and day in committed steps, and a replayed batch whose step is committed is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions.parse import utc_date
from ludex.plans.common import given_store, store_warehouse
from ludex.sources import schemas
from ludex.sources.feeds import stream_table
from ludex.streaming.state import StateStore

CHARTED = 100
COUNTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("game_id", T.LongType()), T.StructField("users", T.LongType())])


class ChartCounter:
    """foreachBatch sink adding up users for each day and game under `state_root`."""

    def __init__(self, spark: SparkSession, state_root: str, compact_every: int = 50):
        self.store = StateStore(spark, state_root)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.consumed(batch_id):
            return
        number, token = self.store.begin()
        new = batch.groupBy("day", "game_id").agg(F.count(F.lit(1)).alias("users"))
        if number % self.compact_every:
            self.store.write(new, "counts", number, token)
        else:
            every = self.counts().unionByName(new).groupBy("day", "game_id").agg(F.sum("users").alias("users"))
            self.store.write(every, "counts_upto", number, token)
        self.store.commit(number, f"b{batch_id}", token)

    def counts(self) -> DataFrame:
        return self.store.read_log("counts", "counts_upto", COUNTS)


def run_chart_stream(spark: SparkSession, root: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> ChartCounter:
    """Read the click log under `root` as a stream until it is exhausted. Rerunning with the same
    state and checkpoint resumes."""
    counter = ChartCounter(spark, state_root)
    events = stream_table(spark, root, "cart_events", schemas.CART_EVENTS, max_files_per_trigger)
    added = events.where("kind = 'add' AND game_id IS NOT NULL").select(utc_date(F.col("ts")).alias("day"), "game_id", "user_id")
    # Without a watermark nothing is ever too late, so the state grows with the distinct adds.
    query = added.dropDuplicates().writeStream.foreachBatch(counter).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return counter


def charts(counts: DataFrame, games: DataFrame, k: int = CHARTED) -> DataFrame:
    """The k known games with the most users of each day: day, game_id, users and rank."""
    totals = counts.groupBy("day", "game_id").agg(F.sum("users").alias("users")).join(games.select("game_id"), "game_id", "left_semi")
    order = Window.partitionBy("day").orderBy(F.desc("users"), "game_id")
    return totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("day", "game_id", "users", "rank")


def stream_daily_charts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, k: int = CHARTED) -> DataFrame:
    """The charts of every day after all events that have arrived."""
    base = f"{store_warehouse(spark, root)}/stream-charts"
    counter = run_chart_stream(spark, root, f"{base}/state", f"{base}/checkpoint", max_files_per_trigger)
    return charts(counter.counts(), given_store(spark, root).games, k)
