"""Cart state and checkout settlement over the click log read as a stream.

Events may arrive out of order, late by any time and twice, but carts must apply them per user
in (ts, event_id) order. The sink therefore keeps every event and derives the carts of the
users that a micro-batch touches again from all their events. Events are kept in buckets of
users, and a micro-batch reads only the buckets of its own users. Per committed step it writes:

  events    events seen for the first time, by bucket
  updates   the users this step touched, with their open cart's items and amount now
  bought    everything these users bought from their carts

A user's rows of the latest step that touched them replace their earlier ones, so the result is
that of the batch jobs over the events so far, wherever the stream was cut or restarted. Every
`compact_every` steps the `*_upto` tables also hold the whole state, so reads stay short. A
replayed batch whose step is committed is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.operators import carts
from ludex.plans.common import given_store, store_warehouse
from ludex.sources import schemas
from ludex.sources.feeds import stream_table
from ludex.sources.published import publish_rows
from ludex.streaming.state import StateStore

STEP = T.StructField("step", T.LongType())
UPDATES = T.StructType(
    [STEP, T.StructField("user_id", T.LongType()), T.StructField("items", T.LongType()), T.StructField("total", T.LongType())]
)
BOUGHT = T.StructType([STEP, *schemas.PURCHASES.fields])
EVENT_COLUMNS = schemas.CART_EVENTS.fieldNames()
EVENTS = T.StructType([*schemas.CART_EVENTS.fields, T.StructField("bucket", T.IntegerType())])
# Kept state stays in the buckets it was written to, so this must not change for existing state.
BUCKETS = 64


def bucket_of(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(BUCKETS)).cast("int")


def _latest(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """The rows that belong to the last step that touched their user."""
    return rows.join(updates.groupBy("user_id").agg(F.max("step").alias("step")), ["user_id", "step"], "left_semi")


class CartStreamProcessor:
    """foreachBatch sink keeping cart state in committed tables under `state_root`."""

    def __init__(self, spark: SparkSession, root: str, state_root: str, compact_every: int = 50):
        self.spark = spark
        self.root = root
        self.store = StateStore(spark, state_root)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if store.consumed(batch_id):
            return
        number, token = store.begin()
        updates, bought = self.updates(), self._bought()

        def written(df: DataFrame, table: str, schema: T.StructType, *folders_by: str) -> DataFrame:
            store.write(df, table, number, token, *folders_by)
            return store.read_uncommitted(table, schema, number, token)

        batch = batch.select(*EVENT_COLUMNS, bucket_of(F.col("user_id")).alias("bucket"))
        seen = self._events()
        if number > 1:  # The first step has nothing to read again.
            seen = seen.where(F.col("bucket").isin([r.bucket for r in batch.select("bucket").distinct().collect()]))
        new = batch.dropDuplicates(["event_id"]).join(seen.select("event_id"), "event_id", "left_anti")
        arrived = written(new.select(*EVENTS.fieldNames()), "events", EVENTS, "bucket")
        users = arrived.select("user_id").distinct()
        own = seen.join(users, "user_id", "left_semi").unionByName(arrived)
        derived = carts.Carts(own, persist=True)
        s = given_store(self.spark, self.root)
        outcomes = carts.checkout_outcomes(derived.checkout_items(), s.games, s.purchases, few_items=True)
        step = F.lit(number).cast("long").alias("step")
        bought_now = written(outcomes.where("reason IS NULL").select(step, *schemas.PURCHASES.fieldNames()), "bought", BOUGHT)
        totals = carts.cart_totals(carts.cart_lines(derived.open_items(), s.games))
        changes = users.join(totals, "user_id", "left").select(
            step, "user_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("items", "total"))
        )
        changes = written(changes, "updates", UPDATES)
        derived.release()
        if number % self.compact_every == 0:
            every = updates.unionByName(changes)
            store.write(self._events().unionByName(arrived), "events_upto", number, token, "bucket")
            store.write(_latest(bought.unionByName(bought_now), every).select(*BOUGHT.fieldNames()), "bought_upto", number, token)
            store.write(every, "updates_upto", number, token)
        store.commit(number, f"b{batch_id}", token)

    def _events(self) -> DataFrame:
        return self.store.read_log("events", "events_upto", EVENTS, in_folders=True)

    def _bought(self) -> DataFrame:
        return self.store.read_log("bought", "bought_upto", BOUGHT)

    def bought(self) -> DataFrame:
        """Every purchase that the checkouts so far settle."""
        return _latest(self._bought(), self.updates()).select(*schemas.PURCHASES.fieldNames())

    def totals(self) -> DataFrame:
        """Items and amount of every cart that is open now."""
        return _latest(self.updates(), self.updates()).where("items > 0").select("user_id", "items", "total")

    def updates(self) -> DataFrame:
        """Every emitted (step, user_id, items, total) change."""
        return self.store.read_log("updates", "updates_upto", UPDATES)


def run_cart_stream(
    spark: SparkSession, root: str, state_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> CartStreamProcessor:
    """Read the click log under `root` as a stream until it is exhausted. Rerunning
    with the same state and checkpoint resumes."""
    processor = CartStreamProcessor(spark, root, state_root)
    events = stream_table(spark, root, "cart_events", schemas.CART_EVENTS, max_files_per_trigger)
    query = (
        events.writeStream.foreachBatch(processor)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return processor


def _paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = f"{store_warehouse(spark, root)}/{name}"
    return f"{base}/state", f"{base}/checkpoint"


def stream_checkouts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Settle checkouts from the click log read as a stream; publishes the bought rows as
    additions to the purchases table and returns them."""
    state, checkpoint = _paths(spark, root, "stream-checkouts")
    processor = run_cart_stream(spark, root, state, checkpoint, max_files_per_trigger)
    return publish_rows(processor.bought(), store_warehouse(spark, root), "purchases", "added")


def stream_cart_totals(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every open cart's size and amount, maintained as the click log streams in."""
    state, checkpoint = _paths(spark, root, "stream-cart-totals")
    return run_cart_stream(spark, root, state, checkpoint, max_files_per_trigger).totals()
