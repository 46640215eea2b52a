"""The web form log applied to the store as it streams in.

Each micro-batch's posts (copies of already applied posts dropped) go through the same
route operators as the batch ingestion, in the same route order, against the tables as the
previous committed step left them (the store's tables before the first step). The next
version of every changed table, the per-post results and the quarantined posts are written
under the step's folders and made visible by one atomic commit marker; a replayed batch whose
step is committed is skipped, so each post is applied exactly once, and a restarted query
continues from the last commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.plans.common import given_store, store_warehouse
from ludex.plans.forms import ROUTE_ORDER, apply_route, quarantine, route_table, unrouted_results
from ludex.sources import schemas
from ludex.sources.feeds import stream_table
from ludex.sources.published import KEYS, publish_rows
from ludex.streaming.state import StateStore

RESULTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


class FormStreamProcessor:
    """foreachBatch sink applying form posts to store tables kept under `state_root`."""

    def __init__(self, spark: SparkSession, root: str, state_root: str, compact_every: int = 50):
        self.spark = spark
        self.root = root
        self.store = StateStore(spark, state_root)
        self.compact_every = compact_every

    def table(self, name: str) -> DataFrame:
        """The table as the last committed step left it, or as given."""
        for step in reversed(self.store.steps()):
            folder = self.store.folder(name, step.number, step.token)
            if _exists(self.spark, folder):
                return self.spark.read.schema(schemas.STORE_TABLES[name]).parquet(folder)
        return given_store(self.spark, self.root).table(name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.store.consumed(batch_id):
            self.apply(batch, f"b{batch_id}")

    def apply(self, batch: DataFrame, label: str) -> None:
        """Apply the posts that no committed step has applied, as one step with the given label."""
        store = self.store
        number, token = store.begin()
        so_far = self.results()
        # Every seq in this batch is at least the batch's lowest, so only results from there on
        # can match a redelivered post (the filter reaches the Parquet scans).
        lowest = batch.agg(F.min("seq")).first()[0]
        applied = so_far.where(F.col("seq") >= F.lit(lowest)).select("seq") if lowest is not None else so_far.select("seq")
        posts = batch.dropDuplicates(["seq"]).join(applied, "seq", "left_anti")
        store.write(posts, "arrived", number, token)
        posts = store.read_uncommitted("arrived", schemas.FORM_POSTS, number, token)
        if label == "final" and posts.isEmpty():
            return
        # Only routes with posts in this batch change their tables; the rest are not rewritten.
        present = {r.route for r in posts.where(F.col("route").isin(*ROUTE_ORDER)).select("route").distinct().collect()}
        tables: dict[str, DataFrame] = {}
        outputs = [unrouted_results(posts)]
        for route in ROUTE_ORDER:
            if route not in present:
                continue
            name = route_table(route)
            current = tables.get(name) or self.table(name)
            tables[name], results = apply_route(current, posts, route)
            outputs.append(results.withColumn("route", F.lit(route)))
        results = reduce(DataFrame.unionByName, outputs).select(*RESULTS.fieldNames())
        store.write(results, "results", number, token)
        results = store.read_uncommitted("results", RESULTS, number, token)
        if number % self.compact_every == 0:
            # Every so many steps, also keep every result so far in one folder.
            store.write(so_far.unionByName(results).orderBy("seq"), "results_upto", number, token)
        store.write(quarantine(posts, results), "quarantine", number, token)
        for name, table in tables.items():
            store.write(table, name, number, token)
        store.commit(number, label, token)

    def results(self) -> DataFrame:
        return self.store.read_log("results", "results_upto", RESULTS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_form_stream(
    spark: SparkSession, root: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> FormStreamProcessor:
    processor = FormStreamProcessor(spark, root, state_root)
    posts = stream_table(spark, root, "form_posts", schemas.FORM_POSTS, max_files_per_trigger)
    query = (
        posts.writeStream.foreachBatch(processor)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return processor


def stream_form_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the form log as a stream; returns every post's route, status and reason."""
    base = f"{store_warehouse(spark, root)}/stream-forms"
    processor = run_form_stream(spark, root, f"{base}/state", f"{base}/checkpoint", max_files_per_trigger)
    return processor.results()


def ingest_form_posts(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole form log to the store, route by route: accounts first, so that later posts
    can refer to them, and games before the discounts that change them.

    Each route is one committed step that publishes its table, results and quarantine together.
    A run after a crash goes on with the posts that no step has applied, and so does a run after
    more posts have arrived. Returns one row for each post: seq, route, status, reason.
    """
    warehouse = store_warehouse(spark, root)
    processor = FormStreamProcessor(spark, root, f"{warehouse}/ingest-log")
    s = given_store(spark, root)
    routed = F.coalesce(F.col("route").isin(*ROUTE_ORDER), F.lit(False))
    for chosen in (*(F.col("route") == route for route in ROUTE_ORDER), ~routed):
        processor.apply(s.form_posts.where(chosen), "final")
    for name in sorted({route_table(route) for route in ROUTE_ORDER}):
        table, key = processor.table(name), KEYS[name]
        differing = table.subtract(s.table(name)).select(*key)
        publish_rows(table.join(differing, key, "left_semi"), warehouse, name, "ingested")
    return processor.results()
