"""Streaming jobs equal their batch counterparts, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ludex.operators import carts
from ludex.sources import schemas
from ludex.sources.store import load_store, table_path
from ludex.sources.feeds import stream_table
from ludex.streaming.carts import CartStreamProcessor, bucket_of, run_cart_stream
from ludex.streaming.forms import ingest_form_posts, run_form_stream
from ludex.streaming.state import StateStore
from tests.conftest import store_root


def split_store(feed: str, parts: int) -> tuple[str, list[str]]:
    """A copy of the small store whose `feed` is a folder of `parts` files in arrival order.

    Returns the new root and the part files, which the caller moves in as the feed arrives.
    """
    source = store_root("sf0.001")
    root = tempfile.mkdtemp(prefix="ludex-stream-store-")
    for name in schemas.ALL_TABLES:
        if name != feed:
            os.symlink(table_path(source, name), table_path(root, name))
    table = pq.read_table(table_path(source, feed))
    staging = tempfile.mkdtemp(prefix="ludex-stream-parts-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    os.mkdir(table_path(root, feed))
    return root, files


def arrive(root: str, feed: str, files: list[str]) -> None:
    for path in files:
        os.link(path, os.path.join(table_path(root, feed), os.path.basename(path)))
        time.sleep(0.01)


def test_a_micro_batch_reads_only_the_buckets_of_its_users(spark):
    root, state = store_root("sf0.001"), tempfile.mkdtemp(prefix="ludex-buckets-")
    start = dt.datetime(2025, 1, 1)
    processor = CartStreamProcessor(spark, root, f"{state}/state")
    processor(spark.createDataFrame([(u, start, u, "add", 1) for u in range(100, 140)], schemas.CART_EVENTS), 0)
    users = spark.range(100, 140).select("id", bucket_of(F.col("id")).alias("bucket")).collect()
    own = next(r.bucket for r in users if r.id == 100)
    for path in glob.glob(f"{state}/state/events/*/bucket=*/*.parquet"):
        if f"bucket={own}/" not in path:
            with open(path, "wb") as broken:
                broken.write(b"unreadable on purpose")
    processor(spark.createDataFrame([(900, start + dt.timedelta(1), 100, "add", 2)], schemas.CART_EVENTS), 1)
    assert {r.user_id: r["items"] for r in processor.totals().where("user_id <= 101").collect()} == {100: 2, 101: 1}


def batch_settlement(spark, root):
    s = load_store(spark, root)
    structure = carts.Carts(s.cart_events)
    bought, _ = carts.settle(structure.checkout_items(), s.games, s.purchases)
    totals = carts.cart_totals(carts.cart_lines(structure.open_items(), s.games))
    return sorted(map(tuple, bought.collect())), sorted(map(tuple, totals.collect()))


def test_cart_stream_equals_batch_across_batches_and_a_restart(spark):
    root, files = split_store("cart_events", 4)
    work = tempfile.mkdtemp(prefix="ludex-stream-work-")
    state, checkpoint = f"{work}/state", f"{work}/checkpoint"

    arrive(root, "cart_events", files[:2])
    first = run_cart_stream(spark, root, state, checkpoint, max_files_per_trigger=1)
    assert len(first.store.steps()) == 2

    arrive(root, "cart_events", files[2:])
    processor = run_cart_stream(spark, root, state, checkpoint, max_files_per_trigger=1)
    assert [s.batch for s in processor.store.steps()] == ["b0", "b1", "b2", "b3"]

    expected_bought, expected_totals = batch_settlement(spark, root)
    assert sorted(map(tuple, processor.bought().collect())) == expected_bought
    assert sorted(map(tuple, processor.totals().collect())) == expected_totals

    # The latest emitted change per user agrees with the final totals.
    latest = {}
    for row in processor.updates().collect():
        if row.user_id not in latest or row.step > latest[row.user_id][0]:
            latest[row.user_id] = (row.step, row.items, row.total)
    final = {u: (i, t) for u, i, t in expected_totals}
    assert {u: v[1:] for u, v in latest.items() if v[1] > 0} == {u: v for u, v in final.items() if u in latest}

    # Running again over the same log and state adds nothing.
    again = run_cart_stream(spark, root, state, checkpoint, max_files_per_trigger=1)
    assert sorted(map(tuple, again.bought().collect())) == expected_bought


def test_late_and_repeated_events_after_a_finished_run(spark):
    """The first run ends before a four days late add, an hour late one and a repeat arrive."""
    root, _ = split_store("cart_events", 1)
    store = load_store(spark, store_root("sf0.001"))
    owned = {(r.user_id, r.game_id) for r in store.purchases.collect()}
    user = store.users.first().user_id
    games = [r.game_id for r in store.games.orderBy("game_id").collect() if (user, r.game_id) not in owned][:3]
    at = dt.datetime(2025, 2, 10, tzinfo=dt.UTC)
    rows = [(1, at, user, "add", games[0]), (2, at + dt.timedelta(hours=2), user, "checkout", None)]
    late = [(3, at - dt.timedelta(days=4), user, "add", games[1]), (4, at + dt.timedelta(hours=1), user, "add", games[2]), rows[0]]
    work = tempfile.mkdtemp(prefix="ludex-stream-late-")
    for part in (rows, late):
        spark.createDataFrame(part, schemas.CART_EVENTS).coalesce(1).write.mode("append").parquet(table_path(root, "cart_events"))
        processor = run_cart_stream(spark, root, f"{work}/state", f"{work}/checkpoint")
    assert {r.game_id for r in processor.bought().collect()} == set(games)
    assert processor.totals().count() == 0


def test_compaction_keeps_the_bought_log_whole(spark):
    root, files = split_store("cart_events", 5)
    arrive(root, "cart_events", files)
    work = tempfile.mkdtemp(prefix="ludex-stream-compact-")
    processor = CartStreamProcessor(spark, root, f"{work}/state", compact_every=2)
    events = stream_table(spark, root, "cart_events", schemas.CART_EVENTS, 1)
    query = events.writeStream.foreachBatch(processor).option("checkpointLocation", f"{work}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    expected_bought, _ = batch_settlement(spark, root)
    assert sorted(map(tuple, processor.bought().collect())) == expected_bought


def test_uncommitted_step_is_invisible(spark):
    work = tempfile.mkdtemp(prefix="ludex-state-")
    store = StateStore(spark, work)
    number, token = store.begin()
    store.write(spark.createDataFrame([(1, 2)], "user_id long, game_id long"), "open", number, token)
    # No commit: a crash here leaves nothing visible.
    assert store.last() is None
    assert store.read("open", spark.createDataFrame([], "user_id long, game_id long").schema).count() == 0
    store.commit(number, "b0", token)
    assert store.consumed(0) and not store.consumed(1)
    assert store.read("open", spark.createDataFrame([], "user_id long, game_id long").schema).count() == 1


def test_form_stream_equals_whole_log_ingestion(spark):
    root, files = split_store("form_posts", 3)
    arrive(root, "form_posts", files)
    work = tempfile.mkdtemp(prefix="ludex-form-work-")
    processor = run_form_stream(spark, root, f"{work}/state", f"{work}/checkpoint", max_files_per_trigger=3)
    streamed = sorted(map(tuple, processor.results().collect()))
    assert streamed == sorted(map(tuple, ingest_form_posts(spark, root).collect()))


def test_form_stream_applies_each_post_once_across_a_restart(spark):
    root, files = split_store("form_posts", 3)
    work = tempfile.mkdtemp(prefix="ludex-form-restart-")
    state, checkpoint = f"{work}/state", f"{work}/checkpoint"
    arrive(root, "form_posts", files[:1])
    run_form_stream(spark, root, state, checkpoint, max_files_per_trigger=1)
    arrive(root, "form_posts", files[1:])
    processor = run_form_stream(spark, root, state, checkpoint, max_files_per_trigger=1)
    again = run_form_stream(spark, root, state, checkpoint, max_files_per_trigger=1)
    results = processor.results()
    posts = load_store(spark, root).form_posts
    assert results.count() == results.select("seq").distinct().count() == posts.select("seq").distinct().count()
    assert again.results().count() == results.count()
