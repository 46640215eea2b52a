"""Writing a store snapshot and reading it back gives the same rows and schema."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pyarrow.parquet as pq

from ludex.plans import forms
from ludex.sources import schemas
from ludex.sources.snapshots import read_current, write_snapshot
from ludex.sources.store import load_store
from tests.conftest import rows_of_spark, store_root


def test_every_table_round_trips(spark):
    s = load_store(spark, store_root("odd"))
    warehouse = tempfile.mkdtemp(prefix="ludex-roundtrip-")
    for name, schema in schemas.STORE_TABLES.items():
        write_snapshot(s.table(name), warehouse, name)
        back = read_current(spark, warehouse, name, schema)
        assert back.schema.simpleString() == s.table(name).schema.simpleString()
        assert rows_of_spark(back) == rows_of_spark(s.table(name))


def test_posts_to_unknown_routes_are_rejected(spark):
    form = tuple(None for _ in schemas.FORM_FIELDS)
    when = dt.datetime(2025, 1, 1)
    posts = spark.createDataFrame(
        [(1, when, "delete_account", 5, None, form), (1, when, "delete_account", 5, None, form), (2, when, "signup", None, None, form)],
        schemas.FORM_POSTS,
    )
    assert [tuple(r) for r in forms.unrouted_results(posts).collect()] == [(1, "delete_account", "rejected", "bad_route")]


def test_purchases_snapshot_is_clustered_by_date(spark):
    s = load_store(spark, store_root("sf0.01"))
    warehouse = tempfile.mkdtemp(prefix="ludex-clustered-")
    _, folder = write_snapshot(s.purchases, warehouse, "purchases")
    ranges = []
    for path in glob.glob(f"{folder}/*.parquet"):
        dates = pq.read_table(path, columns=["purchase_date"]).column(0).to_pylist()
        assert dates == sorted(dates)
        if dates:
            ranges.append((dates[0], dates[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
