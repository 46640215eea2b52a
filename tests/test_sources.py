"""Loading under fixed schemas and versioned snapshots."""

from __future__ import annotations

import os
import tempfile

import pytest

from ludex.sources import schemas
from ludex.sources.snapshots import current_version, read_current, write_snapshot
from ludex.sources.store import SchemaMismatch, load_store, read_table
from tests.conftest import store_root


def test_load_store_reads_every_table(spark):
    s = load_store(spark, store_root("sf0.001"), register=True)
    for name, schema in schemas.ALL_TABLES.items():
        assert s.table(name).schema.fieldNames() == schema.fieldNames()
    assert spark.sql("SELECT count(*) AS n FROM games").first().n == s.games.count()


def test_a_column_stored_under_another_type_fails(spark):
    folder = tempfile.mkdtemp(prefix="ludex-bad-schema-")
    path = os.path.join(folder, "games.parquet")
    spark.createDataFrame([("1", "x")], "game_id string, name string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="game_id is string, expected bigint"):
        read_table(spark, path, schemas.GAMES, "games")


def test_snapshots_publish_atomically(spark):
    warehouse = tempfile.mkdtemp(prefix="ludex-warehouse-")
    assert current_version(spark, warehouse, "genres") is None
    first = spark.createDataFrame([("rpg", 1)], schemas.GENRES)
    v1, _ = write_snapshot(first, warehouse, "genres")
    # A write that crashes before publishing leaves a folder that no reader sees.
    first.unionByName(first).write.parquet(f"{warehouse}/genres/snapshot-000002-000000000000")
    assert current_version(spark, warehouse, "genres")[0] == v1 == 1
    assert read_current(spark, warehouse, "genres").count() == 1
    second = spark.createDataFrame([("rpg", 1), ("fps", 2)], schemas.GENRES)
    v2, folder = write_snapshot(second, warehouse, "genres")
    assert v2 == 2 and current_version(spark, warehouse, "genres")[1] == folder
    assert sorted(map(tuple, read_current(spark, warehouse, "genres", schemas.GENRES).collect())) == [("fps", 2), ("rpg", 1)]


def test_init_store_seeds_one_manager(spark):
    from ludex.plans.maintenance import init_store, load_published_store

    warehouse = tempfile.mkdtemp(prefix="ludex-new-store-")
    init_store(spark, warehouse)
    s = load_published_store(spark, warehouse, store_root("sf0.001"))
    assert [tuple(r) for r in s.users.collect()] == [(1, "manager", "manager@example.com", False, False, True)]
    for name in schemas.STORE_TABLES:
        if name != "users":
            assert s.table(name).count() == 0
    assert s.cart_events.count() > 0
