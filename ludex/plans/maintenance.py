"""Store maintenance jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans.common import given_store, store_warehouse
from ludex.sources import schemas
from ludex.sources.published import published_store
from ludex.sources.snapshots import write_snapshot
from ludex.sources.store import Store, load_store

# The account every new store starts with: a manager who can read the reports.
SEED_MANAGER = {"user_id": 1, "name": "manager", "email": "manager@example.com"}


def write_store_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish each of the seven store tables as a new snapshot and count what was written.

    Each table goes to a fresh folder and is switched to atomically (see sources.snapshots);
    the counts are read back from the published folders. These copies have a folder of their
    own, apart from the changes that other jobs publish.
    """
    s = given_store(spark, root)
    warehouse = f"{store_warehouse(spark, root)}/copies"
    counts = []
    for table, schema in schemas.STORE_TABLES.items():
        _, folder = write_snapshot(s.table(table), warehouse, table)
        written = spark.read.schema(schema).parquet(folder)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def init_store(spark: SparkSession, warehouse: str, manager: dict | None = None) -> None:
    """Publish a new, empty store under `warehouse`: every table empty except `users`,
    which holds one manager account (neither gamer nor developer)."""
    seed = manager or SEED_MANAGER
    for table, schema in schemas.STORE_TABLES.items():
        rows = [(seed["user_id"], seed["name"], seed["email"], False, False, True)] if table == "users" else []
        write_snapshot(spark.createDataFrame(rows, schema), warehouse, table)


def load_published_store(spark: SparkSession, warehouse: str, root: str) -> Store:
    """The store at `root` with everything published for it under `warehouse`."""
    return published_store(spark, warehouse, load_store(spark, root))
