"""Jobs that delete and merge accounts.

Both publish all tables that they change as one snapshot, so readers see every reference changed or
none. A deletion's snapshot holds all nine tables and can be opened like any store folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import accounts
from ludex.plans.common import given_store, store_warehouse
from ludex.sources.intermediate import saved
from ludex.sources.snapshots import current_version, write_snapshots_together

DELETED_SNAPSHOT = "store_without_deleted_accounts"
MERGED_SNAPSHOT = "store_with_merged_accounts"
USER_IDS = (2, 3, 4)


def delete_accounts(spark: SparkSession, root: str, user_ids: Iterable[int] | DataFrame = USER_IDS) -> DataFrame:
    """Delete accounts from all tables and logs; how many rows of each went, lost an id, and are left.

    `user_ids` may be a table of ids, for any number of them.
    """
    s = given_store(spark, root)
    if not isinstance(user_ids, DataFrame):
        user_ids = spark.createDataFrame([(i,) for i in user_ids], "user_id long")
    deletion = accounts.delete_accounts(s, user_ids)
    written = write_snapshots_together({f"{name}.parquet": t for name, t in deletion.tables.items()}, store_warehouse(spark, root), DELETED_SNAPSHOT)

    def counted(name: str) -> DataFrame:
        # Whole tables are counted from their files' footers.
        parts = {"before": s.table(name), "left": written[f"{name}.parquet"], "detached": deletion.detached.get(name)}
        counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(part).alias("part"), "n") for part, df in parts.items() if df is not None]
        total = {part: F.coalesce(F.sum(F.when(F.col("part") == part, F.col("n"))), F.lit(0)) for part in parts}
        return reduce(DataFrame.union, counts).agg(
            F.lit(name).alias("table_name"), (total["before"] - total["left"]).alias("rows_deleted"),
            total["detached"].alias("rows_detached"), total["left"].alias("rows_left"),
        )

    return reduce(DataFrame.union, [counted(name) for name in s.NAMES])


def store_without_deleted_accounts(spark: SparkSession, root: str) -> str:
    """The folder of the store as the last deletion left it; FileNotFoundError if there was none."""
    current = current_version(spark, store_warehouse(spark, root), DELETED_SNAPSHOT)
    if current is None:
        raise FileNotFoundError(f"no accounts of {root} have been deleted")
    return current[1]


def merge_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts that one person opened under the same email written differently."""
    s = given_store(spark, root)
    same = saved(accounts.same_person(s))
    merged = write_snapshots_together(accounts.merge_accounts(s, same), store_warehouse(spark, root), MERGED_SNAPSHOT)
    return accounts.merge_report(s, same, merged)
