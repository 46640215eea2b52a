"""Store tables with the changes that jobs have published.

A writing job never copies the table that it changes. It publishes the rows it adds or changes,
as a versioned snapshot of its own, and the published table is the given one with the newest
rows of every job laid over it:

    <table>_added      new rows; a given row that is the same account, game or sale stays in place of one
    <table>_changed    rows of which one column replaces that of the given rows with their key
    <table>_ingested   whole rows, new or changed, of the form log's ingestion; they come last

No two jobs with different results share a name, so none undoes what another has published, and a
rerun replaces only its own rows. Rows that the given table gains later are seen at once. One of
them may have taken the id of a new row; both stay, and the job gives the new row another id when it
runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.sources import schemas
from ludex.sources.snapshots import current_version, read_current, write_and_reload
from ludex.sources.store import Store

KEYS = {
    "users": ["user_id"],
    "games": ["game_id"],
    "genres": ["genre", "game_id"],
    "purchases": ["game_id", "user_id"],
    "reviews": ["review_id"],
    "payment_information": ["card_id"],
    "bank_account": ["account_id", "routing_id"],
}

# What makes a new row the same as a given one, where that isn't the key: ids are only numbers.
SAME = {"users": ["email"], "games": ["name"], "reviews": schemas.REVIEWS.fieldNames()}
# The column that changed rows replace. Changed payout accounts come together with new ones.
CHANGED = {"users": "email", "games": "discount", "bank_account": "is_default"}


def publish_rows(rows: DataFrame, warehouse: str, table: str, kind: str) -> DataFrame:
    """Publish a job's rows ('added', 'changed' or 'ingested') of a table; returns them as written."""
    return write_and_reload(rows.select(*schemas.STORE_TABLES[table].fieldNames()), warehouse, f"{table}_{kind}")


def _with_new(given: DataFrame, rows: DataFrame, same: list[str]) -> DataFrame:
    return given.unionByName(rows.join(given.select(*same), same, "left_anti"))


def published_table(given: DataFrame, warehouse: str, table: str) -> DataFrame:
    """The given table with everything that jobs have published for it."""
    spark, key = given.sparkSession, KEYS[table]
    for kind in ("added", "changed", "ingested"):
        if current_version(spark, warehouse, f"{table}_{kind}") is None:
            continue
        rows = read_current(spark, warehouse, f"{table}_{kind}", schemas.STORE_TABLES[table])
        if kind == "added":
            given = _with_new(given, rows, SAME.get(table, key))
        elif kind == "changed":
            column = CHANGED[table]
            updated = given.join(rows.select(*key, F.col(column).alias("_new")), key, "left")
            updated = updated.withColumn(column, F.coalesce("_new", column)).select(*given.columns)
            given = _with_new(updated, rows, key) if table == "bank_account" else updated
        else:
            given = given.join(rows.select(*key), key, "left_anti").unionByName(rows)
    return given


def published_store(spark: SparkSession, warehouse: str, given: Store) -> Store:
    """The store as published under `warehouse`: a table published as a whole replaces the given
    one, and published rows are laid over it. The raw feeds stay as given."""

    def reader(name: str):
        def read() -> DataFrame:
            whole = current_version(spark, warehouse, name) is not None
            table = read_current(spark, warehouse, name, schemas.STORE_TABLES[name]) if whole else given.table(name)
            return published_table(table, warehouse, name)

        return read

    return given.replace(**{name: reader(name) for name in schemas.STORE_TABLES})
