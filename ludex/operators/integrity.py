"""Integrity checks: the declared keys and foreign keys the store never enforced.

Parquet does not enforce keys, so each rule is a relational operator. Repeated keys are
found by counting per key (partial aggregation, so a key shared by millions of rows is
folded map-side) and joining the repeated keys back; foreign keys are left anti joins.
Comparisons are exact: no trimming or case folding.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.sources import schemas
from ludex.sources.store import Store


def row_key(columns: list[str]) -> Column:
    """A row's key values as text joined by '|'."""
    parts = [F.col(c).cast("string") for c in columns]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def repeated_key_flag(df: DataFrame, keys: list[list[str]], flag: str = "repeated") -> DataFrame:
    """Add a boolean `flag`: true when any of the row's declared keys occurs on another row.

    For each key, the counts are aggregated per key value and only the repeated values are
    joined back; that right side has one row per value, and a hot value on the left is a
    skewed join partition that adaptive execution splits.
    """
    out = df
    names = []
    for i, key in enumerate(keys):
        name = f"_rep{i}"
        repeated = (
            df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(*key, F.lit(True).alias(name))
        )
        out = out.join(repeated, key, "left")
        names.append(name)
    flagged = reduce(lambda a, b: a | b, [F.coalesce(F.col(n), F.lit(False)) for n in names])
    return out.withColumn(flag, flagged).drop(*names)


def orphans(s: Store, report_key: dict[str, list[str]] | None = None) -> DataFrame:
    """Every row whose foreign key matches no parent key, one row per (table, column, row).

    report_key names the columns that identify a row in the report, per table.
    """
    report_key = report_key or ORPHAN_ROW_KEY
    parts = []
    for child, column, parent, parent_col in schemas.FOREIGN_KEYS:
        parents = s.table(parent).select(F.col(parent_col).alias(column)).distinct()
        missing = s.table(child).where(F.col(column).isNotNull()).join(parents, column, "left_anti")
        parts.append(
            missing.select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                row_key(report_key[child]).alias("row_key"),
                F.col(column).alias("missing_id"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# How the orphan report names a row: its id, or its composite key.
ORPHAN_ROW_KEY = {
    "games": ["game_id"],
    "reviews": ["review_id"],
    "payment_information": ["card_id"],
    "bank_account": ["account_id"],
    "genres": ["genre", "game_id"],
    "purchases": ["game_id", "user_id"],
}


def audit(s: Store) -> DataFrame:
    """Every violation of a declared key, uniqueness rule or foreign key.

    One row per (table_name, rule, row_key): rule 'repeated_key' or 'orphan_<column>'.
    """
    parts = []
    for table in schemas.STORE_TABLES:
        flagged = repeated_key_flag(s.table(table), schemas.KEYS[table])
        parts.append(
            flagged.where("repeated").select(
                F.lit(table).alias("table_name"), F.lit("repeated_key").alias("rule"),
                row_key(schemas.ROW_KEY[table]).alias("row_key"),
            )
        )
    missing = orphans(s, schemas.ROW_KEY)
    parts.append(
        missing.select(
            "table_name", F.concat(F.lit("orphan_"), F.col("column_name")).alias("rule"), "row_key"
        )
    )
    return reduce(DataFrame.unionByName, parts).distinct()


def table_health(df: DataFrame, table: str) -> DataFrame:
    """One row for a table: rows read, rows missing a required value, rows whose declared
    key value occurs more than once (a row counts once however many keys repeat)."""
    required = schemas.REQUIRED[table]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    keys = schemas.KEYS[table]
    if len(keys) > 1:
        flagged = repeated_key_flag(df, keys)
        return flagged.agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(any_null, 1)).alias("null_rows"),
            F.count(F.when(F.col("repeated"), 1)).alias("repeated_key_rows"),
        )
    # One key: rows sharing a key value are the groups of more than one row, so one grouping
    # by the key gives all three counts with no join back. A null key matches nothing.
    key = keys[0]
    key_set = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(any_null, 1)).alias("_nulls"))
    return grouped.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(key_set & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("repeated_key_rows"),
    )


def store_health(s: Store) -> DataFrame:
    """table_health of all nine tables and feeds."""
    return reduce(DataFrame.unionByName, [table_health(s.table(t), t) for t in schemas.ALL_TABLES])
