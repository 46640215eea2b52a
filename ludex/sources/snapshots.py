"""Versioned table snapshots with an atomic switch.

Layout under a warehouse folder, per table:

    <warehouse>/<table>/snapshot-000007-<token>/   Parquet files written by one Spark job
    <warehouse>/<table>/_published-000007-<token>  empty marker: version 7 is that folder

A write goes to a fresh folder that nobody reads. Only after Spark's job commit succeeds is
the marker created; creating one small file is atomic on HDFS and object stores, so readers
see either the previous version or the new one, never a half-written one. A crash before
the marker leaves the previous version current; a rerun writes the next version. Paths that
are being read are never overwritten, and nothing is deleted.

File system calls go through Hadoop's FileSystem API, so the same code works for local
disks, HDFS and object stores.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER_PREFIX = "_published-"
_MARKER = re.compile(r"_published-(\d{6,})-([0-9a-f]{12})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _published(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    fs, base = _fs(spark, table_dir)
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        m = _MARKER.match(status.getPath().getName())
        if m:
            found.append((int(m.group(1)), m.group(2)))
    return sorted(found)


def current_version(spark: SparkSession, warehouse: str, table: str) -> tuple[int, str] | None:
    """(version, folder) of the table's current snapshot, or None if none is published."""
    table_dir = f"{warehouse.rstrip('/')}/{table}"
    versions = _published(spark, table_dir)
    if not versions:
        return None
    version, token = versions[-1]
    return version, f"{table_dir}/snapshot-{version:06d}-{token}"


# Tables written clustered by the column their reports filter on: range-partitioned and
# sorted, so each file and row group covers a narrow range and Parquet min/max statistics
# let a date-window scan skip the rest.
CLUSTER_BY = {"purchases": ["purchase_date"]}


def write_snapshot(
    df: DataFrame, warehouse: str, table: str, cluster_by: list[str] | None = None
) -> tuple[int, str]:
    """Write df as the table's next version and publish it; returns (version, folder)."""
    columns = cluster_by if cluster_by is not None else CLUSTER_BY.get(table, [])
    if columns:
        df = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return _publish({"": df}, warehouse, table)


def write_snapshots_together(tables: dict[str, DataFrame], warehouse: str, name: str) -> dict[str, DataFrame]:
    """Write several tables as the next version of one snapshot; returns them as written.

    They become current all at once, so readers never see some of them new and others old.
    """
    _, folder = _publish(tables, warehouse, name)
    return {table: df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{table}") for table, df in tables.items()}


def _publish(parts: dict[str, DataFrame], warehouse: str, table: str) -> tuple[int, str]:
    spark = next(iter(parts.values())).sparkSession
    table_dir = f"{warehouse.rstrip('/')}/{table}"
    versions = _published(spark, table_dir)
    version = versions[-1][0] + 1 if versions else 1
    token = uuid.uuid4().hex[:12]
    folder = f"{table_dir}/snapshot-{version:06d}-{token}"
    for part, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{part}".rstrip("/"))
    fs, marker = _fs(spark, f"{table_dir}/{MARKER_PREFIX}{version:06d}-{token}")
    fs.create(marker, False).close()
    return version, folder


def read_current(spark: SparkSession, warehouse: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """The table's current snapshot."""
    current = current_version(spark, warehouse, table)
    if current is None:
        raise FileNotFoundError(f"no published snapshot of {table} under {warehouse}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current[1])


def write_and_reload(df: DataFrame, warehouse: str, table: str) -> DataFrame:
    """Publish df as the table's next version and return the published rows.

    Reading back the written table also cuts the lineage for whatever comes next.
    """
    _, folder = write_snapshot(df, warehouse, table)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
