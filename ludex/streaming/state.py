"""Committed, batch-versioned state tables for foreachBatch sinks.

A streaming sink that keeps state in tables must survive replays: Spark re-runs a
micro-batch whose commit it did not record, and a batch can fail halfway. Every output of
one step therefore goes to folders tagged with a fresh attempt token, and the step ends by
creating one commit marker file (an atomic create) that names the step, the Spark batch id it
consumed and the token. Readers only ever see folders of committed steps; folders of failed
attempts are never read and never overwritten.

    <state>/<table>/step-000003-<token>/      one table's version written by step 3
    <state>/_commit-000003-b000017-<token>    step 3 consumed Spark batch 17 and is done
    <state>/_commit-000004-final-<token>      step 4 was the end-of-input flush
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMIT = re.compile(r"_commit-(\d{9,})-(b\d+|final)-([0-9a-f]{12})$")


@dataclass(frozen=True)
class Step:
    number: int
    batch: str
    token: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class StateStore:
    """The committed steps of one stateful sink under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def steps(self) -> list[Step]:
        fs, base = _fs(self.spark, self.root)
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            m = _COMMIT.match(status.getPath().getName())
            if m:
                found.append(Step(int(m.group(1)), m.group(2), m.group(3)))
        return sorted(found, key=lambda s: s.number)

    def last(self) -> Step | None:
        steps = self.steps()
        return steps[-1] if steps else None

    def consumed(self, batch_id: int) -> bool:
        return any(s.batch == f"b{batch_id}" for s in self.steps())

    def folder(self, table: str, number: int, token: str) -> str:
        return f"{self.root}/{table}/step-{number:09d}-{token}"

    def read(self, table: str, schema: T.StructType, step: Step | None = None) -> DataFrame:
        """The table as the given (default: last) committed step left it; empty if never written."""
        step = step or self.last()
        if step is None:
            return self.spark.createDataFrame([], schema)
        fs, path = _fs(self.spark, self.folder(table, step.number, step.token))
        if not fs.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.folder(table, step.number, step.token))

    def read_log(self, table: str, compacted: str, schema: T.StructType, in_folders: bool = False) -> DataFrame:
        """An append-only table kept as one folder per step plus periodic compactions.

        Reads the newest committed `compacted` folder (the whole table up to its step) and
        the `table` folders of the steps after it, so reads do not grow with the step count.
        `in_folders` is for tables written with a folder for each value of a column.
        """
        steps = self.steps()
        base_step = None
        for step in reversed(steps):
            if _exists(self.spark, self.folder(compacted, step.number, step.token)):
                base_step = step
                break
        folders = [self.folder(compacted, base_step.number, base_step.token)] if base_step else []
        for step in steps:
            if base_step is not None and step.number <= base_step.number:
                continue
            folder = self.folder(table, step.number, step.token)
            if _exists(self.spark, folder):
                folders.append(folder)
        if not folders:
            return self.spark.createDataFrame([], schema)
        if in_folders:
            return reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(folder) for folder in folders])
        return self.spark.read.schema(schema).parquet(*folders)

    def read_uncommitted(self, table: str, schema: T.StructType, number: int, token: str) -> DataFrame:
        """A folder the running step has just written (before its commit)."""
        return self.spark.read.schema(schema).parquet(self.folder(table, number, token))

    def begin(self) -> tuple[int, str]:
        last = self.last()
        return (last.number + 1 if last else 1), uuid.uuid4().hex[:12]

    def write(self, df: DataFrame, table: str, number: int, token: str, *folders_by: str) -> None:
        """Write a step's table; with a folder for each value of `folders_by`, filters on these read
        only the folders that they name."""
        df.write.mode("errorifexists").partitionBy(*folders_by).parquet(self.folder(table, number, token))

    def commit(self, number: int, batch: str, token: str) -> None:
        fs, marker = _fs(self.spark, f"{self.root}/_commit-{number:09d}-{batch}-{token}")
        fs.create(marker, False).close()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)
