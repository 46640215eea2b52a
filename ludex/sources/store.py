"""Reading the store tables under fixed schemas.

`load_store` returns a `Store`: one lazily scanned DataFrame per table. Nothing is read until
an operator's plan runs, so Catalyst prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ludex.sources import schemas


class SchemaMismatch(ValueError):
    """A table's stored columns do not have the declared names or types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, expected: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its declared type.

    Nullability is not compared: Parquet files written by other tools mark columns nullable.
    """
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _same_type(stored[field.name], field.dataType):
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        inner = {f.name: f.dataType for f in a.fields}
        return all(f.name in inner and _same_type(inner[f.name], f.dataType) for f in b.fields)
    return a.simpleString() == b.simpleString()


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str, verify: bool = True) -> DataFrame:
    """Scan one Parquet table with its declared schema.

    With verify, the file footer's schema is compared first (a metadata read, no data scan), so
    a column stored under another type fails the job instead of being read as nulls or
    failing deep inside a later stage.
    """
    if verify:
        check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


class Store:
    """The store tables and feeds as DataFrames, by name (`s.games` or `s.table("games")`).

    A table may be given as a DataFrame or as a function that reads it; it is read the first
    time a job uses it, so a job that needs two tables opens (and checks) only those two.
    """

    NAMES = tuple(schemas.ALL_TABLES)

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing, unknown = set(self.NAMES) - set(tables), set(tables) - set(self.NAMES)
        if missing or unknown:
            raise TypeError(f"store tables missing {sorted(missing)}, unknown {sorted(unknown)}")
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        value = self._tables[name]
        if not isinstance(value, DataFrame):
            value = value()
            self._tables[name] = value
        return value

    def __getattr__(self, name: str) -> DataFrame:
        if name in Store.NAMES:
            return self.table(name)
        raise AttributeError(name)

    def replace(self, **tables: DataFrame) -> "Store":
        return Store(**{**self._tables, **tables})

    def register_views(self) -> "Store":
        """Register every table as a temporary view under its own name, for SQL users."""
        for name in self.NAMES:
            self.table(name).createOrReplaceTempView(name)
        return self


def load_store(spark: SparkSession, root: str, verify: bool = True, register: bool = False) -> Store:
    """The nine tables under `root` (one `<name>.parquet` each) with their fixed schemas.

    Each table is checked and scanned when a job first uses it; with register, all nine
    are read now and registered as views.
    """
    tables = {
        name: partial(read_table, spark, table_path(root, name), schema, name, verify)
        for name, schema in schemas.ALL_TABLES.items()
    }
    store = Store(**tables)
    return store.register_views() if register else store
