"""Shared plumbing of the named jobs: opening the store and choosing where to write."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from ludex.session import PUBLISHED_CONF, checkpoint_dir, warehouse_dir
from ludex.sources.published import published_store
from ludex.sources.store import Store, load_store


def given_store(spark: SparkSession, root: str) -> Store:
    """The store's tables as given; jobs may cut lineage from here on."""
    checkpoint_dir(spark)
    return load_store(spark, root)


def open_store(spark: SparkSession, root: str) -> Store:
    """The tables that pages and reports show: as given, or with everything that jobs have
    published where the session sets `spark.ludex.published` to true."""
    given = given_store(spark, root)
    if spark.conf.get(PUBLISHED_CONF, "false") != "true":
        return given
    return published_store(spark, store_warehouse(spark, root), given)


def store_warehouse(spark: SparkSession, root: str) -> str:
    """The warehouse folder for outputs derived from the store at `root`.

    Each input store gets its own folder (named by a digest of its path), so snapshots of
    different stores never mix.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/store-{digest}"
