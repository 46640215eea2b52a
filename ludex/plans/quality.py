"""Audit and data-quality jobs over the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import anomalies, integrity
from ludex.plans.common import open_store, store_warehouse
from ludex.sources.snapshots import write_and_reload
from ludex.sources.store import load_store


def load_store_report(spark: SparkSession, root: str) -> DataFrame:
    """Read the nine tables under their fixed schemas (failing on a mismatch), register them
    as views for SQL users, and report rows, rows missing a value and rows with a repeated key."""
    s = load_store(spark, root, verify=True, register=True)
    return integrity.store_health(s)


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphans(open_store(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every key, uniqueness and foreign-key violation, written as a report table."""
    report = integrity.audit(open_store(spark, root))
    return write_and_reload(report, store_warehouse(spark, root), "integrity_violations")


def default_account_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.default_account_conflicts(open_store(spark, root))


def case_only_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.case_only_duplicates(open_store(spark, root))


def ratings_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.ratings_out_of_range(open_store(spark, root))


def reviews_without_purchase(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.reviews_without_purchase(open_store(spark, root))


def repeat_reviews(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.repeat_reviews(open_store(spark, root))


def purchases_before_release(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.purchases_before_release(open_store(spark, root))
