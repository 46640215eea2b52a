"""Cart and checkout jobs over the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import carts
from ludex.plans.common import given_store, open_store, store_warehouse
from ludex.sources.published import publish_rows
from ludex.sources.snapshots import write_and_reload, write_snapshot
from ludex.sources.store import Store


def _carts(s: Store) -> carts.Carts:
    return carts.Carts(s.cart_events)


def open_carts(spark: SparkSession, root: str) -> DataFrame:
    """Each user's cart at the end of the log: games added since their last closing event."""
    return _carts(open_store(spark, root)).open_items()


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    s = open_store(spark, root)
    return carts.cart_lines(_carts(s).open_items(), s.games)


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    s = open_store(spark, root)
    return carts.cart_totals(carts.cart_lines(_carts(s).open_items(), s.games))


def cart_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Every (checkout, game in its cart) with the date the purchase would be recorded."""
    return _carts(open_store(spark, root)).checkout_items().drop("ts")


def checkout_rejections(spark: SparkSession, root: str) -> DataFrame:
    s = given_store(spark, root)
    _, rejected = carts.settle(_carts(s).checkout_items(), s.games, s.purchases)
    return rejected


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return _carts(open_store(spark, root)).abandoned()


def cart_event_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unusable click events: write the events themselves with their reasons,
    and return (and write) one row per (event_id, reason) with the event's copy count."""
    s = open_store(spark, root)
    warehouse = store_warehouse(spark, root)
    report = write_and_reload(carts.event_quality(s.cart_events, s.games), warehouse, "cart_event_reasons")
    write_snapshot(s.cart_events.join(report.select("event_id", "reason"), "event_id", "inner"), warehouse, "cart_event_quarantine")
    return report


def settle_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Purchases bought by the log's checkouts, published as additions to the purchases table."""
    s = given_store(spark, root)
    bought, _ = carts.settle(_carts(s).checkout_items(), s.games, s.purchases)
    return publish_rows(bought, store_warehouse(spark, root), "purchases", "added")


def record_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The purchase table after recording every settled checkout of the log, as published."""
    bought = settle_checkouts(spark, root)
    return given_store(spark, root).purchases.unionByName(bought)
