"""Revenue report jobs over a purchase-date window (both bounds excluded).

The default window is the calendar year 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import reports
from ludex.plans.common import open_store

START, END = "2019-12-31", "2021-01-01"


def sales_report_by_copies(spark: SparkSession, root: str, start: str | None = START, end: str | None = END) -> DataFrame:
    return reports.sales_report(open_store(spark, root), start, end, "copies")


def sales_report_by_income(spark: SparkSession, root: str, start: str | None = START, end: str | None = END) -> DataFrame:
    return reports.sales_report(open_store(spark, root), start, end, "income")


def top_developers_by_copies(spark: SparkSession, root: str, start: str | None = START, end: str | None = END) -> DataFrame:
    return reports.top_developers(open_store(spark, root), start, end, "copies")


def top_developers_by_income(spark: SparkSession, root: str, start: str | None = START, end: str | None = END) -> DataFrame:
    return reports.top_developers(open_store(spark, root), start, end, "income")


def popular_genres_by_copies(spark: SparkSession, root: str, start: str | None = START, end: str | None = END) -> DataFrame:
    return reports.popular_genres(open_store(spark, root), start, end, "copies")


def popular_genres_by_income(spark: SparkSession, root: str, start: str | None = START, end: str | None = END) -> DataFrame:
    return reports.popular_genres(open_store(spark, root), start, end, "income")
