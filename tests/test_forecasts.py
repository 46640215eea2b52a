"""Sales forecasts: their error against last year's sales, and what they may depend on."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ludex.operators.forecasts import sales_forecast
from ludex.plans.common import given_store
from tests.conftest import store_root


def month(day, back=0):
    return dt.date(day.year - back, day.month, 1)


@pytest.mark.parametrize(("start", "months"), [(dt.date(2024, 10, 1), 3), (dt.date(2022, 12, 1), 5)])
def test_forecasts_beat_the_same_months_of_last_year(spark, start, months):
    s = given_store(spark, store_root("sf0.01"))
    known = {r.game_id for r in s.games.select("game_id").collect()}
    sales = [r for r in s.purchases.collect() if r.game_id in known]
    sold = Counter((r.game_id, month(r.purchase_date)) for r in sales)
    found = sales_forecast(s.purchases, s.games, start, months).collect()
    ahead = [dt.date(start.year + (start.month - 1 + k) // 12, (start.month - 1 + k) % 12 + 1, 1) for k in range(months)]
    assert sorted((r.game_id, r.month) for r in found) == sorted((g, m) for g in {r.game_id for r in sales if r.purchase_date < start} for m in ahead)
    assert all(r.copies >= 0 for r in found)
    error = sum((r.copies - sold[r.game_id, r.month]) ** 2 for r in found)
    assert error <= 0.8 * sum((sold[r.game_id, month(r.month, 1)] - sold[r.game_id, r.month]) ** 2 for r in found)


def test_later_sales_change_nothing(spark):
    s, start = given_store(spark, store_root("sf0.001")), dt.date(2024, 10, 1)
    rows = [{tuple(r) for r in sales_forecast(p, s.games, start, 3).collect()} for p in (s.purchases, s.purchases.where(F.col("purchase_date") < start))]
    assert rows[0] and rows[0] == rows[1]


def test_a_first_sale_in_the_last_month_and_no_sales_at_all(spark):
    games = spark.createDataFrame([(1,), (2,)], "game_id long")
    sales = spark.createDataFrame([(dt.date(2024, 9, 30), 1), (dt.date(2024, 9, 1), 1), (dt.date(2024, 10, 1), 2)], "purchase_date date, game_id long")
    assert [tuple(r) for r in sales_forecast(sales, games, dt.date(2024, 10, 1), 1).collect()] == [(1, dt.date(2024, 10, 1), 2.0)]
    assert sales_forecast(sales.limit(0), games, dt.date(2024, 10, 1), 2).isEmpty()
