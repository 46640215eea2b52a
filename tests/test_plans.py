"""Plan shape: no Python in any plan, no Cartesian products, filters and column pruning
reach the Parquet scans, and facts are aggregated before they meet the dimensions."""

from __future__ import annotations

import contextlib
import io

import pytest

from ludex.operators import carts, catalog, reports
from ludex.plans import checkout, quality, reporting, storefront
from ludex.sources.store import load_store
from tests.conftest import store_root

READ_ONLY_JOBS = [
    *(getattr(storefront, n) for n in [
        "catalog", "new_releases", "best_sellers", "top_rated", "search_games", "games_with_genres",
        "ownership_flags", "catalog_display", "facet_year", "facet_price", "facet_genres", "browse_catalog",
        "browse_search", "game_detail", "gamer_library", "developer_dashboard", "masked_cards", "user_roles",
    ]),
    checkout.open_carts, checkout.cart_totals, checkout.cart_checkouts, checkout.checkout_rejections,
    checkout.cart_abandonment, quality.orphan_report, quality.load_store_report, quality.case_only_duplicates,
    quality.repeat_reviews, quality.reviews_without_purchase, quality.purchases_before_release,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(True)
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_text(job(spark, store_root("sf0.001")))
    for forbidden in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_report_window_reaches_the_scan(spark):
    s = load_store(spark, store_root("sf0.001"))
    plan = plan_text(reports.game_sales(s, "2019-12-31", "2021-01-01"))
    assert "PushedFilters: [IsNotNull(purchase_date), GreaterThan(purchase_date,2019-12-31), LessThan(purchase_date,2021-01-" in plan
    assert "ReadSchema: struct<purchase_date:date,game_id:bigint>" in plan


def test_purchases_are_counted_before_the_catalog_join(spark):
    s = load_store(spark, store_root("sf0.001"))
    physical = plan_text(catalog.best_sellers(s)).split("== Physical Plan ==")[1]
    assert "partial_count(1)" in physical
    assert "TakeOrderedAndProject(limit=100" in physical


def test_one_users_purchases_are_filtered_at_the_scan(spark):
    s = load_store(spark, store_root("sf0.001"))
    plan = plan_text(catalog.with_ownership(catalog.catalog(s), s, 3))
    assert "EqualTo(user_id,3)" in plan


def test_cart_numbering_has_no_window_over_a_whole_user(spark):
    s = load_store(spark, store_root("sf0.001"))
    physical = plan_text(carts.number_carts(carts.clean_events(s.cart_events))).split("== Physical Plan ==")[1]
    # Events are windowed per (user, segment); only the segments' totals are windowed per user.
    assert "windowspecdefinition(user_id#" in physical
    event_windows = [line for line in physical.splitlines() if "Window [" in line and "windowspecdefinition(" in line and "ts#" in line]
    assert event_windows and all("_segment" in line.split("windowspecdefinition(")[1].split(",")[1] for line in event_windows)


def test_reporting_jobs_rank_every_row(spark):
    for job in (reporting.sales_report_by_copies, reporting.top_developers_by_income, reporting.popular_genres_by_copies):
        df = job(spark, store_root("sf0.01"))
        ranks = sorted(r.rank for r in df.select("rank").collect())
        assert ranks == list(range(1, len(ranks) + 1))
