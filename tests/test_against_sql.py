"""Differential tests: every job with an expected-result SQL statement gives the same multiset of
rows as DuckDB running that statement over the same store."""

from __future__ import annotations

from pathlib import Path

import pytest

from ludex.plans import checkout, insights, maintenance, quality, recommendations, reporting, storefront
from ludex.streaming.charts import stream_daily_charts
from tests.conftest import duck, rows_of_duck, rows_of_spark, store_root

SQL_DIR = Path(__file__).resolve().parent.parent / "ludex" / "plans" / "sql"

JOBS = {
    **{name: getattr(storefront, name) for name in [
        "catalog", "new_releases", "new_releases_compat", "best_sellers", "top_rated", "on_sale",
        "search_games", "games_with_genres", "ownership_flags", "catalog_display", "facet_year",
        "facet_price", "facet_genres", "unowned_on_sale", "browse_catalog", "browse_search",
        "game_detail", "game_reviews", "gamer_library", "developer_dashboard",
        "developer_dashboard_compat", "masked_cards", "bank_accounts_by_user", "user_roles",
    ]},
    **{name: getattr(reporting, name) for name in [
        "sales_report_by_copies", "sales_report_by_income", "top_developers_by_copies",
        "top_developers_by_income", "popular_genres_by_copies", "popular_genres_by_income",
    ]},
    **{name: getattr(checkout, name) for name in [
        "open_carts", "cart_lines", "cart_totals", "cart_checkouts", "checkout_rejections",
        "cart_abandonment", "cart_event_quality", "settle_checkouts", "record_purchases",
    ]},
    "load_store": quality.load_store_report,
    **{name: getattr(quality, name) for name in [
        "orphan_report", "integrity_audit", "default_account_conflicts", "case_only_duplicates",
        "ratings_out_of_range", "reviews_without_purchase", "repeat_reviews", "purchases_before_release",
    ]},
    "write_store_snapshot": maintenance.write_store_snapshot,
    **{name: getattr(recommendations, name) for name in ["recommended_games", "genre_affinity", "buyer_retention"]},
    "stream_daily_charts": stream_daily_charts,
    **{name: getattr(insights, name) for name in ["sales_by_month", "cart_funnel_by_game", "developer_payouts", "review_quality_by_game", "repeat_buyers_by_developer"]},
}


def test_every_sql_file_has_a_job():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_job_matches_sql(spark, name, scale):
    root = store_root(scale)
    cols, expected = rows_of_duck(duck(root), (SQL_DIR / f"{name}.sql").read_text())
    df = JOBS[name](spark, root)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert got == expected
