"""The storefront refresh publishes all tables at once, and daily charts survive restarts."""

import tempfile

import pytest

from ludex.plans import checkout, forms, refresh
from ludex.plans.common import given_store, store_warehouse
from ludex.sources.snapshots import write_snapshots_together
from ludex.streaming.charts import charts, run_chart_stream
from tests.conftest import duck, rows_of_duck, rows_of_spark, store_root
from tests.test_against_sql import SQL_DIR
from tests.test_streaming import arrive, split_store


@pytest.fixture
def warehouse(spark):
    spark.conf.set("spark.ludex.warehouse", tempfile.mkdtemp(prefix="ludex-refresh-"))
    yield
    spark.conf.unset("spark.ludex.warehouse")


def test_pages_hold_every_change_and_a_rerun_adds_nothing(spark, warehouse):
    root = store_root("sf0.001")
    pages = rows_of_spark(refresh.refresh_storefront(spark, root))
    assert rows_of_spark(refresh.refresh_storefront(spark, root)) == pages == rows_of_spark(refresh.published_pages(spark, root))

    # The same pages, put together from the jobs for single tables.
    s = given_store(spark, root)
    uploads = forms.publish_games(spark, root).where("status = 'accepted'").select("game_id")
    discounts = {r.game_id: r.new_discount for r in forms.update_discounts(spark, root).collect()}
    users = {r.user_id: r.name for r in s.users.collect()}
    new_users = forms.register_users(spark, root).where("status = 'accepted'").join(s.form_posts.dropDuplicates(["seq"]).select("seq", "form.name"), "seq")
    users |= {r.user_id: r.name for r in new_users.collect()}
    copies = {r.game_id: r["count"] for r in checkout.record_purchases(spark, root).groupBy("game_id").count().collect()}
    found = {r.game_id: r for r in refresh.published_pages(spark, root).collect()}
    for game in s.games.collect():
        assert (game.game_id in found) == (game.developer_id in users)
        if page := found.pop(game.game_id, None):
            assert (page.discount, page.developer, page.copies) == (discounts.get(game.game_id, game.discount), users[game.developer_id], copies.get(game.game_id, 0))
    assert found and set(found) <= {r.game_id for r in uploads.collect()}


def test_a_run_that_stops_between_tables_changes_no_page(spark, warehouse):
    root = store_root("sf0.001")
    before = rows_of_spark(refresh.refresh_storefront(spark, root))
    changes = refresh.storefront_changes(given_store(spark, root))
    broken = {"users_added": changes["users_added"].limit(0), "purchases_added": changes["purchases_added"].selectExpr("raise_error('stopped') AS x")}
    with pytest.raises(Exception, match="stopped"):
        write_snapshots_together(broken, store_warehouse(spark, root), refresh.SNAPSHOT)
    assert rows_of_spark(refresh.published_pages(spark, root)) == before


def test_daily_charts_equal_one_count_over_everything_after_restarts_and_repeats(spark):
    root, files = split_store("cart_events", 4)
    work = tempfile.mkdtemp(prefix="ludex-charts-")
    for part in (files[2:], files[:1], files[1:2]):  # Later events arrive first.
        arrive(root, "cart_events", part)
        counter = run_chart_stream(spark, root, f"{work}/state", f"{work}/checkpoint", max_files_per_trigger=1)
    assert len(counter.store.steps()) == 4
    _, expected = rows_of_duck(duck(store_root("sf0.001")), (SQL_DIR / "stream_daily_charts.sql").read_text())
    assert rows_of_spark(charts(counter.counts(), given_store(spark, root).games)) == expected
