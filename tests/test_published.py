"""Jobs that publish changes to the same tables keep each other's, and reruns add nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ludex.__main__ import settings
from ludex.operators.ingest import add_bank_accounts
from ludex.plans import checkout, forms, storefront
from ludex.plans.common import given_store, open_store, store_warehouse
from ludex.session import PUBLISHED_CONF
from ludex.sources import schemas
from ludex.sources.published import publish_rows
from ludex.sources.store import table_path
from ludex.streaming.forms import ingest_form_posts
from ludex.streaming.state import StateStore
from tests.conftest import store_root


@pytest.fixture
def root(spark):
    """A copy of the small store whose users, purchases and form log can grow."""
    folder = tempfile.mkdtemp(prefix="ludex-published-")
    for name in schemas.ALL_TABLES:
        source = table_path(store_root("sf0.001"), name)
        if name in ("users", "purchases", "form_posts"):
            spark.read.parquet(source).write.parquet(table_path(folder, name))
        else:
            os.symlink(source, table_path(folder, name))
    spark.conf.set(PUBLISHED_CONF, "true")
    yield folder
    spark.conf.unset(PUBLISHED_CONF)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_signups_and_email_changes_are_both_published(spark, root):
    given = given_store(spark, root).users.count()
    signups = forms.register_users(spark, root).where("status = 'accepted'").count()
    changed = forms.update_emails(spark, root).where("status = 'accepted'").select("seq")
    forms.register_users(spark, root)
    users = open_store(spark, root).users
    assert signups and users.count() == given + signups
    asked = given_store(spark, root).form_posts.dropDuplicates(["seq"]).join(changed, "seq").selectExpr("user_id", "form.email AS email")
    assert asked.count() and set(rows(asked)) <= set(rows(users.select("user_id", "email")))


def test_a_user_given_later_with_the_id_of_a_signup_hides_nobody(spark, root):
    forms.register_users(spark, root)
    before = rows(open_store(spark, root).users)
    given = given_store(spark, root).users
    signup = next(r for r in before if r not in set(rows(given)))
    # An account made up for the test, which takes the next free number.
    later = spark.createDataFrame([(signup[0], "late", "late@x.example", True, False, False)], schemas.USERS)
    later.write.mode("append").parquet(table_path(root, "users"))
    assert rows(open_store(spark, root).users) == sorted([*before, *map(tuple, later.collect())], key=repr)


def test_only_the_changed_column_of_a_row_is_laid_over_the_given_one(spark, root):
    given = given_store(spark, root).games
    changed = given.withColumns({"discount": given.discount + 1, "name": F.lit("an old name")}).where("game_id % 2 = 0")
    publish_rows(changed, store_warehouse(spark, root), "games", "changed")
    expected = given.withColumn("discount", F.when(given.game_id % 2 == 0, given.discount + 1).otherwise(given.discount))
    assert rows(open_store(spark, root).games) == rows(expected)


def test_uploads_and_discounts_are_both_published(spark, root):
    given = given_store(spark, root).games.count()
    uploads = forms.publish_games(spark, root).where("status = 'accepted'").count()
    discounts = forms.update_discounts(spark, root).select("game_id", "new_discount")
    games = open_store(spark, root).games
    assert uploads and games.count() == given + uploads
    assert set(rows(discounts)) <= set(rows(games.select("game_id", "discount")))
    assert storefront.catalog(spark, root).count() == given + uploads


def test_published_accounts_are_the_operators_next_table(spark, root):
    s = given_store(spark, root)
    forms.add_bank_accounts(spark, root)
    assert rows(open_store(spark, root).bank_account) == rows(add_bank_accounts(s.bank_account, s.form_posts).table)


def test_purchases_given_later_stay_and_a_second_settlement_adds_nothing(spark, root):
    bought = checkout.settle_checkouts(spark, root).count()
    given = given_store(spark, root).purchases
    before = given.count()
    more = spark.range(5).selectExpr("DATE'2024-01-01' AS purchase_date", "-1 - id AS game_id", "7L AS user_id")
    more.write.mode("append").parquet(table_path(root, "purchases"))
    assert checkout.settle_checkouts(spark, root).count() == bought
    published = open_store(spark, root).purchases
    assert published.count() == before + 5 + bought
    assert published.select("game_id", "user_id").distinct().count() == published.count()


def test_ingestion_goes_on_after_a_crash_and_with_later_posts(spark, root, monkeypatch):
    clean = rows(ingest_form_posts(spark, store_root("sf0.001")))
    commit, calls = StateStore.commit, []

    def failing(self, *args):
        calls.append(args)
        if len(calls) == 5:
            raise OSError("lost")
        commit(self, *args)

    monkeypatch.setattr(StateStore, "commit", failing)
    with pytest.raises(OSError):
        ingest_form_posts(spark, root)
    assert rows(ingest_form_posts(spark, root)) == clean
    assert open_store(spark, root).reviews.count() > given_store(spark, root).reviews.count()

    # Repeat some posts under new numbers, as if they had been sent again.
    posts = spark.read.schema(schemas.FORM_POSTS).parquet(table_path(root, "form_posts")).where("route = 'add_review'").dropDuplicates(["seq"])
    late = posts.withColumn("seq", posts.seq + 10_000_000).checkpoint()
    late.write.mode("append").parquet(table_path(root, "form_posts"))
    assert len(ingest_form_posts(spark, root).collect()) == len(clean) + late.count()


def test_parameters_from_the_command_line():
    assert settings(storefront.game_detail, ["game_id=5"]) == {"game_id": 5}
    assert settings(storefront.browse_search, ["text=5", "year=(2010, 2015)"]) == {"text": "5", "year": (2010, 2015)}
    with pytest.raises(ValueError):
        settings(storefront.game_detail, ["user_id=5"])
