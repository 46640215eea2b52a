"""Form ingestion against one-post-at-a-time models of the store's forms."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ludex.operators import ingest
from ludex.sources import schemas

POSTED = dt.datetime(2025, 1, 2, 3, 4, 5)


def form(**fields):
    return tuple(fields.get(f) for f in schemas.FORM_FIELDS)


def posts(spark, rows):
    """rows: (seq, route, user_id, game_id, fields dict)."""
    data = [(seq, POSTED, route, user, game, form(**fields)) for seq, route, user, game, fields in rows]
    return spark.createDataFrame(data, schemas.FORM_POSTS)


def test_conform_names_the_first_problem(spark):
    # Every post here is made up for the test, card numbers and emails included.
    rows = [
        (1, "upload", 5, None, dict(name="A", price=" 30 ", discount="75", date="2025-02-28")),
        (2, "upload", 5, None, dict(name="B", price="９", discount="+50", date="2025-02-30")),
        (3, "upload", 5, None, dict(name="C", price="1.5", discount="x", date="2025-02-01")),
        (4, "upload", None, None, dict(name=None, price="1")),
        (5, "upload", 5, None, dict(name="", price="1", discount="100")),
        (6, "add_review", 5, None, dict(comment="ok", rating="3")),
        (7, "add_review", 5, 8, dict(comment=None, rating="x")),
        (8, "add_card", 5, None, dict(card_id="4111 1111 1111 1111", exp="01/27", name="N", cvv_given="yes")),
        (9, "add_card", 5, None, dict(card_id=" 4200000000000042 ", exp="", name="N", cvv_given="no")),
        (10, "signup", None, None, dict(name="n", email="e", type="gamer")),
        (11, "delete_account", 5, None, dict()),
        (12, "update_discount", 5, 3, dict(new_discount="99999999999999999999")),
        (13, "bankaccount", 5, None, dict(account_id="1", routing_id="2", address="a", name="n")),
        (14, "security", 5, None, dict(email="")),
        (15, "add_genre", 5, 3, dict(genre=" rpg")),
        (15, "add_genre", 5, 3, dict(genre=" rpg")),  # a redelivered copy of post 15
        (16, "upload", 5, None, dict(name="D", price="٣٤", discount="75", date="2017")),
    ]
    got = {r.seq: r.reason for r in ingest.conform(posts(spark, rows)).collect()}
    assert got == {
        1: None, 2: "bad_date", 3: "bad_price", 4: "missing_user_id", 5: "missing_date",
        6: "missing_game_id", 7: "missing_comment", 8: "bad_card_id", 9: "bad_cvv_given",
        10: None, 11: "bad_route", 12: "bad_new_discount", 13: None, 14: None, 15: None, 16: "bad_date",
    }


def test_register_users_first_post_per_email_wins(spark):
    # Accounts and emails are made up for the test.
    users = spark.createDataFrame(
        [(1, "a", "a@x", True, False, False), (7, "b", "b@x", False, True, False)], schemas.USERS
    )
    rows = [
        (10, "signup", None, None, dict(name="c", email="c@x", type="gamer")),
        (11, "signup", None, None, dict(name="c2", email="c@x", type="gamer")),   # double submit
        (12, "signup", None, None, dict(name="d", email="A@x", type="developer")),  # differs by case only
        (13, "signup", None, None, dict(name="e", email="a@x", type="gamer")),   # taken
        (14, "signup", None, None, dict(name="f", email="f@x")),                 # missing type
        (15, "signup", None, None, dict(name="g", email="g@x", type="Gamer")),   # not exactly 'gamer'
    ]
    applied = ingest.register_users(users, posts(spark, rows))
    got = {r.seq: (r.status, r.reason, r.user_id) for r in applied.results.collect()}
    assert got == {
        10: ("accepted", None, 8), 11: ("rejected", "email_taken", None), 12: ("accepted", None, 9),
        13: ("rejected", "email_taken", None), 14: ("rejected", "missing_type", None), 15: ("accepted", None, 10),
    }
    table = {r.user_id: (r.email, r.is_gamer, r.is_developer, r.is_manager) for r in applied.table.collect()}
    assert table[8] == ("c@x", True, False, False)
    assert table[10] == ("g@x", False, True, False)
    assert len(table) == 5


def bank_model(existing, batch):
    """Sequential acceptance with two unique keys and per-user default accounts."""
    accounts = {a for a, _, _, _ in existing}
    routings = {r for _, r, _, _ in existing}
    outcome, accepted = {}, []
    for seq, account, routing, user, default in sorted(batch):
        if account in accounts:
            outcome[seq] = "account_exists"
        elif routing in routings:
            outcome[seq] = "routing_exists"
        else:
            outcome[seq] = None
            accounts.add(account)
            routings.add(routing)
            accepted.append((seq, account, routing, user, default))
    rows = [(a, r, u, d) for a, r, u, d in existing] + [(a, r, u, d) for _, a, r, u, d in accepted]
    last_default = {}
    for seq, account, _, user, default in accepted:
        if default:
            last_default[user] = account
    table = {(a, r, u, (a == last_default[u]) if u in last_default else d) for a, r, u, d in rows}
    return outcome, table


bank_post = st.tuples(
    st.sampled_from(["A1", "A2", "A3", "A4", " A1"]),
    st.sampled_from(["R1", "R2", "R3", "R4"]),
    st.sampled_from([1, 2]),
    st.booleans(),
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bank_post, min_size=1, max_size=12))
def test_bank_accounts_match_sequential_model(spark, batch):
    existing = [("A0", "R0", 1, True), ("A9", "R4", 2, False)]
    numbered = [(i + 1, a, r, u, d) for i, (a, r, u, d) in enumerate(batch)]
    table = spark.createDataFrame([(a, r, "addr", "name", u, d) for a, r, u, d in existing], schemas.BANK_ACCOUNT)
    rows = [
        (seq, "bankaccount", u, None, dict(account_id=a, routing_id=r, address="x", name="n", is_default="on" if d else None))
        for seq, a, r, u, d in numbered
    ]
    applied = ingest.add_bank_accounts(table, posts(spark, rows))
    expected_outcome, expected_table = bank_model(existing, numbered)
    assert {r.seq: r.reason for r in applied.results.collect()} == expected_outcome
    got_table = {(r.account_id, r.routing_id, r.user_id, r.is_default) for r in applied.table.collect()}
    assert got_table == expected_table


def accepted_by_model(candidates):
    accounts, routings, accepted = set(), set(), []
    for seq, account, routing in sorted(candidates):
        if account not in accounts and routing not in routings:
            accounts.add(account)
            routings.add(routing)
            accepted.append(seq)
    return accepted


def test_a_chain_of_conflicts_is_settled_without_a_round_for_each_link(spark):
    # Every post takes one key of the post before it, so each is decided by all earlier ones.
    chain = [(seq, f"A{(seq + 1) // 2}", f"R{seq // 2}") for seq in range(1000)]
    table = spark.createDataFrame(chain, "seq long, account_id string, routing_id string")
    context = spark.sparkContext
    context.setJobGroup("conflict chain", "")
    got = sorted(r.seq for r in ingest._accept_two_keys(table).collect())
    jobs = len(context.statusTracker().getJobIdsForGroup("conflict chain"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert got == accepted_by_model(chain) == list(range(0, 1000, 2))
    assert jobs < 150


@pytest.mark.parametrize("group_posts", [3, 1000])
def test_conflict_groups_of_any_size_match_the_sequential_model(spark, group_posts):
    draw = random.Random(4)
    candidates = [(seq, f"A{draw.randrange(60)}", f"R{draw.randrange(60)}") for seq in range(90)]
    table = spark.createDataFrame(candidates, "seq long, account_id string, routing_id string")
    got = ingest._accept_two_keys(table, group_posts)
    assert sorted(r.seq for r in got.collect()) == accepted_by_model(candidates)


def test_update_emails_last_post_counts(spark):
    users = spark.createDataFrame(
        [(1, "a", "a@x", True, False, False), (2, "b", "b@x", True, False, False), (3, "c", "c@x", True, False, False)],
        schemas.USERS,
    )
    rows = [
        (1, "security", 1, None, dict(email="z@x")),   # superseded by post 4
        (2, "security", 2, None, dict(email="a@x")),   # held by user 1
        (3, "security", 9, None, dict(email="q@x")),   # unknown user
        (4, "security", 1, None, dict(email="n@x")),
        (5, "security", 3, None, dict(email="n@x")),   # accepted earlier for user 1
        (6, "security", None, None, dict(email="m@x")),
    ]
    applied = ingest.update_emails(users, posts(spark, rows))
    got = {r.seq: r.reason for r in applied.results.collect()}
    assert got == {1: "superseded", 2: "email_taken", 3: "unknown_user", 4: None, 5: "email_taken", 6: "missing_user_id"}
    assert {r.user_id: r.email for r in applied.table.collect()} == {1: "n@x", 2: "b@x", 3: "c@x"}


def test_update_discounts_last_post_wins(spark):
    games = spark.createDataFrame(
        [(1, "g1", 100, 10, 5, dt.date(2020, 1, 1)), (2, "g2", 75, 10, 5, dt.date(2020, 1, 1))], schemas.GAMES
    )
    rows = [
        (1, "update_discount", 5, 1, dict(new_discount="50")),
        (2, "update_discount", 5, 1, dict(new_discount=" 150 ")),
        (3, "update_discount", 5, 1, dict(new_discount="abc")),   # does not conform: ignored
        (4, "update_discount", 5, 77, dict(new_discount="10")),   # unknown game
    ]
    changes, table = ingest.update_discounts(games, posts(spark, rows))
    assert [tuple(r) for r in changes.collect()] == [(1, 100, 150)]
    assert {r.game_id: r.discount for r in table.collect()} == {1: 150, 2: 75}
