"""Form routes against a one-post-at-a-time Python model, over the whole bundled form log.

The model reads the tables with pyarrow and applies each post in seq order exactly as the
store's forms would; the Spark operators do the same with set operations.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from ludex.operators import ingest
from ludex.sources.store import load_store, table_path
from tests.conftest import store_root

INT_FIELDS = {"price", "discount", "rating", "card_id", "new_discount"}


def parse_int(text):
    stripped = text.strip()
    if not re.fullmatch(r"[+-]?\d+", stripped):
        return None
    value = int(stripped)
    return value if -(2**63) <= value < 2**63 else None


def parse_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def problem(post):
    if post["route"] not in ingest.ROUTES:
        return "bad_route"
    needs_user, needs_game, fields = ingest.ROUTES[post["route"]]
    if needs_user and post["user_id"] is None:
        return "missing_user_id"
    if needs_game and post["game_id"] is None:
        return "missing_game_id"
    form = post["form"]
    for name in fields:
        value = form[name]
        if value is None:
            return f"missing_{name}"
        if name in INT_FIELDS and parse_int(value) is None:
            return f"bad_{name}"
        if name == "date" and parse_date(value) is None:
            return "bad_date"
        if name == "cvv_given" and value != "yes":
            return "bad_cvv_given"
    return None


def rows(root, table):
    return pq.read_table(table_path(root, table)).to_pylist()


def posts_of(root, route):
    seen = {}
    for post in rows(root, "form_posts"):
        if post["route"] == route:
            seen.setdefault(post["seq"], post)
    return [seen[k] for k in sorted(seen)]


def single_key_model(root, route, table, key_of, taken_of, refusal, id_col=None):
    taken = {taken_of(r) for r in rows(root, table)}
    next_id = max((r[id_col] for r in rows(root, table)), default=0) + 1 if id_col else None
    out = {}
    for post in posts_of(root, route):
        reason = problem(post)
        if reason is None and key_of is not None:
            key = key_of(post)
            if key in taken:
                reason = refusal
            else:
                taken.add(key)
        new_id = None
        if reason is None and id_col:
            new_id, next_id = next_id, next_id + 1
        out[post["seq"]] = ("accepted" if reason is None else "rejected", reason, new_id)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setting(request, spark):
    root = store_root(request.param)
    return root, load_store(spark, root)


def results(applied, id_col=None):
    return {r.seq: (r.status, r.reason, r[id_col] if id_col else None) for r in applied.results.collect()}


def test_conform(setting):
    root, s = setting
    expected = {}
    for post in rows(root, "form_posts"):
        expected.setdefault(post["seq"], problem(post))
    got = {r.seq: r.reason for r in ingest.conform(s.form_posts).collect()}
    assert got == expected


def test_register_users(setting):
    root, s = setting
    expected = single_key_model(root, "signup", "users", lambda p: p["form"]["email"], lambda r: r["email"], "email_taken", "user_id")
    assert results(ingest.register_users(s.users, s.form_posts), "user_id") == expected


def test_publish_games(setting):
    root, s = setting
    expected = single_key_model(root, "upload", "games", lambda p: p["form"]["name"], lambda r: r["name"], "name_taken", "game_id")
    assert results(ingest.publish_games(s.games, s.form_posts), "game_id") == expected


def test_add_reviews(setting):
    root, s = setting
    expected = single_key_model(root, "add_review", "reviews", None, lambda r: None, None, "review_id")
    assert results(ingest.add_reviews(s.reviews, s.form_posts), "review_id") == expected


def test_tag_genres(setting):
    root, s = setting
    expected = single_key_model(
        root, "add_genre", "genres", lambda p: (p["form"]["genre"], p["game_id"]), lambda r: (r["genre"], r["game_id"]), "duplicate_tag"
    )
    assert results(ingest.tag_genres(s.genres, s.form_posts)) == expected


def test_add_cards(setting):
    root, s = setting
    expected = single_key_model(
        root, "add_card", "payment_information", lambda p: parse_int(p["form"]["card_id"]), lambda r: r["card_id"], "card_exists"
    )
    got = results(ingest.add_cards(s.payment_information, s.form_posts), "card_id")
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
    parsed = {p["seq"]: parse_int(p["form"]["card_id"]) if p["form"]["card_id"] is not None else None for p in posts_of(root, "add_card")}
    assert {k: v[2] for k, v in got.items()} == parsed


def test_add_bank_accounts(setting):
    root, s = setting
    table = rows(root, "bank_account")
    accounts, routings = {r["account_id"] for r in table}, {r["routing_id"] for r in table}
    expected = {}
    for post in posts_of(root, "bankaccount"):
        reason = problem(post)
        if reason is None:
            if post["form"]["account_id"] in accounts:
                reason = "account_exists"
            elif post["form"]["routing_id"] in routings:
                reason = "routing_exists"
            else:
                accounts.add(post["form"]["account_id"])
                routings.add(post["form"]["routing_id"])
        expected[post["seq"]] = ("accepted" if reason is None else "rejected", reason, None)
    assert results(ingest.add_bank_accounts(s.bank_account, s.form_posts)) == expected


def test_update_emails(setting):
    root, s = setting
    users = rows(root, "users")
    known = {u["user_id"] for u in users}
    holders = {}
    for u in users:
        holders.setdefault(u["email"], set()).add(u["user_id"])
    posts = posts_of(root, "security")
    last = {}
    for post in posts:
        if problem(post) is None:
            last[post["user_id"]] = post["seq"]
    claimed, expected = {}, {}
    for post in posts:
        reason = problem(post)
        if reason is None:
            user, email = post["user_id"], post["form"]["email"]
            if last[user] != post["seq"]:
                reason = "superseded"
            elif user not in known:
                reason = "unknown_user"
            elif holders.get(email, set()) - {user} or claimed.get(email, user) != user:
                reason = "email_taken"
            else:
                claimed[email] = user
        expected[post["seq"]] = ("accepted" if reason is None else "rejected", reason, None)
    assert results(ingest.update_emails(s.users, s.form_posts)) == expected


def test_update_discounts(setting):
    root, s = setting
    games = {g["game_id"]: g["discount"] for g in rows(root, "games")}
    winners = {}
    for post in posts_of(root, "update_discount"):
        if problem(post) is None:
            winners[post["game_id"]] = parse_int(post["form"]["new_discount"])
    expected = sorted((g, games[g], d) for g, d in winners.items() if g in games)
    changes, _ = ingest.update_discounts(s.games, s.form_posts)
    assert sorted(map(tuple, changes.collect())) == expected
