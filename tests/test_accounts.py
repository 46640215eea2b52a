"""Deleting and merging accounts against plain models over whole stores."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from ludex.functions.text import fold_identity
from ludex.operators import accounts as operators
from ludex.plans import accounts
from ludex.plans.common import given_store
from ludex.sources import schemas
from tests.conftest import store_root

SCALES = ["sf0.001", "odd"]


def rows_of(store):
    return {name: [r.asDict(recursive=True) for r in store.table(name).collect()] for name in schemas.ALL_TABLES}


def deleted_by_model(tables, ids):
    """(rows deleted, detached and left) of each table, and what is left."""
    gone = {u["user_id"] for u in tables["users"]} & set(ids)
    emails = {u["email"] for u in tables["users"] if u["user_id"] in gone}
    games = {g["game_id"] for g in tables["games"] if g["developer_id"] in gone}
    report, left = {}, {}
    for name, rows in tables.items():
        kept, detached = [], 0
        for row in rows:
            if name in ("games", "genres", "reviews"):
                drop = row["game_id"] in games
            elif name == "purchases":
                drop = False
            else:
                drop = row["user_id"] in gone or (name == "form_posts" and row["route"] == "signup" and row["form"]["email"] in emails - {None})
            if drop:
                continue
            if name in ("purchases", "reviews"):
                cut = {key: None for key, of in (("user_id", gone), ("game_id", games)) if row[key] in of}
                row, detached = {**row, **cut}, detached + bool(cut)
            kept.append(row)
        report[name], left[name] = (len(rows) - len(kept), detached, len(kept)), kept
    return report, left


def as_bag(rows):
    return Counter(repr(sorted(row.items())) for row in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_deleted_accounts_leave_no_trace_and_a_rerun_deletes_nothing(spark, scale):
    root = store_root(scale)
    before = rows_of(given_store(spark, root))
    developers = [g["developer_id"] for g in before["games"] if g["developer_id"] is not None][:2]
    ids = [2, 3, 4, -77, *developers]
    expected, left = deleted_by_model(before, ids)
    got = {r.table_name: tuple(r)[1:] for r in accounts.delete_accounts(spark, root, ids).collect()}
    assert got == expected
    assert got["games"][0] > 0 and got["purchases"][1] > 0
    folder = accounts.store_without_deleted_accounts(spark, root)
    after = rows_of(given_store(spark, folder))
    assert {name: as_bag(rows) for name, rows in after.items()} == {name: as_bag(rows) for name, rows in left.items()}
    again = accounts.delete_accounts(spark, folder, spark.createDataFrame([(i,) for i in ids], "id long"))
    assert {r.table_name: tuple(r)[1:] for r in again.collect()} == {name: (0, 0, len(rows)) for name, rows in left.items()}


def test_accounts_of_one_person_are_merged(spark):
    # All accounts, emails and cards are made up for the test.
    users = [
        (5, "a", "Ann@x.example", True, False, False), (3, "a", " ann@x.example", True, False, True), (9, "a", "ANN@X.example ", True, True, False),
        (4, "dev", "ann@x.example", False, True, False), (6, "b", " ", True, False, False), (7, "b", "", True, False, False), (8, "c", "c@x.example", True, False, False),
    ]
    day = dt.date(2024, 1, 1)
    purchases = [(day, 1, 5), (day - dt.timedelta(9), 1, 9), (day, 2, 3), (day, 1, 8), (day, 77, 9), (day, 1, 4)]
    tables = {
        "users": users, "purchases": purchases, "games": [(1, "g", 100, 10, 9, day), (2, "h", 100, 10, 4, day)],
        "reviews": [(1, 5, "x", 5, 1), (2, 4, "y", 3, 1)], "payment_information": [(42, "01/30", "a", 9)], "bank_account": [],
    }
    s = given_store(spark, store_root("sf0.001")).replace(**{name: spark.createDataFrame(rows, schemas.ALL_TABLES[name]) for name, rows in tables.items()})
    same = operators.same_person(s)
    merged = operators.merge_accounts(s, same)
    assert [tuple(r) for r in operators.merge_report(s, same, merged).collect()] == [(3, [5, 9], 1, 3, 1, 2, 1, 0)]
    assert sorted(tuple(r) for r in merged["purchases"].collect()) == sorted(
        [(day - dt.timedelta(9), 1, 3), (day, 2, 3), (day, 77, 3), (day, 1, 8), (day, 1, 4)]
    )
    assert sorted(r.user_id for r in merged["users"].collect()) == [3, 4, 6, 7, 8]
    assert operators.same_person(s.replace(**merged)).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_merge_report_counts_what_each_person_has(spark, scale):
    root = store_root(scale)
    s = given_store(spark, root)
    tables = rows_of(s)
    folded = {r.user_id: r.f for r in s.users.select("user_id", fold_identity(s.users.email).alias("f")).collect()}
    groups = defaultdict(list)
    for u in tables["users"]:
        role = "gamer" if u["is_gamer"] else "developer" if u["is_developer"] else "manager"
        if folded[u["user_id"]]:
            groups[folded[u["user_id"]], role].append(u["user_id"])
    expected = []
    for ids in map(sorted, groups.values()):
        if len(ids) > 1:
            bought = [p["game_id"] for p in tables["purchases"] if p["user_id"] in ids]
            count = {name: sum(row[operators.OWNERS[name]] in ids for row in tables[name]) for name in operators.OWNERS}
            expected.append((ids[0], ids[1:], count["games"], len(set(bought)), len(bought) - len(set(bought)), count["reviews"], count["payment_information"], count["bank_account"]))
    got = accounts.merge_accounts(spark, root)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
