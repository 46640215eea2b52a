"""Deleting and merging accounts through all tables that refer to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import fold_identity
from ludex.operators.views import user_roles
from ludex.sources.intermediate import saved
from ludex.sources.store import Store

# Per table that names an account's rows, the column that holds the account's id.
OWNERS = {"games": "developer_id", "purchases": "user_id", "reviews": "user_id", "payment_information": "user_id", "bank_account": "user_id"}


@dataclass
class Deletion:
    """All tables without the deleted accounts, and per table the rows that lost a reference."""

    tables: dict[str, DataFrame]
    detached: dict[str, DataFrame]


def _detach(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Set `column` to null where it holds one of `ids`; _cut is then true."""
    marked = table.join(ids.select(F.col(ids.columns[0]).alias(column), F.lit(True).alias("_hit")), column, "left")
    hit = F.col("_hit").isNotNull()
    return marked.withColumns({column: F.when(~hit, F.col(column)), "_cut": F.col("_cut") | hit}).drop("_hit")


def delete_accounts(s: Store, user_ids: DataFrame) -> Deletion:
    """Delete the accounts whose ids are in the first column of `user_ids`.

    Their cards, payout accounts, games, and those games' tags and reviews go with them. What they
    wrote about other games stays without an author, and purchases stay without the buyer or the
    game, so that sales still add up. From the logs go their own rows and the signups of their emails.
    """
    ids = user_ids.select(F.col(user_ids.columns[0]).alias("user_id"))
    gone = saved(s.users.join(ids, "user_id", "left_semi").select("user_id", "email"))
    users = gone.select("user_id").distinct()
    games = saved(s.games.join(users.withColumnRenamed("user_id", "developer_id"), "developer_id", "left_semi").select("game_id").distinct())

    def without(name: str, key: str, of: DataFrame) -> DataFrame:
        return s.table(name).join(of.select(F.col(of.columns[0]).alias(key)), key, "left_anti")

    uncut = F.lit(False)
    reviews = _detach(without("reviews", "game_id", games).withColumn("_cut", uncut), "user_id", users)
    purchases = _detach(_detach(s.purchases.withColumn("_cut", uncut), "user_id", users), "game_id", games)
    emails = gone.select("email", F.lit("signup").alias("route")).distinct()
    posts = without("form_posts", "user_id", users).withColumn("email", F.col("form.email")).join(emails, ["email", "route"], "left_anti")
    tables = {
        "users": without("users", "user_id", users),
        "games": without("games", "game_id", games),
        "genres": without("genres", "game_id", games),
        "purchases": purchases,
        "reviews": reviews,
        "payment_information": without("payment_information", "user_id", users),
        "bank_account": without("bank_account", "user_id", users),
        "cart_events": without("cart_events", "user_id", users),
        "form_posts": posts,
    }
    return Deletion(
        {name: table.select(*s.table(name).columns) for name, table in tables.items()},
        {"purchases": purchases.where("_cut"), "reviews": reviews.where("_cut")},
    )


def same_person(s: Store) -> DataFrame:
    """Columns old_id and user_id: accounts of one role whose emails differ only in case and outer
    white space, each with the smallest id among them. Accounts without such a twin have no row."""
    known = s.users.select("user_id", fold_identity(F.col("email")).alias("email")).where("email <> ''").join(user_roles(s), "user_id")
    groups = known.groupBy("email", "role").agg(F.min("user_id").alias("kept"), F.max("user_id").alias("last")).where("kept < last")
    return known.join(groups, ["email", "role"]).select(F.col("user_id").alias("old_id"), F.col("kept").alias("user_id"))


def merge_accounts(s: Store, same: DataFrame) -> dict[str, DataFrame]:
    """The tables after moving everything of `same`'s old ids to the accounts that stay.

    A game that several of them own stays once, with the earliest date. Only the purchases of
    merged accounts are grouped for that.
    """

    def moved(name: str, column: str) -> DataFrame:
        to = same.select(F.col("old_id").alias(column), F.col("user_id").alias("_to"))
        return s.table(name).join(to, column, "left")

    def settled(rows: DataFrame, name: str, column: str, owner: Column) -> DataFrame:
        return rows.withColumn(column, owner).select(*s.table(name).columns)

    tables = {name: settled(moved(name, column), name, column, F.coalesce("_to", column)) for name, column in OWNERS.items() if name != "purchases"}
    bought = moved("purchases", "user_id")
    once = bought.where("_to IS NOT NULL").groupBy("game_id", F.col("_to").alias("user_id")).agg(F.min("purchase_date").alias("purchase_date"))
    tables["purchases"] = settled(bought.where("_to IS NULL"), "purchases", "user_id", F.col("user_id")).unionByName(once)
    tables["users"] = s.users.join(same.where("old_id <> user_id").select(F.col("old_id").alias("user_id")), "user_id", "left_anti").select(*s.users.columns)
    return tables


def merge_report(s: Store, same: DataFrame, merged: dict[str, DataFrame]) -> DataFrame:
    """One row per account that took in others: their ids, and its rows in each table afterwards."""
    stays = same.select("user_id").distinct()
    names = {"games": "games", "purchases": "purchases", "reviews": "reviews", "payment_information": "cards", "bank_account": "bank_accounts"}
    report = same.groupBy("user_id").agg(F.array_sort(F.collect_list(F.when(F.col("old_id") != F.col("user_id"), F.col("old_id")))).alias("merged_ids"))
    for name, count in names.items():
        owned = merged[name].select(F.col(OWNERS[name]).alias("user_id")).join(stays, "user_id", "left_semi")
        report = report.join(owned.groupBy("user_id").agg(F.count(F.lit(1)).alias(count)), "user_id", "left")
    before = s.purchases.select(F.col("user_id").alias("old_id")).join(same, "old_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("before"))
    report = report.join(before, "user_id", "left").na.fill(0)
    dropped = (F.col("before") - F.col("purchases")).alias("purchases_dropped")
    return report.select("user_id", "merged_ids", "games", "purchases", dropped, "reviews", "cards", "bank_accounts")
