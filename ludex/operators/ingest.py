"""Checked batch ingestion of the web form log.

Each form post is a row of `form_posts` (rows sharing a seq are redelivered copies of one
post). `conform` parses and checks every post and names its first problem. Each route's
operator then applies a batch of its posts to one store table, as the store's forms would
have one post at a time in seq order, and returns:
  * `results`: one row per post with status 'accepted' or 'rejected' and a reason,
  * `table`:   the next version of the store table,
  * `added` and `changed`: the rows in which it differs from the table before.

Sequential "first come wins" rules become set operations: the earliest post per key wins,
found with a grouped min(seq) joined back on (key, seq) so that a key posted a million times
is still one aggregated row. New ids continue from the table's maximum in seq order, using
a distributed ordinal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.parse import parse_integer, parse_iso_date
from ludex.operators.components import connected_components
from ludex.operators.ordering import ordinal
from ludex.sources.intermediate import saved

# Per route: whether a signed-in user and a game in the address are required, then the form
# fields it requires, in the order they are checked.
ROUTES: dict[str, tuple[bool, bool, list[str]]] = {
    "signup": (False, False, ["name", "email", "type"]),
    "upload": (True, False, ["name", "price", "discount", "date"]),
    "add_review": (True, True, ["comment", "rating"]),
    "add_genre": (True, True, ["genre"]),
    "add_card": (True, False, ["card_id", "exp", "name", "cvv_given"]),
    "bankaccount": (True, False, ["account_id", "routing_id", "address", "name"]),
    "security": (True, False, ["email"]),
    "update_discount": (True, True, ["new_discount"]),
}
INTEGER_FIELDS = ("price", "discount", "rating", "card_id", "new_discount")
# The most posts in conflict with each other that one task settles.
GROUP_POSTS = 1_000_000


def _field(name: str) -> Column:
    return F.col("form").getField(name)


def _field_problem(name: str) -> Column:
    value = _field(name)
    missing = F.when(value.isNull(), F.lit(f"missing_{name}"))
    if name in INTEGER_FIELDS:
        bad = F.when(F.col(f"p_{name}").isNull(), F.lit(f"bad_{name}"))
    elif name == "date":
        bad = F.when(F.col("p_date").isNull(), F.lit("bad_date"))
    elif name == "cvv_given":
        bad = F.when(value != F.lit("yes"), F.lit("bad_cvv_given"))
    else:
        return missing
    return F.coalesce(missing, bad)


def _route_problem(needs_user: bool, needs_game: bool, fields: list[str]) -> Column:
    checks = []
    if needs_user:
        checks.append(F.when(F.col("user_id").isNull(), F.lit("missing_user_id")))
    if needs_game:
        checks.append(F.when(F.col("game_id").isNull(), F.lit("missing_game_id")))
    checks += [_field_problem(f) for f in fields]
    return F.coalesce(*checks)


def conform(posts: DataFrame) -> DataFrame:
    """One row per distinct seq with parsed fields (p_*), `reason` (first problem) and `ok`."""
    parsed = posts.dropDuplicates(["seq"]).withColumns(
        {f"p_{f}": parse_integer(_field(f)) for f in INTEGER_FIELDS} | {"p_date": parse_iso_date(_field("date"))}
    )
    reason = F.lit("bad_route")
    for route, rule in reversed(list(ROUTES.items())):
        reason = F.when(F.col("route") == F.lit(route), _route_problem(*rule)).otherwise(reason)
    return parsed.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


@dataclass
class Applied:
    """A route batch applied to one table."""

    results: DataFrame
    table: DataFrame
    added: DataFrame | None = None
    changed: DataFrame | None = None


def route_batch(posts: DataFrame, route: str) -> DataFrame:
    return conform(posts.where(F.col("route") == F.lit(route)))


def earliest_per_key(candidates: DataFrame, key: list[str], flag: str = "_first") -> DataFrame:
    """Flag the earliest post (min seq) per key value."""
    winners = candidates.groupBy(*key).agg(F.min("seq").alias("seq")).withColumn(flag, F.lit(True))
    return candidates.join(winners, [*key, "seq"], "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def assign_ids(df: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """Give rows ids max(table.id_col)+1, +2, ... in seq order (the table's autoincrement).

    The maximum is one aggregated value; the numbering is a distributed ordinal, so no
    single task sees all new rows.
    """
    current = table.agg(F.max(id_col)).first()[0] or 0
    return ordinal(df, [F.col("seq")], name="_n").withColumn(id_col, F.lit(current) + F.col("_n")).drop("_n")


def enforce_unique(batch: DataFrame, table: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch (with a seq column) into rows that may be inserted and key conflicts.

    A row conflicts when its key is already in the table or an earlier row of the batch
    (by seq) that may be inserted has it; `reason` says which.
    """
    in_table = batch.join(table.select(*key), key, "left_semi").withColumn("reason", F.lit("in_table"))
    free = batch.join(table.select(*key), key, "left_anti")
    flagged = earliest_per_key(free, key)
    accepted = flagged.where("_first").drop("_first")
    repeated = flagged.where(~F.col("_first")).drop("_first").withColumn("reason", F.lit("earlier_in_batch"))
    return accepted, in_table.unionByName(repeated)


def _results(batch: DataFrame, accepted: DataFrame, refusal: Column | str | None, *extra: str) -> DataFrame:
    """Join each post to its acceptance and state status and reason.

    `accepted` has seq and the extra columns; refusal is the reason of a conforming post
    that was not accepted (a column over the batch, or a constant).
    """
    marked = batch.join(accepted.withColumn("_accepted", F.lit(True)), "seq", "left")
    refused = refusal if isinstance(refusal, Column) else F.lit(refusal)
    reason = F.when(~F.col("ok"), F.col("reason")).when(F.col("_accepted").isNull(), refused)
    status = F.when(F.col("_accepted").isNotNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    return marked.select("seq", status.alias("status"), reason.alias("reason"), *extra)


def _first_free(batch: DataFrame, taken: DataFrame, key: list[str]) -> DataFrame:
    """Conforming posts whose key is neither in the table nor in an earlier accepted post."""
    accepted, _ = enforce_unique(batch.where("ok"), taken, key)
    return accepted


def register_users(users: DataFrame, posts: DataFrame) -> Applied:
    """Signups: a new account unless the email is in use, exactly as stored."""
    batch = route_batch(posts, "signup").withColumn("email", _field("email"))
    winners = assign_ids(_first_free(batch, users, ["email"]), users, "user_id")
    is_gamer = F.coalesce(_field("type") == F.lit("gamer"), F.lit(False))
    new_rows = winners.select(
        "user_id", _field("name").alias("name"), "email",
        is_gamer.alias("is_gamer"), (~is_gamer).alias("is_developer"), F.lit(False).alias("is_manager"),
    )
    results = _results(batch.drop("email", "user_id"), winners.select("seq", "user_id"), "email_taken", "user_id")
    return Applied(results, users.unionByName(new_rows), new_rows)


def publish_games(games: DataFrame, posts: DataFrame) -> Applied:
    """Uploads: a new game unless the name is taken, exactly as stored; no range checks."""
    batch = route_batch(posts, "upload").withColumn("name", _field("name"))
    winners = assign_ids(_first_free(batch, games, ["name"]), games, "game_id")
    new_rows = winners.select(
        "game_id", "name", F.col("p_discount").alias("discount"), F.col("p_price").alias("price"),
        F.col("user_id").alias("developer_id"), F.col("p_date").alias("publish_date"),
    )
    results = _results(batch.drop("name", "game_id"), winners.select("seq", "game_id"), "name_taken", "game_id")
    return Applied(results, games.unionByName(new_rows), new_rows)


def add_reviews(reviews: DataFrame, posts: DataFrame) -> Applied:
    """Reviews: every conforming post becomes a review, numbered after the existing ones."""
    batch = route_batch(posts, "add_review")
    winners = assign_ids(batch.where("ok"), reviews, "review_id")
    new_rows = winners.select(
        "review_id", F.col("p_rating").alias("rating"), _field("comment").alias("comment"), "user_id", "game_id"
    )
    results = _results(batch, winners.select("seq", "review_id"), None, "review_id")
    return Applied(results, reviews.unionByName(new_rows), new_rows)


def tag_genres(genres: DataFrame, posts: DataFrame) -> Applied:
    """Tags: a new (genre, game) pair unless the game already has it; any text, any game."""
    batch = route_batch(posts, "add_genre").withColumn("genre", _field("genre"))
    winners = _first_free(batch, genres, ["genre", "game_id"])
    new_rows = winners.select("genre", "game_id")
    results = _results(batch, winners.select("seq"), "duplicate_tag")
    return Applied(results, genres.unionByName(new_rows), new_rows)


def add_cards(cards: DataFrame, posts: DataFrame) -> Applied:
    """Cards: a card number can exist once across all users; no security code is kept."""
    batch = route_batch(posts, "add_card").withColumn("card_id", F.col("p_card_id"))
    winners = _first_free(batch, cards, ["card_id"])
    new_rows = winners.select(
        "card_id", _field("exp").alias("exp_date"), _field("name").alias("name"), "user_id"
    )
    results = _results(batch, winners.select("seq"), "card_exists", "card_id")
    return Applied(results, cards.unionByName(new_rows), new_rows)


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The posts that one after another find both of their keys free; groups arrive one by one."""
    group, accounts, routings = None, set(), set()
    for batch in batches:
        free = []
        for of, account, routing in zip(batch["group"], batch["account_id"], batch["routing_id"]):
            if of != group:
                group, accounts, routings = of, set(), set()
            free.append(account not in accounts and routing not in routings)
            if free[-1]:
                accounts.add(account)
                routings.add(routing)
        yield batch.loc[free, ["seq"]]


def _accept_two_keys(candidates: DataFrame, group_posts: int = GROUP_POSTS) -> DataFrame:
    """The seq of the posts accepted in seq order when each of two keys may be taken once.

    A post that is the earliest on both of its keys has no earlier rival, so it is accepted and
    later posts with one of its keys are refused. That settles all but chains of conflicts, where a
    refused post frees a later one. Posts of different groups, linked by the keys they share,
    can't conflict, so each group of up to `group_posts` is then settled in one pass. Larger groups
    start again, without what is settled.
    """
    remaining, parts = saved(candidates.select("seq", "account_id", "routing_id")), []
    while True:
        by_account = remaining.groupBy("account_id").agg(F.min("seq").alias("seq"))
        by_routing = remaining.groupBy("routing_id").agg(F.min("seq").alias("seq"))
        now = saved(
            remaining.join(by_account, ["account_id", "seq"], "left_semi").join(by_routing, ["routing_id", "seq"], "left_semi")
        )
        parts.append(now.select("seq"))
        remaining = saved(
            remaining.join(now.select("account_id"), "account_id", "left_anti")
            .join(now.select("routing_id"), "routing_id", "left_anti")
        )
        if remaining.isEmpty():
            return reduce(DataFrame.union, parts)
        links = [
            remaining.join(remaining.groupBy(key).agg(F.min("seq").alias("b")), key).select(F.col("seq").alias("a"), "b")
            for key in ("account_id", "routing_id")
        ]
        groups = connected_components(links[0].union(links[1])).withColumnRenamed("node", "seq")
        grouped = saved(remaining.join(groups, "seq", "left").withColumn("group", F.coalesce("component", "seq")).drop("component"))
        large = saved(grouped.groupBy("group").count().where(F.col("count") > group_posts).select("group"))
        small = grouped.join(large, "group", "left_anti").repartition("group").sortWithinPartitions("group", "seq")
        parts.append(saved(small.mapInPandas(_sweep, "seq long")))
        remaining = grouped.join(large, "group", "left_semi").drop("group")
        if large.isEmpty():
            return reduce(DataFrame.union, parts)


def add_bank_accounts(accounts: DataFrame, posts: DataFrame) -> Applied:
    """Payout accounts: account and routing numbers each unique; one default per user.

    A refused post blocks nothing. The reason is 'account_exists' when the account number is
    in the table or in an earlier accepted post, else 'routing_exists'. Each user with an
    accepted default post ends with exactly that account (their last one) as default.
    """
    batch = route_batch(posts, "bankaccount").withColumns(
        {"account_id": _field("account_id"), "routing_id": _field("routing_id")}
    )
    ok = batch.where("ok")
    free = ok.join(accounts.select("account_id"), "account_id", "left_anti").join(
        accounts.select("routing_id"), "routing_id", "left_anti"
    )
    accepted = ok.join(_accept_two_keys(free), "seq", "left_semi")

    table_accounts = accounts.select("account_id").distinct().withColumn("_in_table", F.lit(True))
    accepted_accounts = accepted.select("account_id", F.col("seq").alias("_acc_seq"))
    account_clash = F.col("_in_table").isNotNull() | (F.col("_acc_seq") < F.col("seq"))
    refusal = F.when(account_clash, F.lit("account_exists")).otherwise(F.lit("routing_exists"))
    checked = batch.join(table_accounts, "account_id", "left").join(accepted_accounts, "account_id", "left")
    results = _results(
        checked.withColumn("_refusal", refusal), accepted.select("seq"), F.col("_refusal")
    )

    flag = _field("is_default")
    new_rows = accepted.select(
        "account_id", "routing_id", _field("address").alias("address"), _field("name").alias("name"), "user_id",
        (flag.isNotNull() & (flag != F.lit(""))).alias("is_default"), "seq",
    )
    last_default = new_rows.where("is_default").groupBy("user_id").agg(F.max("seq").alias("_default_seq"))
    combined = accounts.withColumn("seq", F.lit(None).cast("bigint")).unionByName(new_rows)
    settled = combined.join(last_default, "user_id", "left").withColumn(
        "is_default",
        F.when(F.col("_default_seq").isNull(), F.col("is_default")).otherwise(
            F.coalesce(F.col("seq") == F.col("_default_seq"), F.lit(False))
        ),
    )
    changed = settled.where(F.col("seq").isNotNull() | F.col("_default_seq").isNotNull())
    return Applied(results, settled.select(*accounts.columns), changed=changed.select(*accounts.columns))


def update_emails(users: DataFrame, posts: DataFrame) -> Applied:
    """Email changes: only a user's last conforming post counts; refused when the user is
    unknown or another user holds the address (as the table stood before the batch, or by
    an earlier accepted post). Addresses freed here become free from the next batch."""
    batch = route_batch(posts, "security").withColumn("email", _field("email"))
    ok = batch.where("ok")
    last = ok.groupBy("user_id").agg(F.max("seq").alias("seq")).withColumn("_counts", F.lit(True))
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    # Only the holders of the addresses asked for: the users table is cut to them first.
    asked = users.join(ok.select("email"), "email", "left_semi")
    holders = asked.groupBy("email").agg(F.min("user_id").alias("_lo"), F.max("user_id").alias("_hi"))
    counting = (
        ok.join(last, ["user_id", "seq"], "inner")
        .join(known, "user_id", "left")
        .join(holders, "email", "left")
    )
    held_by_other = F.col("_lo").isNotNull() & ((F.col("_lo") != F.col("user_id")) | (F.col("_hi") != F.col("user_id")))
    eligible = counting.where(F.col("_known").isNotNull() & ~held_by_other)
    winners = earliest_per_key(eligible, ["email"]).where("_first")
    refusal = (
        F.when(F.col("_counts").isNull(), F.lit("superseded"))
        .when(F.col("_known").isNull(), F.lit("unknown_user"))
        .otherwise(F.lit("email_taken"))
    )
    checked = (
        batch.join(last.drop("user_id"), "seq", "left")
        .join(known, "user_id", "left")
    )
    results = _results(checked.withColumn("_refusal", refusal), winners.select("seq"), F.col("_refusal"))
    changes = winners.select("user_id", F.col("email").alias("_new_email"))
    table = (
        users.join(changes, "user_id", "left")
        .withColumn("email", F.coalesce(F.col("_new_email"), F.col("email")))
        .select(*users.columns)
    )
    changed = users.drop("email").join(changes.withColumnRenamed("_new_email", "email"), "user_id")
    return Applied(results, table, changed=changed.select(*users.columns))


def discount_changes(games: DataFrame, posts: DataFrame) -> DataFrame:
    """Per known game with a conforming discount post: old and new discount (last post wins)."""
    ok = route_batch(posts, "update_discount").where("ok")
    last = ok.groupBy("game_id").agg(F.max_by("p_new_discount", "seq").alias("new_discount"))
    return games.select("game_id", F.col("discount").alias("old_discount")).join(last, "game_id", "inner")


def update_discounts(games: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes, next games table). Posts for unknown games change nothing."""
    changes = discount_changes(games, posts)
    table = (
        games.join(changes.select("game_id", "new_discount"), "game_id", "left")
        .withColumn("discount", F.coalesce(F.col("new_discount"), F.col("discount")))
        .select(*games.columns)
    )
    return changes, table
