"""Fixed schemas of the store tables and feeds.

Money is in whole currency units, `discount` is the percent of the list price that is paid
(100 is full price), ids are 64-bit. Every store column is required; the two feeds allow
nulls where a field does not apply.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, D, TS = T.LongType(), T.StringType(), T.BooleanType(), T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(("user_id", L), ("name", S), ("email", S), ("is_gamer", B), ("is_developer", B), ("is_manager", B))
GAMES = _struct(("game_id", L), ("name", S), ("discount", L), ("price", L), ("developer_id", L), ("publish_date", D))
GENRES = _struct(("genre", S), ("game_id", L))
PURCHASES = _struct(("purchase_date", D), ("game_id", L), ("user_id", L))
REVIEWS = _struct(("review_id", L), ("rating", L), ("comment", S), ("user_id", L), ("game_id", L))
PAYMENT_INFORMATION = _struct(("card_id", L), ("exp_date", S), ("name", S), ("user_id", L))
BANK_ACCOUNT = _struct(
    ("account_id", S), ("routing_id", S), ("address", S), ("name", S), ("user_id", L), ("is_default", B)
)
CART_EVENTS = _struct(("event_id", L), ("ts", TS), ("user_id", L), ("kind", S), ("game_id", L))

# Every field a web form can carry, all as typed text.
FORM_FIELDS = [
    "name", "email", "type", "price", "discount", "date", "comment", "rating", "genre",
    "card_id", "exp", "cvv_given", "account_id", "routing_id", "address", "is_default", "new_discount",
]
FORM = _struct(*[(f, S) for f in FORM_FIELDS])
FORM_POSTS = _struct(
    ("seq", L), ("posted_at", TS), ("route", S), ("user_id", L), ("game_id", L), ("form", FORM)
)

STORE_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "games": GAMES,
    "genres": GENRES,
    "purchases": PURCHASES,
    "reviews": REVIEWS,
    "payment_information": PAYMENT_INFORMATION,
    "bank_account": BANK_ACCOUNT,
}
FEEDS: dict[str, T.StructType] = {"cart_events": CART_EVENTS, "form_posts": FORM_POSTS}
ALL_TABLES: dict[str, T.StructType] = {**STORE_TABLES, **FEEDS}

# Columns that must be filled; for the seven store tables that is every column.
REQUIRED: dict[str, list[str]] = {name: schema.fieldNames() for name, schema in STORE_TABLES.items()}
REQUIRED["cart_events"] = ["event_id", "ts", "user_id", "kind"]
REQUIRED["form_posts"] = ["seq", "posted_at", "route", "form"]

# Declared keys. Each inner list is one key; a table may declare several.
KEYS: dict[str, list[list[str]]] = {
    "users": [["user_id"], ["email"]],
    "games": [["game_id"], ["name"]],
    "genres": [["genre", "game_id"]],
    "purchases": [["game_id", "user_id"]],
    "reviews": [["review_id"]],
    "payment_information": [["card_id"]],
    "bank_account": [["account_id"], ["routing_id"]],
    "cart_events": [["event_id"]],
    "form_posts": [["seq"]],
}

# The columns that name one row in reports (the primary key, or the id for users and games).
ROW_KEY: dict[str, list[str]] = {
    "users": ["user_id"],
    "games": ["game_id"],
    "genres": ["genre", "game_id"],
    "purchases": ["game_id", "user_id"],
    "reviews": ["review_id"],
    "payment_information": ["card_id"],
    "bank_account": ["account_id", "routing_id"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("games", "developer_id", "users", "user_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("reviews", "game_id", "games", "game_id"),
    ("genres", "game_id", "games", "game_id"),
    ("purchases", "game_id", "games", "game_id"),
    ("purchases", "user_id", "users", "user_id"),
    ("payment_information", "user_id", "users", "user_id"),
    ("bank_account", "user_id", "users", "user_id"),
]
