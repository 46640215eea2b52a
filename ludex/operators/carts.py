"""Carts from the click log.

A user's cart holds the distinct games added since their previous checkout or logout; a
checkout buys it and a logout drops it. Events apply per user in (ts, event_id) order,
whatever order they arrived in.

Every event gets a cart number: the count of the user's closing events (checkout or logout)
strictly before it. An add with cart number n is in cart n; closing event number n closes
cart n. That turns the sequential state machine into one grouping on (user_id, cart_no).

The running count is per user, and one account may hold a large share of all events. Its events
are therefore cut into segments of time, by the second where even an hour holds too many. A window
counts closings inside each segment, and a small one over the segments' totals carries them on.
All other accounts are one segment each.

Open carts need no count: they are what a user added after their last closing event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.money import line_price, price_change_pct
from ludex.functions.parse import utc_date

CART_KINDS = ("add", "checkout", "logout")
CLOSING_KINDS = ("checkout", "logout")
# Accounts and hours with more events than this are cut into segments.
SEGMENT_EVENTS = 1_000_000


def usable_events(events: DataFrame) -> DataFrame:
    """The events that drive carts (copies still in): kinds exactly add/checkout/logout,
    adds with a game, closings with their game dropped."""
    kind = F.col("kind")
    return (
        events.select("event_id", "ts", "user_id", "kind", "game_id")
        .where(kind.isin(*CART_KINDS))
        .where(~((kind == "add") & F.col("game_id").isNull()))
        .withColumn("game_id", F.when(kind == "add", F.col("game_id")))
    )


def clean_events(events: DataFrame) -> DataFrame:
    """usable_events with redelivered copies (identical rows) collapsed."""
    return usable_events(events).distinct()


def _segmented(events: DataFrame, segment_events: int) -> DataFrame:
    """The events with _segment, which rises with time, and _cut, whether their user has several.

    The broadcast tables have at most one row for each `segment_events` events of the log.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).alias("_hour")
    many = F.col("count") > segment_events
    busy = F.broadcast(events.groupBy("user_id").count().where(many).select("user_id", F.lit(True).alias("_cut")))
    full = events.select("user_id", hour).join(busy, "user_id", "left_semi").groupBy("user_id", "_hour").count()
    full = F.broadcast(full.where(many).select("user_id", "_hour", F.lit(True).alias("_full")))
    second = F.floor(F.unix_micros("ts") / F.lit(1_000_000))
    segment = F.when(F.col("_cut").isNull(), 0).when(F.col("_full").isNull(), F.col("_hour") * 3600).otherwise(second)
    marked = events.select("*", hour).join(busy, "user_id", "left").join(full, ["user_id", "_hour"], "left")
    return marked.withColumn("_segment", segment).drop("_hour", "_full")


def number_carts(events: DataFrame, segment_events: int = SEGMENT_EVENTS) -> DataFrame:
    """Add cart_no = number of the user's closing events before each event in (ts, event_id)
    order, and drop redelivered copies.

    `events` must be usable (see usable_events). Copies are identical rows, so they sit next
    to each other in (ts, event_id) order inside their segment and are dropped there, without a
    separate shuffle of the whole log.
    """
    closing = F.col("kind").isin(*CLOSING_KINDS)
    cut = _segmented(events, segment_events)
    # Ordering by every column puts identical rows next to each other.
    inside = Window.partitionBy("user_id", "_segment").orderBy("ts", "event_id", "kind", "game_id")
    row = F.struct("ts", "event_id", "kind", "game_id")
    e = cut.withColumn("_copy", F.coalesce(F.lag(row).over(inside).eqNullSafe(row), F.lit(False))).where(~F.col("_copy"))
    before = F.sum(closing.cast("long")).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    totals = cut.where("_cut").groupBy("user_id", "_segment").agg(F.count_distinct(F.when(closing, F.col("event_id"))).alias("_n"))
    earlier = Window.partitionBy("user_id").orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("user_id", "_segment", F.sum("_n").over(earlier).alias("_carried"))
    return (
        e.withColumn("_before", before)
        .join(carried, ["user_id", "_segment"], "left")
        .withColumn("cart_no", F.coalesce("_before", F.lit(0)) + F.coalesce("_carried", F.lit(0)))
        .drop("_segment", "_cut", "_copy", "_before", "_carried")
    )


def open_items(events: DataFrame) -> DataFrame:
    """(user_id, game_id) of carts not closed by the end of the log: the distinct games that each
    user added after their last closing event. `events` must be usable."""
    moment = F.struct("ts", "event_id")
    last = events.where(F.col("kind").isin(*CLOSING_KINDS)).groupBy("user_id").agg(F.max(moment).alias("_last"))
    added = events.where("kind = 'add'").join(last, "user_id", "left")
    return added.where(F.col("_last").isNull() | (moment > F.col("_last"))).select("user_id", "game_id").distinct()


class Carts:
    """The carts of a click log: one row per (user, cart number) with the cart's distinct
    games and the event that closed it (null while it is open).

    A cart number has at most one closing event, so one grouping on (user_id, cart_no)
    gives both, with no join; collect_set folds repeated adds map-side, so a cart's list
    is bounded by the number of distinct games.
    """

    def __init__(
        self, events: DataFrame, segment_events: int = SEGMENT_EVENTS, clean: bool = True, persist: bool = False
    ):
        """`events` is the raw click log; pass clean=False when it is already clean.

        With persist, the carts are kept (memory, then disk) while the caller derives
        several outputs from them; call release() afterwards. A lost block is recomputed
        from the same inputs, so this only saves work.
        """
        self._events = usable_events(events) if clean else events
        numbered = number_carts(self._events, segment_events)
        closing = F.when(F.col("kind").isin(*CLOSING_KINDS), F.struct("event_id", "kind", "ts"))
        carts = numbered.groupBy("user_id", "cart_no").agg(
            F.collect_set("game_id").alias("games"), F.max(closing).alias("closing")
        )
        self.carts = carts.persist() if persist else carts
        self._persisted = persist

    def release(self) -> None:
        if self._persisted:
            self.carts.unpersist()

    @property
    def items(self) -> DataFrame:
        """(user_id, cart_no, game_id) of every game in every cart."""
        return self.carts.select("user_id", "cart_no", F.explode("games").alias("game_id"))

    @property
    def closings(self) -> DataFrame:
        """(user_id, cart_no, event_id, kind, ts) of every closed cart."""
        return self.carts.where(F.col("closing").isNotNull()).select("user_id", "cart_no", "closing.*")

    def open_items(self) -> DataFrame:
        """(user_id, game_id) of carts not closed by the end of the log."""
        if self._persisted:  # Kept carts are read again sooner than the events.
            return self.carts.where(F.col("closing").isNull()).select("user_id", F.explode("games").alias("game_id"))
        return open_items(self._events)

    def checkout_items(self) -> DataFrame:
        """One row per (checkout, game in its cart), with the checkout's time and UTC date."""
        return self.carts.where(F.col("closing.kind") == "checkout").select(
            F.col("closing.event_id").alias("event_id"), "user_id", F.explode("games").alias("game_id"),
            F.col("closing.ts").alias("ts"), utc_date(F.col("closing.ts")).alias("purchase_date"),
        )

    def abandoned(self) -> DataFrame:
        """Logouts that dropped a non-empty cart, with its number of distinct games."""
        return self.carts.where((F.col("closing.kind") == "logout") & (F.size("games") > 0)).select(
            F.col("closing.event_id").alias("event_id"), "user_id", F.size("games").cast("bigint").alias("items")
        )


def cart_lines(open_items: DataFrame, games: DataFrame) -> DataFrame:
    """Price each open-cart item of a known game, truncating each line to whole units."""
    return open_items.join(games.select("game_id", "name", "price", "discount"), "game_id", "inner").select(
        "user_id", "game_id", "name",
        price_change_pct(F.col("discount")).alias("price_change_pct"),
        line_price(F.col("price"), F.col("discount")).alias("line_price"),
    )


def cart_totals(lines: DataFrame) -> DataFrame:
    """Per user with at least one line: item count and the sum of truncated lines."""
    return lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("items"), F.sum("line_price").alias("total"))


def checkout_outcomes(
    checkout_items: DataFrame, games: DataFrame, purchases: DataFrame, few_items: bool = False
) -> DataFrame:
    """Decide every checkout item: bought, or rejected as unknown_game, owned or bought_earlier.

    A (user, game) is bought by the earliest checkout offering it, unless the game is
    unknown or the user already owns it. With few_items (a micro-batch), purchases are first
    cut to the offered pairs, which are few enough to broadcast, so the purchases table is
    filtered rather than shuffled.
    """
    known = games.select("game_id").distinct().withColumn("_known", F.lit(True))
    owned = purchases.select("game_id", "user_id")
    if few_items:
        owned = owned.join(checkout_items.select("game_id", "user_id"), ["game_id", "user_id"], "left_semi")
    owned = owned.distinct().withColumn("_owned", F.lit(True))
    first = checkout_items.groupBy("user_id", "game_id").agg(F.min(F.struct("ts", "event_id")).alias("_first"))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_game"))
        .when(F.col("_owned").isNotNull(), F.lit("owned"))
        .when(F.col("_first.event_id") != F.col("event_id"), F.lit("bought_earlier"))
    )
    return (
        checkout_items.join(known, "game_id", "left")
        .join(owned, ["game_id", "user_id"], "left")
        .join(first, ["user_id", "game_id"], "inner")
        .select("event_id", "user_id", "game_id", "ts", "purchase_date", reason.alias("reason"))
    )


def settle(checkout_items: DataFrame, games: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bought purchases rows, rejected checkout items with reason)."""
    outcomes = checkout_outcomes(checkout_items, games, purchases)
    bought = outcomes.where(F.col("reason").isNull()).select("purchase_date", "game_id", "user_id")
    rejected = outcomes.where(F.col("reason").isNotNull()).select("event_id", "user_id", "game_id", "reason")
    return bought, rejected


def event_quality(events: DataFrame, games: DataFrame) -> DataFrame:
    """Every (event_id, reason) that makes a click event unusable, with its copy count."""
    per_event = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("kind").alias("kind"), F.first("game_id").alias("game_id")
    )
    known = games.select("game_id").distinct().withColumn("_known", F.lit(True))
    kind, game = F.col("kind"), F.col("game_id")
    is_add = kind == "add"
    reasons = F.array(
        F.when(F.col("copies") > 1, F.lit("redelivered")),
        F.when(~kind.isin(*CART_KINDS) | kind.isNull(), F.lit("bad_kind")),
        F.when(is_add & game.isNull(), F.lit("add_without_game")),
        F.when(is_add & game.isNotNull() & F.col("_known").isNull(), F.lit("unknown_game")),
        F.when(kind.isin(*CLOSING_KINDS) & game.isNotNull(), F.lit("closing_with_game")),
    )
    return (
        per_event.join(known, "game_id", "left")
        .select("event_id", "copies", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
        .select("event_id", "reason", "copies")
    )
