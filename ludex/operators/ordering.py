"""Exact positions in a total order without funnelling rows through one task.

`row_number()` over a window with no partition moves every row into a single task. Ranked
reports and new-id numbering need the exact position of every row, so `ordinal` computes it
the way a distributed sort does: range-partition by the order (Spark samples the bounds, so
hot values are split), sort and number rows inside each range without another shuffle, then
add the sizes of all earlier ranges. Only one row per range partition ever meets in one
place. The session needs a checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART, _LOCAL, _SIZE, _OFFSET = "_ord_part", "_ord_local", "_ord_size", "_ord_offset"


def ordinal(df: DataFrame, order: Sequence[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Add `name` = start, start+1, ... following `order`, which must be a total order.

    The result column is BIGINT; cast it if a narrower type is wanted.
    """
    # Sorted inside each range, monotonically_increasing_id() holds the range's partition id
    # in its upper 31 bits and the row's position in the range in its lower 33 bits.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_ord_id", F.monotonically_increasing_id()
    )
    # Range bounds are sampled and ids depend on placement, so the numbered ranges are
    # checkpointed (reliably, in the session's checkpoint folder): the sizes and the rows
    # below come from one and the same cut.
    local = (
        ranged.withColumns(
            {_PART: F.shiftright("_ord_id", 33), _LOCAL: F.col("_ord_id").bitwiseAND((1 << 33) - 1) + 1}
        )
        .drop("_ord_id")
        .checkpoint()
    )
    sizes = local.groupBy(_PART).agg(F.max(_LOCAL).alias(_SIZE))
    # One row per range partition, so this tiny window and the broadcast below are bounded
    # by the partition count, not by the data.
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum(_SIZE).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_OFFSET),
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(start - 1)).cast("bigint"))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of a total order with their position 1..k.

    orderBy+limit plans as TakeOrderedAndProject: each task keeps its own best k and only
    those meet, so the numbering window sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))
