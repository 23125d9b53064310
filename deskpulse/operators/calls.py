"""Time slots for phone calls, when each brand can make one call at a time.

In every slot a brand makes its waiting high-priority calls first, then the
others, each kind in the order in which the calls became ready.  So the
high-priority calls are placed as if they were alone, and the others fill the
slots that these leave free.

Within one kind, call k (from 0) that may start at slot r_k takes slot
``k + max(r_j - j)`` over all j up to k: a running maximum instead of a
simulation.  It is taken over the slots in which calls became ready, not over
calls, so a brand with very many calls has at most as many rows there as the
log has slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.ordering import running_count

SLOT_SECONDS = 1800


def _placed(groups: DataFrame, ready: str) -> DataFrame:
    """Add ``before``, the brand's calls in earlier groups, and ``start``, where the first call of each group goes."""
    order = Window.partitionBy("brand").orderBy("slot")
    before = groups.withColumn("before", F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return before.withColumn("start", F.col("before") + F.max(F.col(ready) - F.col("before")).over(order))


def schedule_calls(calls: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Add ``call_at`` to calls with brand, tweet_id_customer, high_priority and ready_at.

    Slots begin at whole multiples of ``slot_seconds`` and never stand empty
    while a call of the brand waits.
    """
    size = slot_seconds * 1_000_000
    calls = calls.withColumn("slot", F.expr(f"(unix_micros(ready_at) + {size - 1}) div {size}"))
    groups = calls.groupBy("brand", "high_priority", "slot").agg(F.count("*").alias("n"))
    urgent = _placed(groups.filter("high_priority"), "slot")

    # how many slots are free before each slot in which other calls became ready
    taken = urgent.select("brand", F.col("start").alias("at"), F.struct("start", "before", "n").alias("last"))
    others = groups.filter("not high_priority").withColumn("at", F.col("slot")).unionByName(taken, allowMissingColumns=True)
    earlier = Window.partitionBy("brand").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    others = others.withColumn("last", F.max("last").over(earlier)).filter("slot is not null")
    used = F.col("last.before") + F.least("last.n", F.col("slot") - F.col("last.start"))
    others = _placed(others.withColumn("free", F.col("slot") - F.coalesce(used, F.lit(0))), "free")

    starts = urgent.select("brand", F.lit(True).alias("high_priority"), "slot", "start").unionByName(
        others.select("brand", F.lit(False).alias("high_priority"), "slot", "start"))
    rank = F.row_number().over(Window.partitionBy("brand", "high_priority", "slot").orderBy("ready_at", "tweet_id_customer")) - 1
    placed = calls.withColumn("rank", rank).join(starts, ["brand", "high_priority", "slot"]).withColumn("place", F.col("start") + F.col("rank"))

    # the i-th free slot lies behind all urgent calls that have at most i free slots before them
    steps = urgent.select("brand", F.timestamp_seconds(F.col("start") - F.col("before")).alias("line"), F.lit(-1).cast("bigint").alias("tweet_id_customer"),
                          F.col("n").alias("passed"))
    waiting = placed.filter("not high_priority").withColumn("line", F.timestamp_seconds("place")).withColumn("passed", F.lit(0).cast("bigint"))
    found = running_count(waiting.withColumn("call", F.lit(True)).unionByName(steps, allowMissingColumns=True),
                          "brand", "line", "tweet_id_customer", "passed", "behind", bucket_seconds=10_000).filter("call")
    slots = placed.filter("high_priority").unionByName(found.withColumn("place", F.col("place") + F.col("behind")).select(placed.columns))
    return slots.select(*[c for c in calls.columns if c != "slot"], F.timestamp_seconds(F.col("place") * slot_seconds).alias("call_at"))
