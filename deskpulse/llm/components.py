"""Connected components of a large graph, by rounds of joins and minima.

Each round links every node of an edge list to the smallest neighbour it knows
(first over larger neighbours, then over smaller ones), which turns any
component into a star around its smallest node in a number of rounds that
grows with the logarithm of its size.  Minima are taken before rows move, and
nodes with very many links stay where they are in the join (``join_hot_keys``),
so no component is gathered in one task.  Every round is cut off by a reliable
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import shared_root

HOT_ROWS = 1_000_000
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder, so that lost executors cost no earlier work.

    The shuffles that made them are not needed again, so their files go at once and not when the driver next
    collects garbage.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, as a plan keeps the setting it was made with
    finally:
        spark.conf.set(CLEANUP, before)


def join_hot_keys(rows: DataFrame, table: DataFrame, key: str, count: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of many rows with a table of one row per key, which has the ``count`` of the key's rows.

    Adaptive execution doesn't split the rows of a hot key that meet an aggregate of themselves.  Here the
    table's rows of keys with more than ``hot_rows`` rows, at most one for so many rows, go to every
    task instead, and the rows of these keys don't move.
    """
    hot = F.broadcast(table.filter(F.col(count) > hot_rows).drop(count))
    others = rows.join(hot.select(key), key, "left_anti").join(table.filter(F.col(count) <= hot_rows).drop(count), key)
    return others.unionByName(rows.join(hot, key))


def _to_minimum(pairs: DataFrame, rows: int, hot_rows: int) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the smallest node among ``a`` and its neighbours; ``rows`` bounds the pairs."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count("*").alias("n"))
    return join_hot_keys(pairs, least, "a", "n", hot_rows) if rows > hot_rows else pairs.join(least.drop("n"), "a")


def connected_components(links: DataFrame, a: str = "a", b: str = "b", hot_rows: int = HOT_ROWS) -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``component`` is the smallest node that can be reached.  Links may repeat
    and may point either way; those with a null end or to the node itself are
    ignored.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"),
                         (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("whole"))
    edges = checkpointed(edges.filter("whole and a != b").select("a", "b").distinct())
    state, count = None, edges.count()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_minimum(both, 2 * count, hot_rows).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_minimum(large, 2 * count, hot_rows)
        edges = checkpointed(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .unionByName(small.select("a", F.col("m").alias("b"))).filter("a != b").distinct())
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, count = new, new[0]
