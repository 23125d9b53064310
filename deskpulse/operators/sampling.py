"""Exact, reproducible sampling, balancing and splitting.

Every draw is decided by ``seeded_hash`` of the row's key, never by a
random stream, so results do not depend on partitioning, row order or
reruns.  Exact sizes need exact ranks, and classes are few and large, so a
plain window per class would put a whole class in one task.  ``hash_rank``
instead splits each class into hash buckets (the hash's top bits), ranks
inside each bucket and adds the bucket's offset from a small per-bucket
count table.  Any class, however large, is spread over all buckets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.hashing import seeded_hash

HASH_BITS = 60
DEFAULT_BUCKETS = 1024


def test_rows(test_share: float, n: int) -> int:
    """ceil(test_share * n) in exact arithmetic (0.2 * 15 is 3, not 4)."""
    return math.ceil(Fraction(str(test_share)) * n)


def bucketed_rank(df: DataFrame, groups, bucket: Column, order, out: str = "_rank") -> DataFrame:
    """1-based rank within each group by ``order``, without a window over a whole group.

    ``bucket`` must be monotone in ``order`` (rows of a smaller bucket come
    first).  Rows are ranked inside (group, bucket) partitions and shifted by
    the number of rows in the group's earlier buckets, taken from a small
    per-bucket count table, so a group's rows are spread over many tasks.
    """
    groups = list(groups)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    df = df.withColumn("_b", bucket)
    counts = df.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*groups, "_b").orderBy(*order)
    ranked = df.withColumn("_lr", F.row_number().over(local))
    return (ranked.join(offsets, [*groups, "_b"])
            .withColumn(out, (F.col("_off") + F.col("_lr")).cast("bigint"))
            .drop("_b", "_lr", "_off"))


def hash_rank(df: DataFrame, groups, hash_col: Column, tiebreak, out: str = "_rank",
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """1-based rank of each row within its group, ordered by (hash, tiebreak...)."""
    shift = HASH_BITS - int(math.log2(buckets))
    df = df.withColumn("_h", hash_col)
    return bucketed_rank(df, groups, F.shiftright(F.col("_h"), shift), ["_h", *tiebreak], out).drop("_h")


def class_counts(df: DataFrame, label: str, name: str = "posts") -> DataFrame:
    """Rows per non-null class with rank 1 for the largest, ties by class ascending."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).cast("bigint").alias(name))
    w = Window.orderBy(F.desc(name), F.asc(label))
    return counts.withColumn("rank", F.row_number().over(w))


def smallest_class(df: DataFrame, label: str, name: str = "posts") -> DataFrame:
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).cast("bigint").alias(name))
    return counts.orderBy(F.asc(name), F.asc(label)).limit(1)


def distinct_labels(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(label).isNotNull()).select(label).distinct()


def filter_frequent_classes(df: DataFrame, label: str, more_than: int = 200) -> DataFrame:
    """Rows whose class has strictly more than ``more_than`` rows.

    The class count table is tiny; AQE broadcasts it at run time from its
    measured size and falls back to a shuffle join otherwise.
    """
    frequent = (df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > more_than).select(label))
    return df.join(frequent, label, "left_semi").select(*df.columns)


def undersample_classes(df: DataFrame, label: str, keys, seed: int = 42) -> DataFrame:
    """Every class cut to the size of the smallest one, without replacement."""
    keys = list(keys)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    m = sizes.agg(F.min("_n")).first()[0]
    if m is None:
        return df
    ranked = hash_rank(df, [label], seeded_hash(seed, "undersample", *keys), keys)
    return ranked.where(F.col("_rank") <= m).drop("_rank")


def shuffle_split(df: DataFrame, keys, test_share: float = 0.2, seed: int = 42,
                  out: str = "split") -> DataFrame:
    """Label exactly ceil(test_share * n) rows 'test' (smallest hashes), the rest 'train'."""
    keys = list(keys)
    n = df.count()
    n_test = test_rows(test_share, n)
    ranked = hash_rank(df, [], seeded_hash(seed, "split", *keys), keys)
    return ranked.withColumn(out, F.when(F.col("_rank") <= n_test, F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_rank")


def bootstrap_classes(df: DataFrame, label: str, key: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly n draws per class, each naming one row of the class uniformly with replacement.

    Rows are numbered 1..size within their class by ``hash_rank``; each draw
    picks a number by hashing (class, draw) and is joined to that row.
    """
    numbered = hash_rank(df, [label], seeded_hash(seed, "bootstrap-order", key), [key], out="_idx")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    draws = (sizes.select(label, "_size", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("draw"))
             .withColumn("draw", F.col("draw").cast("bigint"))
             .withColumn("_idx", F.lit(1) + F.pmod(seeded_hash(seed, "bootstrap", label, "draw"),
                                                   F.col("_size"))))
    return draws.join(numbered, [label, "_idx"]).drop("_idx", "_size")


def stratified_quotas(counts: DataFrame, label: str, count_col: str, test_share: float) -> DataFrame:
    """Test rows per class: floor shares of ceil(share * N), leftovers by largest remainder.

    Works on the class count table (one row per class) in exact integers.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    t = test_rows(test_share, total)
    if total == 0:
        return counts.select(label, F.lit(0).cast("bigint").alias("_quota"))
    base = (counts.withColumn("_floor", F.expr(f"({count_col} * {t}) div {total}").cast("bigint"))
            .withColumn("_rem", F.expr(f"pmod({count_col} * {t}, {total})")))
    leftover = t - (base.agg(F.sum("_floor")).first()[0] or 0)
    w = Window.orderBy(F.desc("_rem"), F.asc(label))
    return base.withColumn("_r", F.row_number().over(w)).select(
        label, (F.col("_floor") + F.when(F.col("_r") <= leftover, 1).otherwise(0)).cast("bigint").alias("_quota"))


def stratified_split(df: DataFrame, label: str, keys, test_share: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    keys = list(keys)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    quotas = stratified_quotas(counts, label, "_n", test_share)
    ranked = hash_rank(df, [label], seeded_hash(seed, "stratified", *keys), keys)
    return (ranked.join(quotas, label)
            .withColumn(out, F.when(F.col("_rank") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_rank", "_quota"))


def hash_sample(df: DataFrame, keys, rows: int, seed: int = 42) -> DataFrame:
    """The ``rows`` rows with the smallest seeded hashes of their key, or all if there are fewer."""
    ranked = hash_rank(df, [], seeded_hash(seed, "sample", *keys), keys)
    return ranked.where(F.col("_rank") <= rows).drop("_rank")


def sample_per_group(df: DataFrame, group: str, keys, k: int, seed: int = 42,
                     salt: str = "review") -> DataFrame:
    """min(k, size) rows per group without replacement, reproducible for the seed.

    ``k`` is small, so Spark's group limit cuts each group to k rows per map
    task before the shuffle.
    """
    keys = list(keys)
    first = Window.partitionBy(group).orderBy(seeded_hash(seed, salt, *keys), *keys)
    return df.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= k).drop("_rank")


def balanced_class_weights(df: DataFrame, label: str, name: str = "posts") -> DataFrame:
    """weight = n / (classes * class rows), so every class has equal total weight."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    tot = counts.agg(F.sum(name).alias("_n"), F.count(F.lit(1)).alias("_k")).first()
    if not tot or tot["_n"] is None:
        return counts.withColumn("weight", F.lit(None).cast("double"))
    return counts.withColumn("weight", F.lit(float(tot["_n"])) / (F.lit(float(tot["_k"])) * F.col(name)))
