"""Approximate aggregates with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summaries behind ``percentile_approx``; both merge partial
sketches across map tasks, so a hot group never gathers its raw values in
one place.  Heavy customers come from a frequent-items sketch
(``approx_top_k``), merged in the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.reports import pair_latencies

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_brand(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy(F.col("author_id_support").alias("brand")).agg(
        F.approx_count_distinct("author_id_customer", DISTINCT_RSD).cast("bigint").alias("customers_est"),
        F.count(F.lit(1)).cast("bigint").alias("pairs"))


def approx_sentiment_quantiles_per_brand(tagged: DataFrame) -> DataFrame:
    q = F.percentile_approx("customer_sentiment", [0.5, 0.9], QUANTILE_ACCURACY)
    return (tagged.groupBy(F.col("author_id_support").alias("brand"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("pairs"), q.alias("_q"))
            .select("brand", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_reply_latency_quantiles(interactions: DataFrame) -> DataFrame:
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (pair_latencies(interactions).groupBy("brand")
            .agg(F.count(F.lit(1)).cast("bigint").alias("pairs"), q.alias("_q"))
            .select("brand", "pairs", *[F.col("_q")[i].cast("bigint").alias(n)
                                        for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_heavy_hitters(df: DataFrame, key: str, share: float = 0.001, slack: float = 0.1) -> DataFrame:
    """Keys holding more than ``share`` of rows, with counts within ``slack * share * N``.

    A frequent-items sketch is off by at most 3.5 / (tracked items) of all
    rows.  It tracks enough items to stay within half the slack, and keys with
    an estimate above (1 - slack / 2) * share * N are reported: every key above
    share * N is found and none at or below (1 - slack) * share * N is.
    """
    tracked = math.ceil(8 / (slack * share))
    most = math.ceil(1 / ((1 - slack) * share))  # no more keys can hold that share
    found = df.agg(F.expr(f"approx_top_k({key}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.inline("top")).where(F.col("count") > (1 - slack / 2) * share * F.col("n"))
            .select(F.col("item").alias(key), F.col("count").alias("messages_est")))
