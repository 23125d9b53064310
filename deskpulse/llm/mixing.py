"""Mixing of sources to target weights by temperature.

A source that holds a share p of all words gets a weight in proportion to
p ** exponent: 1 keeps the corpus as it is, 0 makes all sources equal.  The
exponent is bisected until the weights reach a target entropy, if there is one,
but no source is repeated more than ``max_repeats`` times as often as the
largest one.

The budget is the smallest at which the largest source passes once, so every
document appears at least once and small sources repeat.  A source that passes
2.3 times appears whole twice, and a part with 0.3 of its words a third time.
That part is drawn in blocks: a seeded hash deals a source's documents into
blocks of about ``block_words`` words and shuffles each block, and the
documents at the front of each block fill its budget.  No source is ever
handled by one task.

Null sources form a source of their own.  Null and empty texts have no words
and pass as often as their source does in whole.  Input columns are kept;
those named like an added column are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.columns import renamed, restored
from deskpulse.llm.components import checkpointed
from deskpulse.sources.tables import read_table

ADDED = ("mix_weight", "mix_pass", "mix_block", "mix_place")
WORD_BREAKS = r"[ \t\n\x0B\f\r]+"


def _words(text_col: str):
    text = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WORD_BREAKS, " "))
    return F.when(text == "", 0).otherwise(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("bigint")


def source_words(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(mix_source, source_words): words per source."""
    return docs.groupBy(F.col(source_col).alias("mix_source")).agg(F.sum(_words(text_col)).alias("source_words"))


def find_exponent(totals: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None,
                  steps: int = 24) -> float:
    """Bisect the exponent in [0, 1] on a table of words per source.

    The weights are as even as both limits allow: their entropy is at most
    ``target_entropy`` (in bits), and no source repeats more than
    ``max_repeats`` times as often as the largest one.
    """
    filled = totals.filter("source_words > 0")
    bounds = filled.agg(F.sum("source_words").alias("all"), F.max("source_words").alias("most"),
                        F.min("source_words").alias("least")).first()
    if not bounds["all"]:
        return 1.0

    def too_even(exponent: float) -> bool:
        if max_repeats is not None and (bounds["least"] / bounds["most"]) ** (exponent - 1) > max_repeats:
            return True
        if target_entropy is None:
            return False
        share = F.col("source_words") / bounds["all"]
        power = F.pow(share, F.lit(exponent))
        s = filled.agg(F.sum(power).alias("t"), F.sum(power * F.log2(share)).alias("l")).first()
        return math.log2(s["t"]) - exponent * s["l"] / s["t"] > target_entropy

    low, high = 0.0, 1.0
    if not too_even(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float = 2.0,
                block_words: int = 200_000, seed: int = 11, source_col: str = "source", text_col: str = "text",
                id_col: str = "doc_id") -> DataFrame:
    """One row for each time a document appears in the mixture.

    Added columns: ``mix_weight`` (the source's share of the mixture),
    ``mix_pass`` (from 0), ``mix_block`` and ``mix_place`` (the document's
    place in its block's shuffled order).
    """
    totals = checkpointed(source_words(docs, source_col, text_col))
    exponent = find_exponent(totals, target_entropy, max_repeats)
    most = totals.agg(F.max("source_words")).first()[0] or 1
    repeats = F.when(F.col("source_words") > 0, F.pow(F.col("source_words") / most, F.lit(exponent - 1))).otherwise(1.0)
    plan = totals.select("mix_source", "source_words", repeats.alias("mix_repeats"))
    mixed = plan.agg(F.sum(F.col("source_words") * F.col("mix_repeats"))).first()[0] or 1
    plan = plan.withColumn("mix_weight", F.col("source_words") * F.col("mix_repeats") / mixed)

    own, names = renamed(docs)
    rows = own.join(plan, own[names[source_col]].eqNullSafe(plan["mix_source"]))
    blocks = F.ceil(F.col("source_words") / block_words) + 1
    own_id = F.col(names[id_col])
    place = F.xxhash64(own_id, F.lit(seed))
    rows = (rows.withColumn("words", _words(names[text_col]))
            .withColumn("mix_block", F.pmod(F.xxhash64(own_id, F.lit(seed + 1)), blocks).cast("bigint")))
    block = Window.partitionBy("mix_source", "mix_block")
    order = block.orderBy(place, own_id)
    rows = (rows.withColumn("mix_place", F.row_number().over(order) - 1)
            .withColumn("before", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
            .withColumn("block_total", F.sum("words").over(block)))
    whole = F.floor("mix_repeats")
    part = F.col("before") + F.col("words") / 2 < (F.col("mix_repeats") - whole) * F.col("block_total")
    passes = F.sequence(F.lit(0), (whole + F.when(part & (F.col("words") > 0), 1).otherwise(0) - 1).cast("int"))
    return restored(rows.withColumn("mix_pass", F.explode(passes)), names, ADDED)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of the whole corpus with small sources repeated up to twice."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs).select("doc_id", "source", "mix_weight", "mix_pass", "mix_block", "mix_place")
