"""Recurring topics among messages: k-means on their TF-IDF vectors.

Centres hold each term in one of ``SLOTS`` slots by its hash, so their size is
fixed while the vocabulary grows; terms that share a slot blur distances a
little.  Equal messages are one weighted vector.  Weights are summed as
integers, so neither the order of tasks nor a retry changes a result.

The first centres are spread out over a sample of ``STARTS`` vectors.  Each round
then assigns all vectors to their nearest centre and moves centres to the mean
of what they got.  A topic left without a vector restarts at the vector that is
farthest from its own centre.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 17
STARTS = 2000
UNIT = 1 << 20  # weights are whole numbers of this fraction
MARKS = 1 << 24  # small enough that sums over all messages fit
ASSIGNED = "number bigint, topic int, distance double"


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, slot, weight) of the vectors' entries."""
    slots = batch["slots"]
    row = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy())
    return row, slots.flatten().to_numpy(), batch["weights"].flatten().to_numpy() / UNIT


def distances(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    """Squared distances of vectors to centres; a slot that two terms of a vector share counts once for each."""
    row, slot, weight = _entries(batch)
    starts = np.searchsorted(row, np.arange(batch.num_rows))  # no vector is empty
    products = np.add.reduceat(centres[:, slot] * weight, starts, axis=1).T
    square = np.add.reduceat(weight * weight, starts)
    return square[:, None] - 2 * products + (centres ** 2).sum(1)


def _assigned(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            far = distances(batch, centres).round(9)
            yield pa.record_batch([batch["number"], far.argmin(1).astype(np.int32), far.min(1)], ["number", "topic", "distance"])


def _sums(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of a task's vectors by topic and slot; slot -1 counts them, and -2 is a hash of which they are."""
    total = np.zeros((len(centres), SLOTS), np.int64)
    count, mark = np.zeros(len(centres), np.int64), np.zeros(len(centres), np.int64)
    for batch in batches:
        if batch.num_rows:
            topic = distances(batch, centres).round(9).argmin(1)
            row, slot, _ = _entries(batch)
            copies = batch["copies"].to_numpy()
            np.add.at(total, (topic[row], slot), batch["weights"].flatten().to_numpy() * copies[row])
            np.add.at(count, topic, copies)
            np.add.at(mark, topic, batch["mark"].to_numpy() * copies)
    topic, slot = np.nonzero(total)
    k = np.arange(len(centres))
    yield pa.record_batch([np.concatenate([topic, k, k]).astype(np.int32), np.concatenate([slot, k * 0 - 1, k * 0 - 2]).astype(np.int32),
                           np.concatenate([total[topic, slot], count, mark])], ["topic", "slot", "n"])


def _dense(rows: pa.Table) -> np.ndarray:
    out = np.zeros((rows.num_rows, SLOTS))
    for batch in rows.combine_chunks().to_batches():
        row, slot, weight = _entries(batch)
        np.add.at(out, (row, slot), weight)
    return out


def first_centres(sample: pa.Table, k: int, seed: int) -> np.ndarray:
    """Vectors of the sample, each drawn by its squared distance to those drawn before."""
    batch = sample.combine_chunks().to_batches()[0]
    rng, drawn = np.random.default_rng(seed), [0]
    nearest = np.full(batch.num_rows, np.inf)
    while len(drawn) < k:
        nearest = np.minimum(nearest, distances(batch, _dense(sample.slice(drawn[-1], 1)))[:, 0].clip(0))
        nearest[drawn] = 0
        if not nearest.any():
            break
        drawn.append(int(rng.choice(len(nearest), p=nearest / nearest.sum())))
    return _dense(sample.take(pa.array(drawn)))


def find_topics(vectors: DataFrame, cut, k: int = 20, seed: int = 42, rounds: int = 40) -> DataFrame:
    """(id, topic) from ``vectors`` with id and terms (struct of term and weight).

    ``cut`` stores a frame and returns it re-read.  Equal vectors share a topic.  With
    fewer than ``k`` different vectors there are as many topics as vectors.
    """
    length = F.sqrt(F.aggregate("terms", F.lit(0.0), lambda s, t: s + t["weight"] * t["weight"]))
    texts = vectors.groupBy("terms").agg(F.count("*").alias("copies")).withColumn("length", length)
    texts = cut(texts.select(
        "terms", "copies", F.monotonically_increasing_id().alias("number"), F.pmod(F.xxhash64("terms", F.lit(seed)), F.lit(MARKS)).alias("mark"),
        F.transform("terms", lambda t: F.pmod(F.xxhash64(t["term"]), F.lit(SLOTS)).cast("int")).alias("slots"),
        F.transform("terms", lambda t: F.round(t["weight"] / F.col("length") * UNIT).cast("bigint")).alias("weights")))
    order = ["mark", "terms"]
    sample = texts.orderBy(*order).limit(STARTS).select("slots", "weights").toArrow()
    if not sample.num_rows:
        return vectors.select("id", F.lit(0).alias("topic"))
    centres = first_centres(sample, k, seed)
    before = None
    for _ in range(rounds):
        sums = texts.mapInArrow(lambda b, c=centres: _sums(b, c), "topic int, slot int, n bigint").groupBy("topic", "slot").agg(F.sum("n").alias("n")).toArrow()
        topic, slot, n = (sums[c].to_numpy() for c in ("topic", "slot", "n"))
        count, mark = np.zeros(len(centres), np.int64), np.zeros(len(centres), np.int64)
        count[topic[slot == -1]], mark[topic[slot == -2]] = n[slot == -1], n[slot == -2]
        empty = np.flatnonzero(count == 0)
        if before is not None and not len(empty) and (before == mark).all():
            break
        inside = slot >= 0
        used = centres.copy()
        used[count > 0] = 0
        used[topic[inside], slot[inside]] = n[inside] / UNIT / count[topic[inside]]
        if len(empty):
            far = texts.mapInArrow(lambda b, c=centres: _assigned(b, c), ASSIGNED).filter("distance > 0")
            far = far.join(texts, "number").orderBy(F.desc("distance"), *order).limit(len(empty)).select("slots", "weights").toArrow()
            used[empty[:far.num_rows]] = _dense(far)
        centres, before = used, mark
    assigned = texts.mapInArrow(lambda b: _assigned(b, centres), ASSIGNED).select("number", "topic")
    return vectors.join(texts.select("terms", "number").join(assigned, "number"), "terms").select("id", "topic")


def topic_summary(topics: DataFrame, vectors: DataFrame, top: int = 15) -> DataFrame:
    """Per topic its number of messages and its ``top`` heaviest terms by mean weight."""
    length = F.sqrt(F.aggregate("terms", F.lit(0.0), lambda s, t: s + t["weight"] * t["weight"]))
    rows = topics.join(vectors.withColumn("length", length), "id")
    sizes = topics.groupBy("topic").agg(F.count("*").alias("messages"))
    weights = rows.select("topic", "length", F.explode("terms").alias("t")).groupBy("topic", "t.term").agg(F.sum(F.col("t.weight") / F.col("length")).alias("weight"))
    heaviest = F.slice(F.array_sort(F.collect_list(F.struct((-F.round("weight", 6)).alias("order"), "term"))), 1, top)
    terms = weights.groupBy("topic").agg(F.transform(heaviest, lambda t: t["term"]).alias("terms"))
    return sizes.join(terms, "topic")
