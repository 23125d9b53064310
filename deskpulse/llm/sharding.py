"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays together, so that a later
pass over one shard sees all its copies.  Groups are dealt to tasks by hash.
Each task starts with one partial partition per group (the group alone in one
slot, the other slots empty) and repeatedly combines the two with the largest
spread, the fullest slot of one with the emptiest of the other.  What is left
is one partition of the task's groups into slots.  The slot sums of ``FAN``
tasks are combined in the same way by one task of the next level, and so on, so
the driver only gets the sums of the last ``FAN`` partitions.

Shards differ little in bytes unless one group is larger than an even share.
A document weighs the UTF-8 bytes of its text plus ``overhead``.  Null and
empty texts are equal.  Repeated rows, and rows without an id, are documents
of their own.  Input columns are kept; those named like an added column are
replaced.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from deskpulse.llm.columns import renamed, restored
from deskpulse.llm.components import checkpointed
from deskpulse.sources.tables import read_table

FAN = 1000
ADDED = ("size", "text_crc32", "shard", "slot")


def difference(partitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (rows of slot sums) into one.

    Returns for each of them where its slots go, and the sums of the result.
    """
    count, slots = partitions.shape
    order = np.zeros((max(2 * count - 1, 1), slots), np.int64)
    order[:count] = np.argsort(partitions, axis=1, kind="stable")
    sums = [sorted(x) for x in partitions.tolist()]
    heap = [(s[0] - s[-1], i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    parents = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        together = [x + y for x, y in zip(sums[a], reversed(sums[b]))]
        new = len(sums)
        order[new] = sorted(range(slots), key=together.__getitem__)
        sums[a] = sums[b] = None
        together.sort()
        heapq.heappush(heap, (together[0] - together[-1], new))
        sums.append(together)
        parents.append((a, b))
    # ranks[i][r]: final slot of the r-th smallest slot of partition i
    ranks = np.zeros_like(order)
    if count:
        ranks[len(sums) - 1] = np.arange(slots)
    for i in range(len(parents) - 1, -1, -1):
        a, b = parents[i]
        place = np.empty(slots, np.int64)
        place[order[count + i]] = ranks[count + i]
        ranks[a], ranks[b] = place, place[::-1]
    goes = np.empty((count, slots), np.int64)
    np.put_along_axis(goes, order[:count], ranks[:count], axis=1)
    return goes, np.array(sums[-1] if count else [0] * slots)


def _slots(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Partition the groups of each bucket; a bucket's rows are consecutive."""
    held = None

    def dealt(rows: pa.Table):
        single = np.zeros((rows.num_rows, shards), np.int64)
        single[:, 0] = rows["bytes"].to_numpy()
        goes, _ = difference(single)
        yield from rows.append_column("part", pa.array(goes[:, 0].astype(np.int32))).to_batches()

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        while held.num_rows and held["bucket"][0] != held["bucket"][-1]:
            cut = int(np.argmax(held["bucket"].to_numpy() != held["bucket"][0].as_py()))
            yield from dealt(held.slice(0, cut))
            held = held.slice(cut)
    if held and held.num_rows:
        yield from dealt(held)


def _combined(sums: DataFrame, shards: int, fan: int) -> DataFrame:
    """(bucket, goes): where the slots of each bucket go, from (bucket, sums)."""
    if sums.count() <= fan:
        rows = sums.orderBy("bucket").collect()
        goes, _ = difference(np.array([r["sums"] for r in rows], np.int64).reshape(len(rows), shards))
        return sums.sparkSession.createDataFrame([(r["bucket"], g.tolist()) for r, g in zip(rows, goes)], "bucket int, goes array<int>")

    def combine(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        goes, total = difference(rows["sums"].combine_chunks().flatten().to_numpy().reshape(-1, shards))
        first = [total.tolist(), *[None] * (rows.num_rows - 1)]
        return pa.table({"parent": rows["parent"], "bucket": rows["bucket"], "goes": pa.array(goes.tolist(), pa.list_(pa.int32())),
                         "sums": pa.array(first, pa.list_(pa.int64()))})

    level = checkpointed(sums.withColumn("parent", F.expr(f"cast(bucket div {fan} as int)")).groupBy("parent").applyInArrow(
        combine, "parent int, bucket int, goes array<int>, sums array<bigint>"))
    upper = _combined(level.dropna(subset=["sums"]).select(F.col("parent").alias("bucket"), "sums"), shards, fan)
    upper = upper.select(F.col("bucket").alias("parent"), F.col("goes").alias("on"))
    return level.join(upper, "parent").select("bucket", F.transform("goes", lambda g: F.get("on", g)).alias("goes"))


def balanced_groups(groups: DataFrame, shards: int, groups_per_task: int = 20_000, fan: int = FAN) -> DataFrame:
    """Add ``shard`` to a table of (``key``, ``bytes``) rows with distinct keys."""
    groups = checkpointed(groups)
    buckets = groups.count() // groups_per_task + 1
    dealt = (groups.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int"))
             .repartition("bucket").sortWithinPartitions("bucket", F.desc("bytes"), "key"))
    schema = StructType([*dealt.schema, StructField("part", IntegerType())])
    parts = checkpointed(dealt.mapInArrow(lambda batches: _slots(batches, shards), schema))
    filled = parts.groupBy("bucket", "part").agg(F.sum("bytes").alias("bytes")).groupBy("bucket").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "bytes"))).alias("bytes"))
    slots = F.sequence(F.lit(0), F.lit(shards - 1))
    sums = checkpointed(filled.select("bucket", F.transform(slots, lambda p: F.coalesce(F.try_element_at("bytes", p), F.lit(0))).alias("sums")))
    return parts.join(_combined(sums, shards, fan), "bucket").select("key", F.get("goes", "part").alias("shard"))


def assign_shards(docs: DataFrame, shards: int = 24, overhead: int = 8, text_col: str = "text", id_col: str = "doc_id",
                  rows_per_task: int = 500_000, bytes_per_task: int = 256 << 20, shuffle: int | None = None) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot``, a document's place in its shard from 0 without gaps.

    Slots follow the ids within each part of a shard that one task numbers.  With a seed in ``shuffle`` they
    are dealt at random there, so rows that repeat a document lie apart.
    """
    rows, names = renamed(docs)
    text = F.coalesce(F.col(names[text_col]), F.lit(""))
    rows = (rows.withColumn("size", F.octet_length(text).cast("bigint") + overhead)
            .withColumn("text_crc32", F.crc32(text)))
    rows = rows.withColumn("group", F.struct(F.xxhash64(text).alias("h"), "text_crc32", "size"))
    groups = rows.groupBy(F.col("group").alias("key")).agg(F.sum("size").alias("bytes"))
    placed = balanced_groups(groups, shards)
    total = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    pieces = max(total["rows"] // (shards * rows_per_task), total["bytes"] // (shards * bytes_per_task)) + 1
    rows = rows.join(placed, rows["group"] == placed["key"]).drop("group", "key")
    rows = rows.withColumn("piece", F.pmod(F.xxhash64(names[id_col]), F.lit(pieces)))
    if pieces > 1:
        counts = rows.groupBy("shard", "piece").agg(F.count("*").alias("n"))
        before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.join(counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), ["shard", "piece"])
    else:
        rows = rows.withColumn("first", F.lit(0))
    order = Window.partitionBy("shard", "piece").orderBy(names[id_col], "text_crc32")
    if shuffle is not None:
        rows = rows.withColumn("place", F.row_number().over(order))
        order = Window.partitionBy("shard", "piece").orderBy(F.xxhash64("place", "piece", F.lit(shuffle)), "place")
    rows = rows.withColumn("slot", (F.col("first") + F.row_number().over(order) - 1).cast("bigint"))
    return restored(rows, names, ADDED)


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 24 shards of near-equal size holds each document, and where."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
