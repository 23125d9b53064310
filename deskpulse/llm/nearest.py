"""Exact search for the vectors with the largest inner products, by vector approximations.

1. Components become integers.  Each vector is split into coarse cells, ``bits``
   bits a component, and the exact rest of each component within its cell.
2. Queries are dealt to groups, and so are vectors.  A task holds one group of
   queries and scans the cells of one group of vectors.  The product with the
   cells bounds the exact one from both sides.
3. The rests are read only where the upper bound reaches a query's ``k``-th best
   product so far, those with the highest bounds first, until no bound is left
   that could change the result.  Nothing is approximate in the end.

Of equal vectors only the ``k + 1`` with the smallest ids can be in any result,
so others are left out before the search, however many there are.

Vectors that are null or hold null or non-finite components take no part,
nor do rows without an id.  Vectors are compared with those of their own length.
Rows with a query's id are never its results.  A repeated id gives a query and a
candidate for each of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.components import checkpointed
from deskpulse.sources.tables import read_table

QUERY_GROUP = 1 << 17
VECTOR_GROUP = 1 << 19
QUERY_ROWS = 512
LARGEST = 1 << 20  # integers below this keep every product exact in double precision
NONE = np.iinfo(np.int64).min


def split_cells(matrix: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shift by row, cells, rests): a component is its cell * 2 ** shift + its rest."""
    largest = np.abs(matrix).max(1, initial=1)
    shift = np.maximum(np.ceil(np.log2(largest + 1)).astype(np.int64) + 1 - bits, 0)
    cells = matrix >> shift[:, None]
    return shift, cells.astype(np.int8), matrix - (cells << shift[:, None])


def _packed(scale: float, bits: int):
    def pack(vectors: pa.Array) -> pa.Array:
        out: list[dict | None] = [None] * len(vectors)
        sizes = vectors.value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            matrix = np.floor(scale * vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(rows), size)
            if size * LARGEST > 1 << 33 or np.abs(matrix).max(initial=0) >= LARGEST:
                raise ValueError(f"vectors of {size} components up to {np.abs(matrix).max(initial=0):.0f} are too large for exact products")
            shift, cells, rests = split_cells(matrix.astype(np.int64), bits)
            for row, s, cell, rest in zip(rows, shift, cells, rests):
                out[row] = {"size": size, "shift": s, "cells": cell.tobytes(), "rests": rest.astype(np.uint8 if s <= 8 else np.uint16).tobytes()}
        return pa.array(out, pa.struct([("size", pa.int32()), ("shift", pa.int32()), ("cells", pa.binary()), ("rests", pa.binary())]))

    return F.arrow_udf(pack, "struct<size:int,shift:int,cells:binary,rests:binary>")


def _matrices(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row numbers, shifts, cells, rests) of the vectors of each length and width."""
    size, shift = rows["size"].to_numpy(), rows["shift"].to_numpy()
    kind = size * 2 + (shift > 8)
    for k in np.unique(kind):
        own = np.flatnonzero(kind == k)
        some = rows.take(pa.array(own))

        def matrix(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(some[name].to_pylist()), dtype).reshape(len(own), k // 2)

        yield own, shift[own], matrix("cells", np.int8), matrix("rests", np.uint16 if k % 2 else np.uint8)


class Search:
    """The best products so far of queries of one length."""

    def __init__(self, numbers: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int):
        self.numbers, self.ids, self.matrix, self.k = numbers, ids, matrix, k
        self.above = np.maximum(matrix, 0).sum(1)
        self.below = np.minimum(matrix, 0).sum(1)
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def _merge(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        own = np.unique(query)
        query = np.append(np.repeat(own, self.k), query)
        score, ids = np.append(self.scores[own].ravel(), score), np.append(self.found[own].ravel(), ids)
        order = np.lexsort((ids, -score.astype(np.float64), query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.scores[own], self.found[own] = score[kept].reshape(-1, self.k), ids[kept].reshape(-1, self.k)

    def scan(self, ids: np.ndarray, shift: np.ndarray, cells: np.ndarray, rests: np.ndarray) -> None:
        width = (1 << shift) - 1
        largest = float(np.abs(self.matrix).max(initial=1)) * self.matrix.shape[1] * float(max(np.abs(cells.astype(int)).max(initial=1), 1) << int(shift.max(initial=0)) + 1)
        kind = np.float32 if largest < 1 << 24 else np.float64
        step, width, columns = (1 << shift).astype(kind), width.astype(kind), cells.T.astype(kind)
        for low in range(0, len(self.ids), QUERY_ROWS):
            block = slice(low, low + QUERY_ROWS)
            least = self.scores[block, -1].astype(np.float64)
            product = self.matrix[block].astype(kind) @ columns * step
            if (new := np.flatnonzero(least == NONE)).size and len(ids) > self.k:
                lowest = product[new] + self.below[block][new, None] * width
                lowest[ids == self.ids[block][new, None]] = -np.inf
                least[new] = np.partition(lowest, -self.k, axis=1)[:, -self.k]
            highest = product + self.above[block].astype(kind)[:, None] * width
            query, vector = np.nonzero((highest >= least[:, None]) & (ids != self.ids[block, None]))
            bound = highest[query, vector]
            order = np.lexsort((-bound, query))
            query, vector, bound = query[order], vector[order], bound[order]
            ahead = self.k
            while len(query):
                place = np.arange(len(query)) - np.searchsorted(query, query)
                now = np.flatnonzero(place < ahead)[:1 << 18]
                q, v = query[now], vector[now]
                exact = product[q, v].astype(np.float64) + np.einsum("rd,rd->r", self.matrix[low + q].astype(np.float64), rests[v].astype(np.float64))
                self._merge(low + q, exact.astype(np.int64), ids[v])
                left = np.ones(len(query), bool)
                left[now] = False
                left &= bound >= self.scores[low + query, -1]
                query, vector, bound = query[left], vector[left], bound[left]
                ahead *= 4

    def results(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.scores != NONE)
        return pa.record_batch([self.numbers[row], self.ids[row], self.found[row, place], self.scores[row, place]],
                               ["number", "query_id", "vec_id", "score"])


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Results of each task's groups, from rows sorted by group with its queries first."""
    group, searches, queries = None, {}, []
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        groups, is_query = rows["group"].to_numpy(), rows["query"].to_numpy()
        cuts = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]) | (is_query[1:] != is_query[:-1])))[:len(groups)]
        for low, high in zip(cuts, np.append(cuts[1:], len(groups))):
            part = rows.slice(low, high - low)
            if groups[low] != group:
                yield from (s.results() for s in searches.values())
                group, searches, queries = groups[low], {}, []
            if is_query[low] == 0:
                queries.append(part)
                continue
            if queries:
                held, queries = pa.concat_tables(queries), []
                by_size: dict[int, list] = {}
                for own, shift, cells, rests in _matrices(held):
                    by_size.setdefault(cells.shape[1], []).append((own, (cells.astype(np.int32) << shift[:, None].astype(np.int32)) + rests))
                for size, parts in by_size.items():
                    own = np.concatenate([p[0] for p in parts])
                    searches[size] = Search(held["number"].to_numpy()[own], held["id"].to_numpy()[own], np.concatenate([p[1] for p in parts]), k)
            for own, shift, cells, rests in _matrices(part):
                if cells.shape[1] in searches:
                    searches[cells.shape[1]].scan(part["id"].to_numpy()[own], shift, cells, rests)
    yield from (s.results() for s in searches.values())


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, bits: int = 6, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors with the largest inner product.

    Components count as floor(scale * x).  Ties go to the smaller id.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).dropna()
        return rows.filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    pack = _packed(scale, bits)
    copies = Window.partitionBy("vector").orderBy("id")
    packed = checkpointed(
        usable(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
        .select("id", F.lit(1).alias("query"), pack("vector").alias("v"))
        .unionByName(usable(queries).select("id", F.lit(0).alias("query"), pack("vector").alias("v")))
        .select("id", "query", F.monotonically_increasing_id().alias("number"), "v.*"))
    sizes = {r["query"]: r["count"] for r in packed.groupBy("query").count().collect()}
    across = -(-sizes.get(0, 1) // QUERY_GROUP)
    down = max(-(-sizes.get(1, 1) // VECTOR_GROUP), -(-vectors.sparkSession.sparkContext.defaultParallelism // across))
    # every group of queries meets every group of vectors
    own = F.pmod(F.xxhash64("number"), F.when(F.col("query") == 0, across).otherwise(down))
    others = F.when(F.col("query") == 0, F.sequence(F.lit(0), F.lit(down - 1))).otherwise(F.sequence(F.lit(0), F.lit(across - 1)))
    dealt = packed.withColumn("own", own).withColumn("other", F.explode(others)).withColumn(
        "group", F.when(F.col("query") == 0, F.col("own") * down + F.col("other")).otherwise(F.col("other") * down + F.col("own")))
    found = dealt.drop("own", "other").repartition(across * down, "group").sortWithinPartitions("group", "query").mapInArrow(
        lambda b: _searched(b, k), "number bigint, query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, folder, "embeddings")
    return largest_products(rows, rows.filter(F.col("vec_id") % 50 == 0))
