"""Near-duplicate embeddings by search on a pruned neighbour graph.

Vectors link when their labels are equal and their cosine is at least
``threshold``.  Equal vectors are indexed once and carry their number.

1. Vectors of a label, sampled in proportion to their number, serve as
   centres.  Each vector joins the shards of its nearest ``overlap`` centres,
   so shards overlap and dense regions get more of them.
2. Each shard builds a flat graph: a vector's nearest neighbours, pruned so
   that no kept neighbour hides behind a closer one, with links back.
3. A vector's lists from all its shards are united.
4. Each vector searches the shard of its nearest centre: greedily from the
   medoid, then outwards from what it found, and from its own place in the
   graph, over everything within range.
5. A dense group fills many shards.  Where a shard has several vectors within
   the threshold of its centre, these are also compared with vectors of other
   shards that lie within twice the threshold's angle of the centre.  So the work
   follows links: vectors that are merely near each other are not compared.
6. A hit counts only if its cosine in double precision reaches the threshold.
7. A sample of vectors is compared with all others.  If the search found fewer
   than ``min_recall`` of their links, it is repeated with twice the overlap
   and twice the beam.  If the fourth try still finds fewer, that is an error.

Each link is counted at one place and for both of its ends.  Only link counts and
one link per vector and group leave a task, never all pairs.  Vectors without a label, and those that are null, zero, or hold null
or non-finite numbers, link with nothing.  A label's vectors must have one
length; vectors of another length link with nothing of that label.  Repeated
ids are vectors of their own that share an id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.components import checkpointed, connected_components
from deskpulse.sources.tables import read_table

DEGREE = 24
CANDIDATES = 64
FAR_LINKS = 8
SLACK = 0.1  # the search also walks over vectors that miss the threshold by so much
QUERY_ROWS = 256


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A matrix of unit vectors in double precision from a list column of equal lengths."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    matrix = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pruned_neighbours(vectors: np.ndarray, alpha: float = 1.2, seed: int = 3) -> list[np.ndarray]:
    """Neighbours of each vector: near ones that no closer neighbour hides, some far ones, and links back."""
    count = len(vectors)
    rng = np.random.default_rng(seed)
    near = min(CANDIDATES, count - 1)
    starts, ends, far = [], [], []
    steps = np.unique(np.geomspace(max(near, 1), count - 1, FAR_LINKS).astype(int)) - 1
    for low in range(0, count, QUERY_ROWS):
        rows = np.arange(low, min(low + QUERY_ROWS, count))
        cosine = vectors[rows] @ vectors.T
        cosine[np.arange(len(rows)), rows] = -2
        ranked = np.argpartition(-cosine, np.append(steps, near - 1), axis=1)  # only these ranks are in place
        found = ranked[:, :near]
        far.append(ranked[:, steps])
        own = np.take_along_axis(cosine, found, 1)
        order = np.argsort(-own, axis=1)
        found, own = np.take_along_axis(found, order, 1), np.take_along_axis(own, order, 1)
        alive, points = own > -2, vectors[found]
        for _ in range(DEGREE):
            left = np.flatnonzero(alive.any(1))
            if not len(left):
                break
            best = alive[left].argmax(1)
            starts.append(rows[left])
            ends.append(found[left, best])
            between = 1 - np.einsum("rcd,rd->rc", points[left], points[left, best])
            alive[left] &= alpha * between > 1 - own[left]
            alive[left, best] = False
    a, b = np.concatenate(starts), np.concatenate(ends)
    back = np.lexsort((-np.einsum("rd,rd->r", vectors[a], vectors[b]), b))  # the closest links back, as many again
    first = np.searchsorted(b[back], b[back])
    back = back[np.arange(len(back)) - first < DEGREE]
    # links to ever farther ranks, and random ones, are not pruned: they join groups that near links leave apart
    far = np.concatenate([np.concatenate(far), rng.integers(0, count, (count, FAR_LINKS))], axis=1)
    a, b = (np.concatenate(x) for x in ((a, b[back], np.repeat(np.arange(count), far.shape[1])), (b, a[back], far.ravel())))
    pairs = np.unique(a * count + b)
    return np.split(pairs % count, np.searchsorted(pairs // count, np.arange(1, count)))


def range_search(vectors: np.ndarray, edges: np.ndarray, offsets: np.ndarray, queries: np.ndarray, threshold: float,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, hit) positions: greedy search from the medoid, then outwards over all vectors within range."""
    seen = np.zeros((len(queries), len(vectors)), bool)
    medoid = int(np.argmax(vectors @ vectors.mean(0)))
    pool = np.full((len(queries), beam), -1)
    score = np.full((len(queries), beam), -2.0)
    done = np.ones((len(queries), beam), bool)
    pool[:, 0], score[:, 0], done[:, 0] = medoid, vectors[queries] @ vectors[medoid], False
    seen[:, medoid] = True
    near = np.flatnonzero((score[:, 0] >= threshold - SLACK) & (queries != medoid))
    seen[np.arange(len(queries)), queries] = True
    # the expansion also starts from the query's own place in the graph
    hits_q, hits = [np.arange(len(queries)), near], [queries, np.full(len(near), medoid)]
    cosines = [np.ones(len(queries)), score[near, 0]]

    def step(q: np.ndarray, nodes: np.ndarray):
        """Unseen neighbours of the nodes, with their cosine to the query."""
        sizes = offsets[nodes + 1] - offsets[nodes]
        own = np.repeat(q, sizes)
        new = edges[np.repeat(offsets[nodes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        own, new = np.divmod(np.unique((own * len(vectors) + new)[~seen[own, new]]), len(vectors))
        seen[own, new] = True
        cosine = np.einsum("rd,rd->r", vectors[queries[own]], vectors[new])
        within = cosine >= threshold - SLACK
        hits_q.append(own[within])
        hits.append(new[within])
        cosines.append(cosine[within])
        return own, new, cosine

    while len(left := np.flatnonzero(~done.all(1))):
        best = np.where(done[left], -3, score[left]).argmax(1)
        nodes = pool[left, best]
        done[left, best] = True
        own, new, cosine = step(left, nodes)
        if len(own):
            order = np.lexsort((-cosine, own))
            own, new, cosine = own[order], new[order], cosine[order]
            rows, first, sizes = np.unique(own, return_index=True, return_counts=True)
            place = np.arange(len(own)) - np.repeat(first, sizes)
            wide = np.full((len(rows), sizes.max()), -1)
            wide_score, wide_done = np.full(wide.shape, -2.0), np.ones(wide.shape, bool)
            at = np.repeat(np.arange(len(rows)), sizes), place
            wide[at], wide_score[at], wide_done[at] = new, cosine, False
            both = [np.concatenate(x, axis=1) for x in ((pool[rows], wide), (score[rows], wide_score), (done[rows], wide_done))]
            keep = np.argsort(-both[1], axis=1, kind="stable")[:, :beam]
            pool[rows], score[rows], done[rows] = (np.take_along_axis(x, keep, 1) for x in both)
    at = 0
    while at < len(hits):  # range expansion: every hit leads to its own neighbours
        q, nodes = np.concatenate(hits_q[at:]), np.concatenate(hits[at:])
        at = len(hits)
        if len(q):
            step(q, nodes)
    q, nodes = np.concatenate(hits_q), np.concatenate(hits)
    other = (np.concatenate(cosines) >= threshold) & (queries[q] != nodes)
    return q[other], nodes[other]


def by_shard(batches: Iterator[pa.RecordBatch], work: Callable[[pa.Table], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to the rows of each shard; a shard's rows are consecutive."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        while held.num_rows and held["shard"][0] != held["shard"][-1]:
            cut = int(np.argmax(held["shard"].to_numpy() != held["shard"][0].as_py()))
            yield work(held.slice(0, cut))
            held = held.slice(cut)
    if held and held.num_rows:
        yield work(held)


def _graph(rows: pa.Table) -> pa.RecordBatch:
    ids = rows["node"].to_numpy()
    lists = pruned_neighbours(unit_rows(rows["vector"])) if len(ids) > 1 else [np.empty(0, np.int64)]
    offsets = np.append(0, np.cumsum([len(x) for x in lists]))
    return pa.record_batch([pa.array(ids), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[np.concatenate(lists)]))],
                           ["node", "near"])


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of both ends of each link under the smaller position."""
    while len(a):
        x, y = group[a], group[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group != group[group]).any():
            group = group[group]
    return group


def _links(rows: pa.Table, threshold: float, beam: int) -> pa.RecordBatch:
    """Links that the vectors at home in the shard find, by vector, and the smallest id of each vector's group there.

    A link to a vector at home elsewhere may be found there too; then the shard with the smaller number counts it.
    """
    ids, copies, shard = rows["node"].to_numpy(), rows["copies"].to_numpy(), rows["shard"][0].as_py()
    shards = rows["shards"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    vectors = unit_rows(rows["vector"])
    order = np.argsort(ids)
    near = rows["near"].combine_chunks()
    ends = near.flatten().to_numpy()
    owner = np.repeat(np.arange(len(ids)), near.value_lengths().to_numpy())
    place = order[np.minimum(np.searchsorted(ids, ends, sorter=order), len(ids) - 1)]
    inside = ids[place] == ends
    edges, owner = place[inside], owner[inside]
    offsets = np.searchsorted(owner, np.arange(len(ids) + 1))
    links, least = np.zeros(len(ids), np.int64), ids.copy()
    mine = np.flatnonzero(shards[:, 0] == shard)
    number = np.full(len(ids), -1)
    number[mine] = np.arange(len(mine))
    both = np.zeros((len(mine), len(mine)), bool)
    group = np.arange(len(ids))
    for low in range(0, len(mine), QUERY_ROWS):
        queries = mine[low:low + QUERY_ROWS]
        q, b = range_search(vectors, edges, offsets, queries, threshold, beam)
        a = queries[q]
        group = _join(group, a, b)
        at_home = number[b] >= 0
        both[number[a[at_home]], number[b[at_home]]] = True
        a, b = a[~at_home], b[~at_home]
        other = shards[b, 0]
        here = (other > shard) | (shards[a] != other[:, None]).all(1)
        np.add.at(links, a[here], copies[b[here]])
        np.add.at(links, b[here], copies[a[here]])
    for low in range(0, len(mine), QUERY_ROWS):
        block = slice(low, low + QUERY_ROWS)
        links[mine[block]] += (both[block] | both[:, block].T) @ copies[mine]
    np.minimum.at(least, group, ids)
    # every vector tells its group, so that shards with a vector in common join their groups
    return pa.record_batch([ids, links, least[group]], ["node", "links", "least"])


def _visits(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links to vectors from other shards, from rows sorted by shard with the vectors at home there first.

    Only the latter are held.  Each visitor tells one of its hits, and the hits tell their group.
    """
    names, shard = ["node", "links", "least"], None
    ids = links = group = np.empty(0, np.int64)
    homes: list[pa.Table] = []

    def told() -> pa.RecordBatch:
        some = np.flatnonzero((group != np.arange(len(group))) | (links > 0))
        return pa.record_batch([ids[some], links[some], ids[group[some]]], names)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        shards, visitor = table["shard"].to_numpy(), table["visitor"].to_numpy().astype(bool)
        cuts = np.flatnonzero(np.append(True, (np.diff(shards) != 0) | (visitor[1:] != visitor[:-1])))[:len(shards)]
        for low, high in zip(cuts, np.append(cuts[1:], len(shards))):
            part = table.slice(low, high - low)
            if shards[low] != shard:
                yield told()
                shard, homes = shards[low], []
                ids = links = group = np.empty(0, np.int64)
            if not visitor[low]:
                homes.append(part)
                continue
            if homes and not len(ids):
                rows = pa.concat_tables(homes)
                ids, copies, vectors = rows["node"].to_numpy(), rows["copies"].to_numpy(), unit_rows(rows["vector"])
                members = rows["shards"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                group, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            if not len(ids):
                continue
            nodes, own, queries, weight = part["node"].to_numpy(), part["home"].to_numpy(), unit_rows(part["vector"]), part["copies"].to_numpy()
            for at in range(0, len(nodes), QUERY_ROWS):
                block = slice(at, at + QUERY_ROWS)
                linked = queries[block] @ vectors.T >= threshold
                for column in members.T:  # the visitor's own shard holds these, and its search counts them
                    linked &= own[block, None] != column
                some = np.flatnonzero(linked.any(1))
                first = linked.argmax(1)
                q, hits = np.nonzero(linked)
                group = _join(group, first[q], hits)
                links += weight[block] @ linked
                yield pa.record_batch([nodes[block][some], linked[some] @ copies, ids[first[some]]], names)
    yield told()


Centres = dict[int, tuple[np.ndarray, np.ndarray]]  # numbers and unit vectors of each label's centres


def _by_label(labels: pa.Array, vectors: pa.Array, centres: Centres) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, numbers of the label's centres, cosines of the rows to them) in blocks."""
    own = labels.to_numpy(zero_copy_only=False)
    for label in np.unique(own):
        numbers, matrix = centres[label]
        rows = np.flatnonzero(own == label)
        for low in range(0, len(rows), 4 * QUERY_ROWS):
            some = rows[low:low + 4 * QUERY_ROWS]
            yield some, numbers, unit_rows(vectors.take(pa.array(some))) @ matrix.T


def _nearest(centres: Centres, overlap: int, threshold: float):
    """The numbers of the nearest centres of a vector's label, the nearest first, and whether that one is within the threshold."""
    def find(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        out: list[dict | None] = [None] * len(labels)
        for rows, numbers, cosine in _by_label(labels, vectors, centres):
            for row, best, core in zip(rows, np.argsort(-cosine, axis=1, kind="stable")[:, :overlap], cosine.max(1) >= threshold):
                out[row] = {"shards": numbers[best].tolist(), "core": bool(core)}
        return pa.array(out, pa.struct([("shards", pa.list_(pa.int32())), ("core", pa.bool_())]))

    return F.arrow_udf(find, "struct<shards:array<int>,core:boolean>")


def _visited(centres: Centres, dense: np.ndarray, threshold: float):
    """Other shards that can hold links of a vector: those whose centre is one, and dense ones near enough.

    Of two vectors that are both within the threshold of their centres, only one visits the other.
    """
    reach = float(np.cos(min(2 * np.arccos(threshold), np.pi)))

    def find(labels: pa.Array, vectors: pa.Array, shards: pa.Array, core: pa.Array) -> pa.Array:
        out: list[list[int]] = [[]] * len(labels)
        own, sure = shards.to_pylist(), core.to_numpy(zero_copy_only=False)
        for rows, numbers, cosine in _by_label(labels, vectors, centres):
            near = (cosine >= threshold) | ((cosine >= reach) & dense[numbers])
            for row, some in zip(rows, near):
                found = np.setdiff1d(numbers[some], own[row])
                out[row] = found[found < own[row][0]].tolist() if sure[row] else found.tolist()
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(find, "array<int>")


def shards_of(distinct: DataFrame, centres: Centres, overlap: int, threshold: float) -> DataFrame:
    """Add to each vector its ``shards``, whether it is ``core`` in the first of them, and the shards it ``visits``."""
    near = distinct.withColumn("near", _nearest(centres, overlap, threshold)("kind", "vector")).select(
        "kind", "node", "copies", "vector", "near.shards", "near.core")
    several = near.filter("core").groupBy(F.col("shards")[0].alias("shard")).count().filter("count > 1").toArrow()
    dense = np.zeros(1 + max((int(numbers.max()) for numbers, _ in centres.values()), default=0), bool)
    dense[several["shard"].to_numpy()] = True
    return near.withColumn("visits", _visited(centres, dense, threshold)("kind", "vector", "shards", "core"))


def _recall(nodes: DataFrame, found: DataFrame, threshold: float, sample: int) -> float:
    """Share of the links of some vectors, by comparison with all, that the search found."""
    some = nodes.orderBy(F.xxhash64("node", F.lit(5))).limit(sample).toArrow()
    if not some.num_rows:
        return 1.0
    ids, labels, matrix = some["node"].to_numpy(), some["kind"].to_numpy(), unit_rows(some["vector"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            for kind in np.intersect1d(kinds, labels):
                rows, own = np.flatnonzero(kinds == kind), np.flatnonzero(labels == kind)
                linked = matrix[own] @ unit_rows(batch["vector"].take(pa.array(rows))).T >= threshold
                linked &= ids[own][:, None] != batch["node"].to_numpy()[rows]
                total[own] += linked @ batch["copies"].to_numpy()[rows]
        yield pa.record_batch([ids, total], ["node", "n"])

    real = nodes.mapInArrow(count, "node bigint, n bigint").groupBy("node").agg(F.sum("n").alias("n"))
    both = real.join(found, "node").agg(F.sum("n").alias("n"), F.sum(F.least("n", "links")).alias("found")).first()
    return both["found"] / both["n"] if both["n"] else 1.0


def link_vectors(rows: DataFrame, threshold: float = 0.93, shard_rows: int = 2000, max_centres: int = 50_000, overlap: int = 4,
                 beam: int = 32, min_recall: float = 0.95, audited: int = 200, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every row."""
    vector = F.col("vector")
    own = rows.select(F.col(id_col).alias("id"), vector_col, label_col).toDF("id", "vector", "label")
    usable = (F.col("label").isNotNull() & F.col("id").isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    own = own.withColumn("vector", F.when(F.coalesce(usable, F.lit(False)), vector))
    distinct = checkpointed(own.dropna(subset=["vector"]).groupBy("label", "vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")).withColumn("kind", F.xxhash64("label", F.size("vector"))))
    # each label's centres are a sample by hash, and the vector with the smallest hash
    share = min(1 / shard_rows, max_centres / max(distinct.count(), 1))
    draw = F.pmod(F.xxhash64("node"), F.lit(1 << 40))
    least = distinct.groupBy("kind").agg(F.min_by(F.struct("node", "vector"), F.struct(draw, "node")).alias("v")).select("kind", "v.*")
    drawn = distinct.filter(draw < int(share * (1 << 40))).select("kind", "node", "vector").unionByName(least)
    drawn = drawn.toArrow().sort_by([("kind", "ascending"), ("node", "ascending")])
    kinds, nodes = drawn["kind"].to_numpy(), drawn["node"].to_numpy()
    once = np.append(True, (kinds[1:] != kinds[:-1]) | (nodes[1:] != nodes[:-1]))[:len(kinds)]
    centres: Centres = {}
    for kind in np.unique(kinds):
        numbers = np.flatnonzero(once & (kinds == kind))
        centres[kind] = numbers, unit_rows(drawn["vector"].take(pa.array(numbers)))

    for _ in range(4):
        near = shards_of(distinct, centres, overlap, threshold)
        home = F.col("shards")[0]
        members = checkpointed(near.select("node", "copies", "vector", "shards", F.explode("shards").alias("shard")))
        graph = (members.select("shard", "node", "vector").repartition("shard").sortWithinPartitions("shard", "node")
                 .mapInArrow(lambda b: by_shard(b, _graph), "node bigint, near array<bigint>")
                 .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
        columns = ["node", "vector", "copies", "shards", home.alias("home")]
        visits = near.select(F.explode("visits").alias("shard"), F.lit(True).alias("visitor"), *columns)
        visits = (near.filter("core").select(home.alias("shard"), F.lit(False).alias("visitor"), *columns)
                  .unionByName(visits).repartition("shard").sortWithinPartitions("shard", "visitor")
                  .mapInArrow(lambda b: _visits(b, threshold), "node bigint, links bigint, least bigint"))
        found = checkpointed(
            members.join(graph, "node").select("shard", "node", "vector", "copies", "shards", "near")
            .repartition("shard").sortWithinPartitions("shard", "node")
            .mapInArrow(lambda b, beam=beam: by_shard(b, lambda t: _links(t, threshold, beam)), "node bigint, links bigint, least bigint")
            .unionByName(visits))
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _recall(distinct, counts, threshold, audited)
        if recall >= min_recall:
            break
        overlap, beam = 2 * overlap, 2 * beam
    else:
        raise RuntimeError(f"the search found {recall:.4f} of the links of a sample, less than {min_recall}")
    classes = connected_components(found, "node", "least").select("node", "component")
    known = (distinct.join(counts, "node").join(classes, "node", "left")
             .select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return own.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links and its group of near duplicates."""
    return link_vectors(read_table(spark, folder, "embeddings"))
