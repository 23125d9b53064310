"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's fingerprint has a bit set where over half of its word shingles
have it set in their 64-bit XXH64 hash.  Documents link when their
fingerprints differ in at most ``max_distance`` bits.

The join works on distinct fingerprints, so copies cost nothing.  Two
fingerprints with at most d differing bits agree in one of d + 1 bit blocks;
each block deals the fingerprints out by its own value.  Inside such a group
they form a binary trie.  The join walks pairs of trie nodes down together,
adds up differing bits and drops a pair once it exceeds the budget.  At most
``C(64, 0..d)`` fingerprints lie that close to any other, so the links stay in
proportion to the fingerprints.

Null and empty texts have fingerprint zero and link like any other.  Documents
without an id get a fingerprint but no links: their component is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import text as tx
from deskpulse.llm.components import checkpointed, connected_components
from deskpulse.sources.tables import read_table

_BYTE_LANES = np.uint64(0x0101010101010101)
_LANE_ROWS = 255


def shingle_hashes(text: bytes, words: int, seed: int) -> list[int]:
    """XXH64 of every run of ``words`` words joined by spaces; of all words if there are fewer."""
    found = text.split()
    joined = b" ".join(found)
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(joined, seed)] if found else []
    ends = list(accumulate([len(w) + 1 for w in found]))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b - 1], seed) for a, b in zip([0, *ends], ends[words - 1:])]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes the bits set in over half of them; 0 for an empty run."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    counts = counts[full]
    pieces = -(-counts // _LANE_ROWS)  # eight byte-wide counters share a word and hold up to 255
    owner = np.repeat(np.arange(len(full)), pieces)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = (np.cumsum(counts) - counts)[owner] + piece * _LANE_ROWS
    firsts = np.cumsum(pieces) - pieces
    bits = np.zeros(len(full), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LANES, cuts)
        sums = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), firsts, axis=0)
        for lane in range(8):
            bits |= (2 * sums[:, lane] > counts).astype(np.uint64) << np.uint64(8 * lane + bit)
    out[full] = bits
    return out


def simhash(texts: pa.Array, words: int = 3, seed: int = 42) -> pa.Array:
    """Fingerprints as signed 64-bit integers."""
    out = []
    for low, high, data, offsets in tx.text_blocks(texts):
        data = tx.LOWER[data].tobytes()
        hashes, counts = [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            found = shingle_hashes(data[a:b], words, seed)
            hashes.append(np.array(found, np.uint64))
            counts.append(len(found))
        out.append(majority_bits(np.concatenate(hashes), np.array(counts)))
    return pa.array(np.concatenate(out).view(np.int64) if out else [], pa.int64())


def trie_pairs(values: np.ndarray, groups: np.ndarray, depth: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a group whose values differ in 1 to ``budget`` bits.

    ``values`` are sorted within each run of equal ``groups`` and agree there
    in the leading ``depth`` bits.  A trie node is a range of such a run.
    """
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    ends = np.append(starts[1:], len(groups))
    many = ends - starts > 1
    a = b = np.stack([starts[many], ends[many]])
    errors = np.zeros(a.shape[1], np.int64)
    for level in range(depth, 64):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - level)) & np.uint64(1), dtype=np.int64)])

        def halves(node):
            middle = node[1] - (ones[node[1]] - ones[node[0]])
            return np.stack([node[0], middle]), np.stack([middle, node[1]])

        (a0, a1), (b0, b1), same = halves(a), halves(b), a[0] == b[0]
        across = ~same  # of a node with itself, one mixed pair is enough
        a, b, errors = (np.concatenate(x, axis=-1) for x in (
            (a0, a1, a0, a1[:, across]), (b0, b1, b1, b0[:, across]), (errors, errors, errors + 1, errors[across] + 1)))
        keep = (errors <= budget) & (a[0] < a[1]) & (b[0] < b[1]) & ~((a[0] == b[0]) & (a[1] - a[0] == 1))
        a, b, errors = a[:, keep], b[:, keep], errors[keep]
    keep = a[0] != b[0]
    return a[0][keep], b[0][keep]


def _blocks(budget: int) -> list[tuple[int, int]]:
    """(start, length) of budget + 1 bit blocks that fill 64 bits."""
    edges = [64 * i // (budget + 1) for i in range(budget + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _join_blocks(batches: Iterator[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    """Links within each (block, key) group of a partition sorted by block and turned fingerprint."""
    sizes = np.array([size for _, size in _blocks(budget)])
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def joined(rows: pa.Table):
        block, turned, first = (rows[c].to_numpy() for c in ("block", "turned", "first_id"))
        turned = turned.view(np.uint64)
        for k in np.unique(block):
            own = block == k
            values, ids = turned[own], first[own]
            a, b = trie_pairs(values, values >> np.uint64(64 - sizes[k]), int(sizes[k]), budget)
            yield pa.record_batch([ids[a], ids[b]], schema=schema)

    def last_group(rows: pa.Table) -> int:
        """Where the group of the last row begins: it may go on in the next batch."""
        block, turned = rows["block"].to_numpy(), rows["turned"].to_numpy().view(np.uint64)
        keys = turned >> np.uint64(64 - sizes[block[-1]])
        other = np.flatnonzero((block != block[-1]) | (keys != keys[-1]))
        return int(other[-1]) + 1 if len(other) else 0

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        if held.num_rows and (cut := last_group(held)):
            yield from joined(held.slice(0, cut))
            held = held.slice(cut)
    if held:
        yield from joined(held)


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): the ``first_id`` of every two distinct ``fingerprint`` rows within ``max_distance`` bits."""
    def turned(start: int):
        low = F.shiftrightunsigned("fingerprint", 64 - start) if start else F.lit(0).cast("bigint")
        return F.shiftleft("fingerprint", start).bitwiseOR(low)

    blocks = F.array(*[
        F.struct(F.lit(i).alias("block"), turned(start).alias("turned"),
                 F.shiftrightunsigned(turned(start), 64 - size).alias("key"))
        for i, (start, size) in enumerate(_blocks(max_distance))])
    rows = prints.select("first_id", F.explode(blocks).alias("t")).select("first_id", "t.*")
    dealt = rows.repartition("block", "key").sortWithinPartitions("block", "key", "turned")
    return dealt.mapInArrow(lambda batches: _join_blocks(batches, max_distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, max_distance: int = 2, words: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id): the smallest id reachable over links, its own included."""
    own = F.arrow_udf(lambda texts: simhash(texts, words), "bigint")
    prints = checkpointed(docs.select(F.col(id_col).alias("doc_id"), own(F.col(text_col)).alias("fingerprint")))
    distinct = prints.dropna(subset=["doc_id"]).groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = checkpointed(distinct)
    classes = connected_components(fingerprint_links(distinct, max_distance))
    known = distinct.join(classes, distinct["first_id"] == classes["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(known, "fingerprint", "left").select(
        F.col("doc_id").alias(id_col), "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, max_distance: int = 2, words: int = 3, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The documents without their near duplicates: of each group the one with the smallest id stays.

    Rows that repeat an id and its text count as one; those with another text are documents of their own.
    Documents without an id stay, once for each text.
    """
    found = near_duplicates(docs, max_distance, words, id_col, text_col)
    gone = found.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone"), "fingerprint").distinct()
    if found.groupBy(id_col).count().filter("count > 1").isEmpty():
        return docs.join(gone, docs[id_col] == gone["gone"], "left_anti")
    own = F.arrow_udf(lambda texts: simhash(texts, words), "bigint")
    same = (docs[id_col] == gone["gone"]) & (own(docs[text_col]) == gone["fingerprint"])
    return docs.join(gone, same, "left_anti").dropDuplicates([id_col, text_col])


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
