"""Removal of repeated byte strings by sorting suffixes.

Every byte is removed that lies in a string of ``length`` bytes which also
starts earlier: in a document with a smaller id, or before in the same one.
Strings never cross documents and are judged on the input.

A string can only repeat where its anchor repeats: the run of ANCHOR bytes
inside it that has the smallest hash, the same wherever the string occurs.

1. Anchors are dealt out by hash and those that occur once are dropped.  What
   is left are the text fragments around repeated anchors.
2. Sampled splitters deal the fragments to buckets by the bytes at their
   anchor.  A very common anchor may fill several buckets.
3. Each bucket sorts the suffixes of its fragments by their first ``length``
   bytes, eight at a time and only among suffixes that are still equal.  Of
   equal ones all but the earliest are repeats.
4. Where a bucket, or the part of one that is sorted at once, ends inside the
   fragments of one anchor, its earliest suffixes are compared with those
   across the boundary.

Documents whose whole text repeats an earlier one are not cut into anchors:
their text is a repeat from end to end.

Null and empty texts have no bytes.  Rows that repeat an id, and rows without
one, count as one document with the greatest of their texts; a null id is the
smallest.  A text may have up to 256 MiB; a longer one is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm import text as tx
from deskpulse.llm.components import join_hot_keys
from deskpulse.sources.tables import read_table

ANCHOR = 32
SORTED_SUFFIXES = 1 << 20
NO_ID = -(1 << 63)
_PLACE_BITS = np.uint64(28)  # a block's bytes are numbered in these bits of a word


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each position, by doubling."""
    value, span = data.astype(np.uint64) + np.uint64(1), 1
    factors = tx.powers(ANCHOR)
    while span < ANCHOR:
        value, span = value[:-span] * factors[span] + value[span:], 2 * span
    return tx.mix(value)


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """(row, anchor, first string, last string, hash): which strings share an anchor; places count from the row's start."""
    if len(data) > 1 << int(_PLACE_BITS):
        raise ValueError(f"a text of {len(data):,} bytes is longer than the {1 << int(_PLACE_BITS):,} that can be searched")
    strings = np.maximum(np.diff(offsets) - length + 1, 0)
    if not strings.any():
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),)
    hashes = _anchor_hashes(data)
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    window, span = length - ANCHOR + 1, 1
    while 2 * span <= window:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if window > span:
        least = np.minimum(least[:span - window], least[window - span:])
    row = np.repeat(np.arange(len(strings)), strings)
    start = np.arange(len(row)) + np.repeat(offsets[:-1] - (np.cumsum(strings) - strings), strings)
    anchor = (least[start] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    at, row = anchor[first], row[first]
    return row, at - offsets[row], start[first] - offsets[row], start[last] - offsets[row], hashes[at]


def _all_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, _, data, offsets in tx.text_blocks(batch["text"]):
            row, at, first, last, hashes = find_anchors(data, offsets, length)
            # one number for the anchor and how far its strings start before it
            place = (at << 24) | ((at - first) << 12) | (at - last)
            yield pa.record_batch([hashes.view(np.int64), batch["id"].take(pa.array(row + low)), place], ["hash", "id", "place"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose hash is also that of a neighbour; the first and last of a partition may have one elsewhere."""
    last, sent = None, True  # the last row seen, and whether it was already passed on
    for batch in batches:
        if not batch.num_rows:
            continue
        value = batch["hash"].to_numpy()
        same = value[1:] == value[:-1]
        keep = np.append(same, False) | np.append(last is None or last["hash"][0].as_py() == value[0], same)
        if not sent and last["hash"][0].as_py() == value[0]:
            yield last.select(["id", "place"])
        yield batch.filter(pa.array(keep)).select(["id", "place"])
        last, sent = batch.slice(len(value) - 1), bool(keep[-1])
    if not sent:
        yield last.select(["id", "place"])


def _fragments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each repeated anchor that its strings cover."""
    for batch in batches:
        texts, ids, places = batch["text"], batch["id"], batch["places"]
        for row in range(batch.num_rows):
            data = texts[row].as_buffer().to_pybytes()
            place = np.unique(places[row].values.to_numpy())
            at = place >> 24
            first, last = at - (place >> 12 & 4095), at - (place & 4095)
            yield pa.record_batch([
                pa.array([data[a:b + length] for a, b in zip(first.tolist(), last.tolist())], pa.binary()),
                pa.array([data[a:a + ANCHOR] for a in at.tolist()], pa.binary()),
                pa.repeat(ids[row], len(at)), pa.array(first)], ["bytes", "lead", "id", "first"])


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``length`` bytes; returns the order and a group number for equal ones.

    Multikey: each pass sorts by the next eight bytes within the groups that
    are still equal.  Suffixes that equal no other are left out.  Equal ones
    keep their order.
    """
    words = np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, length - 7, 8), length - 8]:
        key = words[starts[order] + depth].astype(np.uint64)
        turn = np.lexsort((key, group))
        order, group, key = order[turn], group[turn], key[turn]
        new = np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))[:len(order)]
        alone = new & np.append(new[1:], True)[:len(order)]
        order, group = order[~alone], (np.cumsum(new) - 1)[~alone]
    return order, group


def _sorted_bucket(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings in a bucket sorted by anchor, id and place, and what must be compared across its ends."""
    names = ["id", "start", "end", "edge"]

    def found(rows: pa.Table, cut_before: bool, cut_after: bool):
        rows = rows.combine_chunks()
        # of equal fragments only the earliest is sorted: all strings of the others repeat its own
        same = rows["bytes"].chunk(0).dictionary_encode().indices.to_numpy()
        earliest = np.zeros(len(same), bool)
        earliest[np.unique(same, return_index=True)[1]] = True
        copies = rows.filter(pa.array(~earliest)).combine_chunks()
        yield pa.record_batch([
            copies["id"].combine_chunks(), copies["first"].combine_chunks(),
            pc.add(copies["first"], pc.binary_length(copies["bytes"])).combine_chunks(), pa.nulls(len(copies), pa.binary())], names)
        rows = rows.filter(pa.array(earliest)).combine_chunks()
        pieces, ids, first = rows["bytes"].chunk(0), rows["id"].chunk(0), rows["first"].to_numpy()
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        counts = np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[owner] + inside
        order, group = equal_suffixes(data, starts, length)
        later = np.append(False, group[1:] == group[:-1])[:len(order)]
        repeat = np.zeros(len(starts), bool)
        repeat[order[later]] = True
        change = np.flatnonzero(repeat & ~np.append(False, repeat[:-1] & (owner[1:] == owner[:-1])))
        stop = np.flatnonzero(repeat & ~np.append(repeat[1:] & (owner[1:] == owner[:-1]), False))
        start = first[owner[change]] + inside[change]
        yield pa.record_batch([ids.take(pa.array(owner[change])), pa.array(start), pa.array(start + stop - change + length),
                               pa.nulls(len(change), pa.binary())], names)
        leads = rows["lead"].chunk(0)
        edge = np.zeros(len(leads), bool)
        for cut, lead in ((cut_before, leads[0]), (cut_after, leads[-1])):
            if cut:
                edge |= pc.equal(leads, lead).to_numpy(zero_copy_only=False)
        open_ = np.flatnonzero(edge[owner] & ~repeat)
        for low in range(0, len(open_), 50_000):
            some = open_[low:low + 50_000]
            start = first[owner[some]] + inside[some]
            strings = [data[a:a + length].tobytes() for a in starts[some]]
            yield pa.record_batch([ids.take(pa.array(owner[some])), pa.array(start), pa.array(start + length),
                                   pa.array(strings, pa.binary())], names)

    held, size, cut_before = [], 0, True
    for batch in batches:
        for low in range(0, batch.num_rows, 2000):
            part = batch.slice(low, 2000)
            if size > SORTED_SUFFIXES:
                rows = pa.Table.from_batches(held)
                cut = rows["lead"][-1] == part["lead"][0]
                yield from found(rows, cut_before, cut)
                held, size, cut_before = [], 0, cut
            held.append(part)
            size += pc.sum(pc.binary_length(part["bytes"])).as_py() - part.num_rows * (length - 1)
    if held:
        yield from found(pa.Table.from_batches(held), cut_before, True)


def repeated_strings(texts: DataFrame, length: int = 100) -> DataFrame:
    """(id, start, end) of byte runs in ``texts`` (id, text) that repeat earlier ones; runs may overlap."""
    key = F.struct(F.xxhash64("text").alias("h"), F.crc32("text").alias("c"), F.octet_length("text").alias("n"))
    sizes = texts.select("id", key.alias("key")).filter(F.col("key.n") >= length)
    firsts = sizes.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = join_hot_keys(sizes, firsts, "key", "copies").filter(F.col("id") != F.col("first")).select("id", F.col("key.n").alias("n"))
    own = texts.join(copies, "id", "left_anti")
    anchors = own.mapInArrow(lambda b: _all_anchors(b, length), "hash bigint, id bigint, place bigint")
    repeated = anchors.repartitionByRange("hash", "id").sortWithinPartitions("hash").mapInArrow(_repeated, "id bigint, place bigint")
    places = repeated.groupBy("id").agg(F.collect_list("place").alias("places"))
    fragments = texts.join(places, "id").select("id", "text", "places").mapInArrow(
        lambda b: _fragments(b, length), "bytes binary, lead binary, id bigint, first bigint")
    runs = fragments.repartitionByRange("lead", "id", "first").sortWithinPartitions("lead", "id", "first").mapInArrow(
        lambda b: _sorted_bucket(b, length), "id bigint, start bigint, end bigint, edge binary")
    # strings at a boundary repeat if an equal one comes earlier; all other runs are settled
    peers = Window.partitionBy("edge", F.when(F.col("edge").isNull(), F.struct("id", "start"))).orderBy("id", "start")
    settled = runs.withColumn("earlier", F.row_number().over(peers) > 1).filter("edge is null or earlier")
    return settled.select("id", "start", "end").unionByName(copies.select("id", F.lit(0).cast("bigint").alias("start"), F.col("n").cast("bigint").alias("end")))


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts, runs):
        data, kept, at, spans = text.as_buffer().to_pybytes() if text.is_valid else b"", [], 0, 0
        for cut in sorted((c["start"], c["end"]) for c in cuts.as_py() or []):
            if cut[0] > at or not spans:
                kept.append(data[at:cut[0]])
                spans += 1
            at = max(at, cut[1])
        rest = b"".join([*kept, data[at:]])
        out.append({"n_bytes": len(data), "n_removed": len(data) - len(rest), "n_spans": spans, "rest": rest})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("rest", pa.binary())]))


def without_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, rest): ``rest`` are the bytes that stay, n_spans the runs removed."""
    # without nulls in the id, all steps share one exchange of the texts
    own_id = F.coalesce(F.col(id_col), F.lit(NO_ID))
    texts = docs.select(own_id.alias("id"), F.col(text_col).alias("text")).groupBy("id").agg(F.max("text").alias("text"))
    runs = repeated_strings(texts, length).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    cut = F.arrow_udf(_cut, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,rest:binary>")
    return texts.join(runs, "id", "left").select(
        F.nullif("id", F.lit(NO_ID)).alias(id_col), cut("text", "runs").alias("cut")).select(id_col, "cut.*")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what stays."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
