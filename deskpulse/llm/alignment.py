"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of the first and one of the
second end at the same byte, a group ends; two tokens are linked wherever they
share bytes.  How often the corpus links two ids tells which ids stand for each
other, for moving embeddings or models from one vocabulary to the other.

Most groups are one token on each side with the same bytes.  For these, an
array gives the second id of every first id, so a task counts them in one vector as
long as the vocabulary.  Only links of other groups are counted as pairs.

Texts are encoded once; their links stay in a table in the shared folder.  In
the second scan, tasks hold the counts of same-byte pairs, each second id's best
count and the ``table_pairs`` most frequent other pairs, all bounded by the
vocabularies or by a parameter.  Rarer pairs meet their counts in a join.

The first tokenizer is a byte-level BPE definition, the second a sentencepiece
model that puts a space before each text; the first gets that space too.  Strings of
special tokens are plain text.  Null and empty texts, and those that the second
tokenizer changes, have no tokens.  Each row counts, whether or not its text or id
repeats others.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import text as tx
from deskpulse.llm.components import checkpointed
from deskpulse.session import run_folder
from deskpulse.sources.tables import read_table

BLOCK_BYTES = 2 << 20
HELD_PAIRS = 4 << 20
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones are themselves, others follow 255."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers with the bytes of their ids."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken

        parsed, alphabet = json.loads(definition), byte_alphabet()
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        if parsed["pre_tokenizer"]["type"] != "ByteLevel" or parsed["normalizer"]:
            raise ValueError("the first tokenizer must be a plain byte-level BPE")
        # ids follow the order of merges, so they serve as ranks; this encoder is several times as fast
        self.first = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_size, self.second_size = max(ranks.values()) + 1, self.second.vocab_size()
        pieces = [self.second.id_to_piece(i) for i in range(self.second_size)]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.first_lengths = np.zeros(self.first_size, np.int64)
        self.first_lengths[list(ranks.values())] = [len(b) for b in ranks]
        self.second_lengths = np.array([len(b) for b in self.second_bytes])
        # of pieces with the same bytes, the one that is not a single byte's
        by_bytes = {b: i for i, b in sorted(enumerate(self.second_bytes), key=lambda x: not self.second.is_byte(x[0]))
                    if not self.second.is_control(i) and not self.second.is_unknown(i)}
        self.same = np.full(self.first_size, -1)
        for b, i in ranks.items():
            self.same[i] = by_bytes.get(b, -1)
        self.labels = [str(i).encode() + mark for size, last in ((self.first_size, b"|"), (self.second_size, b";"))
                       for i in range(size) for mark in (b",", last)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Which texts have tokens, and their ids."""
        second = self.second.encode(texts, num_threads=1)
        whole = np.array([bool(t) and b"".join(map(self.second_bytes.__getitem__, ids)) == b" " + t.encode() for t, ids in zip(texts, second)])
        kept = np.flatnonzero(whole)
        return whole, [self.first.encode_to_numpy(" " + texts[i], disallowed_special=()).astype(np.int64) for i in kept], [np.array(second[i]) for i in kept]


@functools.lru_cache(1)
def _tokenizers(definition: str, model: bytes) -> Tokenizers:
    return Tokenizers(definition, model)  # kept while a Python worker lives


def _digest(labels: list[bytes], codes: np.ndarray) -> str:
    digest = hashlib.sha256()
    for low in range(0, len(codes), 1 << 20):
        part = b"".join(map(labels.__getitem__, codes[low:low + (1 << 20)].tolist()))
        digest.update(part if low + (1 << 20) < len(codes) else part[:-1])
    return digest.hexdigest()


def _links(t: Tokenizers, texts: list[str]) -> list[pa.Array]:
    """For each text its counts, the digest of its groups, first ids linked to the same bytes, and other linked pairs."""
    whole, first, second = t.encode(texts)
    docs = len(first)
    a_from, b_from = (np.append(0, np.cumsum([len(x) for x in side])).astype(np.int64) for side in (first, second))
    a, b = (np.concatenate([*side, np.empty(0, np.int64)]).astype(np.int64) for side in (first, second))
    a_end, b_end = np.cumsum(t.first_lengths[a]), np.cumsum(t.second_lengths[b])
    ends = np.intersect1d(a_end, b_end, assume_unique=True)  # texts end here too, so no group crosses them
    a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)

    codes = np.empty(len(a) + len(b), np.int64)
    a_last, b_last = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (a_group, b_group))
    codes[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a + a_last
    codes[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = 2 * (t.first_size + b) + b_last

    low = np.searchsorted(b_end, a_end - t.first_lengths[a], "right")
    count = np.searchsorted(b_end, a_end) - low + 1
    own = np.repeat(np.arange(len(a)), count)
    other = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    doc = np.searchsorted(a_from, own, "right") - 1
    x, y = a[own], b[other]
    same = t.same[x] == y

    def column(values: np.ndarray, docs_of: np.ndarray) -> pa.Array:
        """Values as one piece of bytes for each text; they are sorted, which takes less room on disk."""
        values = values[np.lexsort((values, docs_of))]
        sizes = np.zeros(len(texts), np.int64)
        sizes[whole] = np.bincount(docs_of, minlength=docs)
        offsets = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])

    def spread(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        out[whole] = values
        return out

    groups = np.searchsorted(a_from, np.flatnonzero(a_last), "right") - 1
    digests = np.full(len(texts), "", object)
    digests[whole] = [_digest(t.labels, codes[i:j]) for i, j in zip((a_from + b_from)[:-1], (a_from + b_from)[1:])]
    pairs = (x * t.second_size + y)[~same]
    sizes = np.diff(a_from), np.diff(b_from), np.bincount(groups, minlength=docs), np.bincount(doc, minlength=docs)
    return [*(pa.array(spread(s)) for s in sizes), pa.array(digests, pa.string()), column(x[same].astype(_kind(t.first_size)), doc[same]),
            column(pairs.astype(_kind(t.first_size * t.second_size)), doc[~same])]


def _kind(size: int) -> type:
    return np.uint16 if size <= 1 << 16 else np.uint32 if size <= 1 << 32 else np.uint64


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _encoded(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    t = _tokenizers(definition, model)
    for batch in batches:
        texts = batch["text"].fill_null("")
        lengths = np.cumsum(pc.binary_length(texts).to_numpy())
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(lengths, (lengths[low - 1] if low else 0) + BLOCK_BYTES, "right")))
            yield pa.record_batch([batch["id"].slice(low, high - low), *_links(t, texts.slice(low, high - low).to_pylist())],
                                  ["id", *COUNTS, "groups_sha256", "same", "pairs"])
            low = high


def _values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of bytes, and where each row's begin."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return np.frombuffer(data.tobytes(), kind).astype(np.int64), (offsets - offsets[0]) // np.dtype(kind).itemsize


def _counted(batches: Iterator[pa.RecordBatch], same: np.ndarray, second_size: int) -> Iterator[pa.RecordBatch]:
    """The links of a task: those of the same bytes from one vector, other pairs as they fill a buffer."""
    vector, held, size = np.zeros(len(same), np.int64), [], 0

    def told(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pairs, counts], ["pair", "n"])

    for batch in batches:
        vector += np.bincount(_values(batch["same"], _kind(len(same)))[0], minlength=len(same))
        held.append(_values(batch["pairs"], _kind(len(same) * second_size))[0])
        size += len(held[-1])
        if size > HELD_PAIRS:
            yield told(*np.unique(np.concatenate(held), return_counts=True))
            held, size = [], 0
    if held:
        yield told(*np.unique(np.concatenate(held), return_counts=True))
    ids = np.flatnonzero(vector)
    yield told(ids * second_size + same[ids], vector[ids])


def _summed(batches: Iterator[pa.RecordBatch], same_counts: np.ndarray, same_best: np.ndarray, best: np.ndarray, table: np.ndarray,
            counts: np.ndarray, second_size: int) -> Iterator[pa.RecordBatch]:
    """One row per text with what its frequent links give, and one for every other pair in it."""
    for batch in batches:
        rows = batch.num_rows
        ids, offsets = _values(batch["same"], _kind(len(same_counts)))
        total, n_best = tx.sum_by_row(same_counts[ids], offsets), tx.sum_by_row(same_best[ids], offsets)
        pairs, offsets = _values(batch["pairs"], _kind(len(same_counts) * second_size))
        place = np.minimum(np.searchsorted(table, pairs), max(len(table) - 1, 0))
        known = table[place] == pairs if len(table) else np.zeros(len(pairs), bool)
        n = np.where(known, counts[place] if len(table) else 0, 0)
        total += tx.sum_by_row(n, offsets)
        n_best += tx.sum_by_row(known & (n == best[pairs % second_size]), offsets)
        row = np.repeat(np.arange(rows), np.diff(offsets))[~known]
        rare, nothing = pairs[~known], np.zeros(int((~known).sum()), np.int64)
        yield pa.record_batch([batch["number"].take(pa.array(np.append(np.arange(rows), row))), pa.array(np.append(np.full(rows, -1), rare)),
                               pa.array(np.append(n_best, nothing)), pa.array(np.append(total, nothing))], ["number", "pair", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, first_file: str, second_file: str, table_pairs: int = 250_000, id_col: str = "doc_id",
                     text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How each text aligns, and how often the corpus links each pair of ids.

    The first frame has (id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256): tokens of both tokenizers, groups, links, links that are the most
    frequent of their second id, the sum of all links' counts, and a digest of the
    groups' ids.  The second has (first_id, second_id, n, best).
    """
    with open(first_file, encoding="utf-8") as f:
        definition = f.read()
    with open(second_file, "rb") as f:
        model = f.read()
    t = Tokenizers(definition, model)
    same, second_size = t.same, t.second_size
    path = run_folder(docs.sparkSession, "aligned")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda b: _encoded(b, definition, model), "id " + docs.schema[id_col].dataType.simpleString() + ", "
        + ", ".join(f"{c} bigint" for c in COUNTS) + ", groups_sha256 string, same binary, pairs binary")
     .withColumn("number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path))
    texts = docs.sparkSession.read.parquet(path)

    is_same = F.arrow_udf(lambda pair: pa.array(same[pair.to_numpy() // second_size] == pair.to_numpy() % second_size), "boolean")
    pairs = checkpointed(texts.select("same", "pairs").mapInArrow(lambda b: _counted(b, same, second_size), "pair bigint, n bigint")
                         .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("same", is_same("pair")))
    second_id = (F.col("pair") % second_size).cast("int")
    tops = pairs.groupBy(second_id.alias("id")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(second_size, np.int64)
    best[tops["id"].to_numpy()] = tops["n"].to_numpy()
    found = pairs.filter("same").select(F.expr(f"pair div {second_size}").alias("id"), "n").toArrow()
    same_counts = np.zeros(len(same), np.int64)
    same_counts[found["id"].to_numpy()] = found["n"].to_numpy()
    frequent = pairs.filter("not same").orderBy(F.desc("n"), "pair").limit(table_pairs).toArrow()
    order = np.argsort(frequent["pair"].to_numpy())
    table, counts = frequent["pair"].to_numpy()[order], frequent["n"].to_numpy()[order]

    # a text's own row carries no pair: its number only spreads such rows over the tasks
    parts = texts.select("number", "same", "pairs").mapInArrow(
        lambda b: _summed(b, same_counts, (same_counts == best[same]).astype(np.int64), best, table, counts, second_size),
        "number bigint, pair bigint, n_best bigint, count_sum bigint")
    own = parts.filter("pair < 0").drop("pair")
    rare = parts.filter("pair >= 0").groupBy("number", "pair").agg(F.count("*").alias("times"))
    is_best = F.arrow_udf(lambda pair, n: pa.array(best[pair.to_numpy() % second_size] == n.to_numpy()), "boolean")
    rare = rare.join(pairs, "pair").select("number", F.when(is_best("pair", "n"), F.col("times")).otherwise(0).alias("n_best"),
                                           (F.col("n") * F.col("times")).alias("count_sum"))
    sums = own.unionByName(rare).groupBy("number").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    aligned = texts.drop("same", "pairs").join(sums, "number").select(
        F.col("id").alias(id_col), *COUNTS, "n_best", "count_sum", "groups_sha256")
    links = pairs.select(F.expr(f"cast(pair div {second_size} as int)").alias("first_id"), second_id.alias("second_id"), "n",
                         is_best("pair", "n").alias("best"))
    return aligned, links


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment between a byte-level and a sentencepiece vocabulary."""
    files = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, folder, "documents"), *files)[0]
