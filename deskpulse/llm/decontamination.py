"""Removal of benchmark text from a training corpus.

A benchmark item is cut into windows of ``n`` consecutive words; an item of
fewer words, but not none, is one window.  The windows of all items form a
hash set that every task holds.  Documents are scanned once: each run of words
whose hash is in the set is compared with the window's own words before it
counts.  Words are runs of ASCII letters, digits and non-ASCII characters,
with A-Z lower-cased.

The set grows with the benchmark, not with the corpus.  ``max_benchmark_bytes``
is checked before the items are gathered; apply larger benchmarks suite by
suite, since removals add up.

Null and empty texts have no words: such documents hit nothing, such items
match nothing.  The windows of items without an id are hits too, but the list
of items leaves them out.  Rows that repeat an item count once.  All columns of
the documents are kept.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import text as tx
from deskpulse.sources.tables import read_table

SEPARATOR = np.ones(256, bool)
SEPARATOR[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = False

RESULT = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"
_FILTER_BITS = 20


class BenchmarkWindows:
    """All windows of a set of (id, text) items, by length in words and by hash."""

    def __init__(self, items: list[tuple[str | None, str]], n: int):
        windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            data = tx.LOWER[np.frombuffer(text.encode(), np.uint8)]
            starts, ends, _ = tx.find_words(data, np.array([0, len(data)]), SEPARATOR)
            words = [data[a:b].tobytes() for a, b in zip(starts, ends)]
            size = min(n, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                windows[tuple(words[i:i + size])].update([] if item is None else [item])
        self.items: list[list[str]] = []
        self.letters: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        hashed = defaultdict(list)
        for words, ids in windows.items():
            lengths = np.array([len(w) for w in words])
            letters = np.frombuffer(b"".join(words), np.uint8)
            value = tx.hash_ngrams(tx.hash_words(letters, np.cumsum(lengths) - lengths), len(words))[0]
            hashed[len(words)].append((value, len(self.items)))
            self.items.append(sorted(ids))
            self.letters.append(letters)
            self.lengths.append(lengths)
        self.by_size = {}
        for size, found in hashed.items():
            found.sort()
            values = np.array([v for v, _ in found], np.uint64)
            sieve = np.zeros(1 << _FILTER_BITS, bool)
            sieve[values >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_size[size] = sieve, values, np.array([w for _, w in found])

    def hits(self, letters: np.ndarray, first: np.ndarray, hashes: np.ndarray, rows: np.ndarray):
        """(first words, window) of every verified occurrence that lies within one row."""
        lengths = np.diff(np.append(first, len(letters)))
        for size, (sieve, values, windows) in self.by_size.items():
            grams = tx.hash_ngrams(hashes, size)
            at = np.flatnonzero(sieve[grams >> np.uint64(64 - _FILTER_BITS)])
            at = at[rows[at] == rows[at + size - 1]]
            low, high = (np.searchsorted(values, grams[at], side) for side in ("left", "right"))
            while len(at := at[low < high]):
                low, high = low[low < high], high[low < high]
                order = np.argsort(windows[low], kind="stable")
                found, cuts = np.unique(windows[low][order], return_index=True)
                for window, some in zip(found, np.split(at[order], cuts[1:])):
                    some = some[(lengths[some[:, None] + np.arange(size)] == self.lengths[window]).all(1)]
                    same = letters[first[some][:, None] + np.arange(len(self.letters[window]))] == self.letters[window]
                    yield some[same.all(1)], size, window
                low = low + 1

    def scan(self, texts: pa.Array) -> pa.Array:
        """For each text its words, the words inside hits, the items hit and the byte ranges of the hits."""
        out = []
        for low, high, data, offsets in tx.text_blocks(texts):
            data = tx.LOWER[data]
            starts, ends, rows = tx.find_words(data, offsets, SEPARATOR)
            letters, first = tx.word_bytes(data, starts, ends)
            edges = np.zeros(len(starts) + 1, np.int64)
            items: dict[int, set[str]] = defaultdict(set)
            for at, size, window in self.hits(letters, first, tx.hash_words(letters, first), rows):
                np.add.at(edges, at, 1)
                np.add.at(edges, at + size, -1)
                for row in np.unique(rows[at]):
                    items[row].update(self.items[window])
            inside = np.cumsum(edges)[:-1] > 0
            bounds = np.searchsorted(rows, np.arange(high - low + 1))
            hit = tx.sum_by_row(inside, bounds)
            for row in range(high - low):
                spans = []
                if hit[row]:
                    a, b = bounds[row], bounds[row + 1]
                    change = np.flatnonzero(np.diff(np.concatenate([[False], inside[a:b], [False]])))
                    spans = [{"start": int(starts[a + x] - offsets[row]), "end": int(ends[a + y - 1] - offsets[row])}
                             for x, y in zip(change[::2], change[1::2])]
                out.append({"n_words": int(bounds[row + 1] - bounds[row]), "n_hit": int(hit[row]),
                            "items": sorted(items[row]) if row in items else [], "spans": spans})
        return pa.array(out, _ARROW)


_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def benchmark_windows(benchmark: DataFrame, n: int = 10, id_col: str = "item_id", text_col: str = "text",
                      max_benchmark_bytes: int = 256 << 20) -> BenchmarkWindows:
    """Gather the benchmark's windows, after a check of its size."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna(subset=["text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text, more than {max_benchmark_bytes}; apply its suites one by one")
    return BenchmarkWindows([(r.item, r.text) for r in items.collect()], n)


def _scan(benchmark: DataFrame, **windows):
    found = benchmark_windows(benchmark, **windows)
    return F.arrow_udf(lambda texts: found.scan(texts), RESULT)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark_hits", text_col: str = "text",
                        **windows) -> DataFrame:
    """Add a struct column: n_words, n_hit, items (ids as strings) and spans (byte ranges of runs of hit words)."""
    return docs.withColumn(column, _scan(benchmark, **windows)(F.col(text_col)))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        if cuts:
            data, at, kept = text.encode(), 0, []
            for cut in cuts:
                kept.append(data[at:cut["start"]])
                at = cut["end"]
            text = b"".join([*kept, data[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, unit: str = "documents", text_col: str = "text",
                          **windows) -> DataFrame:
    """Drop the documents that hold benchmark text, or with ``unit='spans'`` only the hit words in them."""
    hits = _scan(benchmark, **windows)(F.col(text_col))
    if unit == "documents":
        return docs.filter(hits["n_hit"] == 0)
    if unit != "spans":
        raise ValueError(f"unit is 'documents' or 'spans', not {unit!r}")
    return docs.withColumn(text_col, F.arrow_udf(_cut, "string")(F.col(text_col), hits["spans"]))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it leaks."""
    found = find_benchmark_text(read_table(spark, folder, "documents").select("doc_id", "text"),
                                read_table(spark, folder, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select("doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
                        F.size(hits["items"]).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
                        (hits["n_hit"] > 0).alias("contaminated"))
