"""Collocations: phrases whose words stand together more often than chance.

Only the longest windows are counted.  Every word opens one window of itself
and the ``longest - 1`` words after it, padded where its piece of text ends.
``ROLLUP`` over the window's columns then sums the counts of ever shorter
prefixes.  As every phrase is a prefix of the windows at its own places, this
gives the count of all phrases of every length, and those of each language's
words.

A window is also padded where it can't be part of a candidate any more, and
windows of rare words count as empty ones.  To know this, scans before count runs
of ever more words by their hash, each only where its shorter parts are frequent,
and mark the frequent ones in a bitmap of ``BITMAP`` bits, at any size of the
corpus.  Rare ones that share a bit with them only leave some windows longer than
need be, so counts stay exact.

Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line breaks;
words are what spaces and tabs separate.  Null texts are empty, and texts
without a language count as ``und``.  Repeated documents count as often as they
occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm import text as tx
from deskpulse.llm.components import checkpointed
from deskpulse.sources.tables import read_table

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATOR = BREAK.copy()
SEPARATOR[[0x20, 0x09]] = True
BITMAP = 1 << 26
SHIFT = np.uint64(65 - BITMAP.bit_length())  # leaves a hash's place in the bitmap
BLOCK_BYTES = 2 << 20
HELD_HASHES = 4 << 20
HELD_WINDOWS = 1 << 20


@dataclass
class Words:
    """The words of successive texts."""

    texts: np.ndarray  # row of the text that each word is in
    hashes: np.ndarray
    salt: np.ndarray  # hash of each word's language
    joined: np.ndarray  # whether the next word is in the same piece
    letters: np.ndarray
    first: np.ndarray

    def runs(self, size: int) -> np.ndarray:
        """A hash of the language and the next ``size`` words from each word on; runs may cross pieces."""
        count = max(len(self.hashes) - size + 1, 0)
        return tx.mix(tx.hash_ngrams(self.hashes, size) ^ self.salt[:count] ^ np.uint64(size))

    def frequent(self, bitmap: np.ndarray, longest: int) -> list[np.ndarray]:
        """For runs of 1 to ``longest`` words: where one begins that lies in one piece and is marked with all of its parts."""
        found = [_marked(bitmap, self.runs(1) >> SHIFT)]
        for size in range(2, longest + 1):
            parts = found[-1][:-1] & found[-1][1:]
            found.append(parts & _marked(bitmap, self.runs(size) >> SHIFT) & (self.joined if size == 2 else True))
        return found

    def strings(self) -> pa.StringArray:
        offsets = np.append(self.first, len(self.letters)).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.first), pa.py_buffer(offsets), pa.py_buffer(self.letters))


def _words(batch: pa.RecordBatch) -> Iterator[Words]:
    langs = batch["lang"].dictionary_encode()
    salt = np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64)
    salt = tx.mix(salt[langs.indices.to_numpy()] + np.uint64(1))
    for low, _, data, offsets in tx.text_blocks(batch["text"], BLOCK_BYTES):
        data = tx.LOWER[data]
        starts, ends, rows = tx.find_words(data, offsets, SEPARATOR)
        if not len(starts):
            continue
        letters, first = tx.word_bytes(data, starts, ends)
        hashes = tx.hash_words(letters, first)
        piece = np.cumsum(BREAK[data])[starts]
        joined = (rows[1:] == rows[:-1]) & (piece[1:] == piece[:-1])
        yield Words(low + rows, hashes, salt[low + rows], joined, letters, first)


def _marked(bitmap: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1


def _counted(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray | None, size: int) -> Iterator[pa.RecordBatch]:
    """Numbers of runs of ``size`` words whose parts are marked; without a bitmap, of all words and pairs."""
    held, count = [np.empty(0, np.uint64)], 0

    def told() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([found.view(np.int64), counts], ["hash", "n"])

    for batch in batches:
        for words in _words(batch):
            if bitmap is None:
                new = [words.runs(1), words.runs(2)[words.joined]]
            else:
                parts = words.frequent(bitmap, size - 1)[-1]
                new = [words.runs(size)[parts[:-1] & parts[1:]]]
            held += new
            count += sum(map(len, new))
            if count > HELD_HASHES:
                yield told()
                held, count = [], 0
    if held:
        yield told()


def mark_frequent(texts: DataFrame, min_count: int, longest: int) -> np.ndarray:
    """A bitmap that has every run of up to ``longest`` words with ``min_count`` or more occurrences in one language."""
    bitmap = None
    for size in range(2, max(longest, 2) + 1):
        counts = texts.mapInArrow(lambda b, known=bitmap, size=size: _counted(b, known, size), "hash bigint, n bigint")
        bit = F.shiftrightunsigned("hash", int(SHIFT))
        marks = (counts.groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
                 .select((bit / 64).cast("int").alias("word"), (bit % 64).cast("int").alias("bit"))
                 .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
        bitmap = np.zeros(BITMAP // 64, np.uint64) if bitmap is None else bitmap.copy()
        bitmap[marks["word"].to_numpy()] |= marks["bits"].to_numpy().view(np.uint64)
        if not marks.num_rows:
            break
    return bitmap


def _counted_windows(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Every different window of a task's texts with its number; more than ``HELD_WINDOWS`` go out in parts."""
    held, count = [], 0

    def merged() -> pa.Table:
        rows = pa.concat_tables(held)
        _, place, group = np.unique(rows["window"].to_numpy(), return_index=True, return_inverse=True)
        sums = np.zeros(len(place), np.int64)
        np.add.at(sums, group, rows["n"].to_numpy())
        return rows.take(pa.array(place)).drop_columns("n").append_column("n", pa.array(sums))

    for block in _block_windows(batches, bitmap, longest):
        held.append(pa.Table.from_batches([block]))
        count += block.num_rows
        if count > HELD_WINDOWS:
            held = [merged()]
            count = held[0].num_rows
            if count > HELD_WINDOWS // 2:
                yield from held[0].drop_columns("window").combine_chunks().to_batches()
                held, count = [], 0
    if held:
        yield from merged().drop_columns("window").combine_chunks().to_batches()


def _block_windows(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Every different window of a block of texts with its hash and number."""
    numbers: dict[str, int] = {}  # of the languages so far
    for batch in batches:
        for words in _words(batch):
            count, levels = len(words.hashes), words.frequent(bitmap, longest)
            frequent = levels[0]
            padded = np.append(words.hashes, np.zeros(longest, np.uint64))
            langs = batch["lang"].take(pa.array(words.texts)).dictionary_encode()
            number = np.array([numbers.setdefault(x, len(numbers) + 1) for x in langs.dictionary.to_pylist()], np.uint64)
            size, open_ = frequent.astype(np.int64), frequent
            window = tx.mix(number[langs.indices.to_numpy()]) ^ np.where(frequent, words.hashes, np.uint64(0))
            for k in range(1, longest):
                open_ = open_ & np.append(levels[k], np.zeros(count - len(levels[k]), bool))
                size += open_
                window = tx.mix(window) + np.where(open_, padded[k:k + count], np.uint64(0))
            window, place, counts = np.unique(window, return_index=True, return_counts=True)
            strings = words.strings()
            columns = [strings.take(pa.array(np.where(size[place] > k, place + k, 0), mask=size[place] <= k)).fill_null("")
                       for k in range(longest)]
            yield pa.record_batch([batch["lang"].take(pa.array(words.texts[place])), *columns, pa.array(window), pa.array(counts)],
                                  ["lang", *(f"w{k}" for k in range(longest)), "window", "n"])


def count_phrases(texts: DataFrame, min_count: int, longest: int) -> DataFrame:
    """(lang, phrase, size, a) of all phrases with ``min_count`` or more occurrences; size 0 counts a language's words."""
    bitmap = mark_frequent(texts, min_count, longest)
    columns = [f"w{k}" for k in range(longest)]
    windows = texts.mapInArrow(lambda b: _counted_windows(b, bitmap, longest),
                               f"lang string, {', '.join(f'{c} string' for c in columns)}, n bigint")
    windows = windows.groupBy("lang", *columns).agg(F.sum("n").alias("a"))
    # windows have their own count already, so only shorter prefixes are summed and sent on
    shorter = windows.rollup("lang", *columns[:-1]).agg(F.sum("a").alias("a"), F.grouping_id().alias("summed"))
    size = F.lit(longest - 1) - F.length(F.regexp_replace(F.bin("summed"), "0", ""))
    last = F.element_at(F.array(F.lit("-"), *columns[:-1]), (F.col("size") + 1).cast("int"))
    shorter = shorter.withColumn("size", size).filter((F.col("size") == 0) | ((F.col("size") > 0) & (last != "") & (F.col("a") >= min_count)))
    # one condition, so that no part of it moves below the count and both uses share its exchange
    whole = windows.filter(F.when(F.col("a") >= min_count, F.col(columns[-1]) != ""))
    return shorter.select("lang", F.concat_ws(" ", *columns[:-1]).alias("phrase"), "size", "a").unionByName(
        whole.select("lang", F.concat_ws(" ", *columns).alias("phrase"), F.lit(longest).alias("size"), "a"))


def mine_phrases(docs: DataFrame, top: int = 2000, min_count: int = 100, longest: int = 5, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two or more words.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that
    scores lowest, ``n`` all words of the language; the score is
    floor(1000 * a * n / (l * r)).  Phrases that occur only inside one longer
    phrase are left out.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = checkpointed(count_phrases(texts, min_count, longest))
    totals = counted.filter("size = 0").select("lang", F.col("a").alias("n"))
    phrases = counted.filter("size > 0").select("lang", "phrase", "size", "a")
    candidates = phrases.filter("size > 1")

    inner = candidates.filter("size > 2").select(
        "lang", "a", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = candidates.join(inner, ["lang", "phrase"], "left").filter("longer is null or longer < a").drop("longer")

    cuts = free.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).selectExpr(
        "*", "substring_index(phrase, ' ', cut) as first", "substring_index(phrase, ' ', cut - size) as rest")
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "anlr"}
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang").withColumn(
        "score", F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    rows = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the corpus."""
    return mine_phrases(read_table(spark, folder, "documents"))
