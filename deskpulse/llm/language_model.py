"""Scores of texts under a class-based bigram language model.

Every word belongs to a class.  The probability of a word is that of its class
after the class before it, times that of the word within its class:

    P(word | previous) = P(class | previous class) * P(word | class)

Exchange clustering finds the classes: it moves one item at a time to the
class where the likelihood of the class bigrams is highest, until a sweep
changes little.  It starts with the ``frequent`` most frequent words and, for all
others, their endings (a hash of the last two bytes).  Their bigram counts, at
most (frequent + ENDINGS + 1) squared, are all that the driver gathers.  Then
the classes that stand before and after every other training word are counted
over the whole text, and by the same likelihood each word gets the class that
suits its contexts.  These classes lie in ``SLOTS`` slots by the word's hash; in a
vocabulary of many millions, rare words that share a slot share a class.  Only
words never seen in training keep the class of their ending.

Word counts cover the whole training text.  Within a class a share of the
probability, by absolute discounting, goes to words not seen in training.  A
spelling model shares it out among them: the probability of each letter after
the two before it, learned from the different words of the training text.
Each task holds the counts of the ``table_words`` most frequent words; all
other words meet their counts in a join.

Words are separated by ASCII white space, with A-Z lower-cased.  Each text
ends with an end token; null and empty texts consist of it alone.  Documents
that repeat an id are scored together as one row per id; those without an id
form one such row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import text as tx
from deskpulse.llm.components import checkpointed
from deskpulse.sources.tables import read_table

ENDINGS = 512
SLOTS = 1 << 22
HELD_CONTEXTS = 8 << 20
NO_CLASS = 255
CONTEXTS, SYMBOLS = 4096, 257  # of the spelling model: hashes of two letters; bytes and the end of a word


@dataclass
class Items:
    """Item numbers: 0 for the end token, then endings, then frequent words, then slots of other training words."""

    words: np.ndarray  # hashes of the frequent words, sorted
    filled: np.ndarray | None = None  # which slots hold training words

    @property
    def count(self) -> int:
        return 1 + ENDINGS + len(self.words)

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        known = self.words[place] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        items = np.where(known, 1 + ENDINGS + place, 1 + endings)
        if self.filled is None:
            return items
        slot = slots(hashes)
        return np.where(~known & self.filled[slot], self.count + slot, items)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64)


def lettered(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, endings, offsets by row, bytes of all words, where each word begins there) of successive blocks."""
    for low, _, data, offsets in tx.text_blocks(texts):
        data = tx.LOWER[data]
        starts, ends, rows = tx.find_words(data, offsets, tx.WHITE_SPACE)
        letters, first = tx.word_bytes(data, starts, ends)
        hashes = tx.hash_words(letters, first)
        last, before = data[ends - 1].astype(np.uint64), data[np.maximum(ends - 2, starts)].astype(np.uint64)
        endings = tx.mix((before << np.uint64(8)) | last) % np.uint64(ENDINGS)
        yield low, hashes, endings.astype(np.int64), np.searchsorted(rows, np.arange(len(offsets))), letters, first


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, endings, offsets by row) of successive blocks."""
    return (block[:4] for block in lettered(texts))


def spelling(letters: np.ndarray, first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the letters and ends of some words: number of each in a table of contexts and symbols, and where words begin."""
    sizes = np.diff(np.append(first, len(letters)))[words] + 1
    begin = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(begin, sizes)
    at = np.repeat(first[words], sizes) + place
    padded = np.append(letters, np.zeros(1, np.uint8)).astype(np.int64)
    symbol = np.where(place == np.repeat(sizes - 1, sizes), SYMBOLS - 1, padded[at])
    before = np.where(place > 0, padded[at - 1], 0) | np.where(place > 1, padded[at - 2], 0) << 8
    return (tx.mix(before.astype(np.uint64)) % np.uint64(CONTEXTS)).astype(np.int64) * SYMBOLS + symbol, begin


def spelling_costs(counts: np.ndarray) -> np.ndarray:
    """log10 of each symbol's probability after its context, from counts of both."""
    counts = counts.reshape(CONTEXTS, SYMBOLS)
    share = (counts.sum(0) + 0.1) / (counts.sum() + 0.1 * SYMBOLS)
    return np.log10((counts + 2 * share) / (counts.sum(1, keepdims=True) + 2)).ravel()


def with_ends(values: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
    """The tokens of successive rows with ``end`` after each row and before the first."""
    return np.insert(values, np.concatenate([[0], offsets[1:]]), end)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, endings, _ in tokens(batch["text"]):
            found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch([found.view(np.int64), endings[first].astype(np.int32), counts], ["word", "ending", "n"])


def _counted_pairs(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, endings, offsets in tokens(batch["text"]):
            line = with_ends(items.of(hashes, endings), offsets, 0)
            pairs, counts = np.unique(line[:-1] * items.count + line[1:], return_counts=True)
            yield pa.record_batch([pairs, counts], ["pair", "n"])


def _contexts(batches: Iterator[pa.RecordBatch], items: Items, own: np.ndarray, classes: int) -> Iterator[pa.RecordBatch]:
    """Classes before (code k) and after (classes + k) words that are not among the frequent ones, by slot.

    Slot -1 has the counts of the spelling model, over the different words of each block.
    """
    spelled, held, size = np.zeros(CONTEXTS * SYMBOLS, np.int64), [], 0
    names = ["slot", "code", "n"]

    def told() -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([(pairs // (2 * classes)).astype(np.int32), (pairs % (2 * classes)).astype(np.int32), counts], names)

    for batch in batches:
        for _, hashes, endings, offsets, letters, first in lettered(batch["text"]):
            item = items.of(hashes, endings)
            line = with_ends(own[item], offsets, 0)
            place = np.arange(len(item)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1
            other = np.flatnonzero(item <= ENDINGS)
            slot = slots(hashes[other]) * 2 * classes
            held += slot + line[place[other] - 1], slot + classes + line[place[other] + 1]
            size += 2 * len(other)
            spelled += np.bincount(spelling(letters, first, np.unique(hashes, return_index=True)[1])[0], minlength=len(spelled))
            if size > HELD_CONTEXTS:
                yield told()
                held, size = [], 0
    if held:
        yield told()
    codes = np.flatnonzero(spelled)
    yield pa.record_batch([np.full(len(codes), -1, np.int32), codes.astype(np.int32), spelled[codes]], names)


def _chosen(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The best class of each slot, from all rows of the slot; ``gains`` has the gain of each code in each class.

    Gains are whole numbers, so the order of rows doesn't matter.
    """
    codes = len(gains)
    found, total = np.empty(0, np.int64), np.empty((0, gains.shape[1]))
    held, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        slot, code, n = (np.concatenate(c) for c in zip(*held))
        own, place = np.unique(slot, return_inverse=True)
        order = np.argsort(place, kind="stable")
        place, code, n = place[order], code[order], n[order]
        both = np.union1d(found, own)
        sums = np.zeros((len(both), gains.shape[1]))
        sums[np.searchsorted(both, found)] = total
        for low in range(0, len(own), 4096):
            a, b = np.searchsorted(place, (low, low + 4096))
            counts = np.bincount((place[a:b] - low) * codes + code[a:b], n[a:b], min(4096, len(own) - low) * codes)
            sums[np.searchsorted(both, own[low:low + 4096])] += counts.reshape(-1, codes) @ gains
        return both, sums

    for batch in batches:
        if batch.num_rows:
            held.append([batch[c].to_numpy() for c in ("slot", "code", "n")])
            size += batch.num_rows
        if size > HELD_CONTEXTS // 4:
            found, total = merged()
            held, size = [], 0
    if held:
        found, total = merged()
    yield pa.record_batch([found.astype(np.int32), (1 + total[:, 1:].argmax(1)).astype(np.int32)], ["slot", "class"])


def _counted_classes(batches: Iterator[pa.RecordBatch], items: Items, own: np.ndarray, classes: int) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros(classes * classes, np.int64)
    for batch in batches:
        for _, hashes, endings, offsets in tokens(batch["text"]):
            line = with_ends(own[items.of(hashes, endings)].astype(np.int64), offsets, 0)
            pairs += np.bincount(line[:-1] * classes + line[1:], minlength=len(pairs))
    yield pa.record_batch([np.arange(len(pairs)), pairs], ["pair", "n"])


def _sized_classes(batches: Iterator[pa.RecordBatch], items: Items, own: np.ndarray, classes: int) -> Iterator[pa.RecordBatch]:
    words, total = np.zeros(classes, np.int64), np.zeros(classes, np.int64)
    for batch in batches:
        k = own[items.of(batch["word"].to_numpy().view(np.uint64), batch["ending"].to_numpy())]
        words += np.bincount(k, minlength=classes)
        np.add.at(total, k, batch["n"].to_numpy())
    yield pa.record_batch([np.arange(classes), words, total], ["class", "v", "n"])


def _entropy(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Class of each item, from a matrix of item bigram counts.  Item 0 keeps class 0 for itself."""
    pairs = pairs.astype(np.float64)
    weight = pairs.sum(0) + pairs.sum(1)
    own = np.zeros(len(pairs), np.int64)
    order = 1 + np.argsort(-weight[1:], kind="stable")
    own[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[own]
    links = member.T @ pairs @ member
    to_class, from_class = pairs @ member, pairs.T @ member  # item -> class, class -> item (transposed)
    for _ in range(sweeps):
        moved = 0
        for item in order:
            if not weight[item]:
                continue
            old, self_count = own[item], pairs[item, item]
            after, before = to_class[item].copy(), from_class[item].copy()
            after[old] -= self_count
            before[old] -= self_count
            links[old] -= after
            links[:, old] -= before
            links[old, old] -= self_count
            rows, columns = links.sum(1), links.sum(0)
            # gain of adding the item to each class: changed rows and columns of the class bigram table
            gain = (_entropy(links + after) - _entropy(links)).sum(1) + (_entropy(links + before[:, None]) - _entropy(links)).sum(0)
            corner = np.diag(links)
            gain += (_entropy(corner + after + before + self_count) + _entropy(corner)
                     - _entropy(corner + after) - _entropy(corner + before))
            gain -= _entropy(rows + after.sum() + self_count) - _entropy(rows) + _entropy(columns + before.sum() + self_count) - _entropy(columns)
            # what the item adds to other classes' rows and columns is the same wherever it goes
            new = 1 + int(np.argmax(gain[1:]))
            links[new] += after
            links[:, new] += before
            links[new, new] += self_count
            if new != old:
                moved += 1
                own[item] = new
                for table, line in ((to_class, pairs[:, item]), (from_class, pairs[item])):
                    table[:, old] -= line
                    table[:, new] += line
        if moved <= len(order) // 100:
            break
    return own


@dataclass
class ClassModel:
    items: Items
    classes: np.ndarray  # class of each item
    transitions: np.ndarray  # log10 P(class | previous class)
    scale: np.ndarray  # log10 of each class's tokens
    unseen: np.ndarray  # log10 P(any word not seen in training | class)
    letters: np.ndarray  # log10 of the spelling model's probabilities
    discount: float
    total: int
    distinct: int
    texts: int
    table: np.ndarray  # hashes of the most frequent words, sorted
    counts: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.total + self.distinct + 1))

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with what its frequent words give, and one per other word in it."""
        for batch in batches:
            ids = batch["id"]
            for low, hashes, endings, offsets, letters, begin in lettered(batch["text"]):
                rows = len(offsets) - 1
                own = self.classes[self.items.of(hashes, endings)]
                line = with_ends(own, offsets, 0)
                ends = offsets[1:] + np.arange(1, rows + 1)
                moves = self.transitions[line[:-1], line[1:]]
                score = tx.sum_by_row(moves, np.append(0, ends))
                place = np.minimum(np.searchsorted(self.table, hashes), max(len(self.table) - 1, 0))
                known = self.table[place] == hashes if len(self.table) else np.zeros(len(hashes), bool)
                counts = np.where(known, self.counts[place] if len(self.table) else 0, 1)
                within = np.where(known, np.log10(counts - self.discount) - self.scale[own], 0.0)
                score += tx.sum_by_row(within, offsets)
                base = tx.sum_by_row(np.where(known, self.base(counts), 0.0), offsets) + self.base(np.array(self.texts))
                n_known = tx.sum_by_row(known, offsets) + (self.texts > 0)
                row, place = np.repeat(np.arange(rows), np.diff(offsets))[~known], np.flatnonzero(~known)
                rare, k = hashes[~known], own[~known]
                order = np.lexsort((rare, row))
                row, rare, k, place = row[order], rare[order], k[order], place[order]
                first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (rare[1:] != rare[:-1])])[:len(row)])
                times = np.diff(np.append(first, len(row)))
                zeros = np.zeros(len(first))
                codes, starts = spelling(letters, begin, place[first])
                spelled = np.add.reduceat(self.letters[codes], starts) if len(first) else zeros
                doc = np.concatenate([np.arange(rows), row[first]]) + low
                # rows that stand for a document carry no word: their key only spreads them out
                yield pa.record_batch([
                    ids.take(pa.array(doc)),
                    pa.array(np.concatenate([tx.mix(doc[:rows].astype(np.uint64) + np.uint64(1)), rare[first]]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(rows, np.int64), times])),
                    pa.array(np.concatenate([np.zeros(rows, np.int32), k[first].astype(np.int32)])),
                    pa.array(np.concatenate([np.diff(offsets) + 1, zeros.astype(np.int64)])),
                    pa.array(np.concatenate([n_known, zeros.astype(np.int64)])),
                    pa.array(np.concatenate([base, zeros])),
                    pa.array(np.concatenate([score, zeros])),
                    pa.array(np.concatenate([np.zeros(rows), spelled])),
                ], ["id", "word", "times", "class", "n_tokens", "n_known", "base_score", "score", "spelled"])


def train(texts: DataFrame, classes: int = 48, frequent: int = 1000, table_words: int = 200_000) -> tuple[ClassModel, DataFrame]:
    """The model, and the (word, n) counts of all words by hash, from a frame with a ``text`` column."""
    words = checkpointed(texts.select("text").mapInArrow(_counted_words, "word bigint, ending int, n bigint")
                         .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
    top = words.orderBy(F.desc("n"), "word").limit(table_words).select("word", "n").toArrow()
    table, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    items = Items(np.sort(table[:frequent]))
    pairs = texts.select("text").mapInArrow(lambda b: _counted_pairs(b, items), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(items.count * items.count)
    matrix[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    matrix = matrix.reshape(items.count, items.count)
    own = exchange_classes(matrix, classes)

    # every other training word joins the class that its neighbours speak for
    member = np.eye(classes)[own]
    links = member.T @ matrix @ member + 0.5
    size = np.log(links.sum(1))
    gains = np.concatenate([np.log(links), np.log(links.T)]) - size  # [code, class]
    gains = np.round(gains * (1 << 16))
    text = texts.select("text")
    contexts = checkpointed(text.mapInArrow(lambda b: _contexts(b, items, own, classes), "slot int, code int, n bigint"))
    chosen = contexts.filter("slot >= 0").repartition("slot").mapInArrow(
        lambda b: _chosen(b, gains), "slot int, class int").toArrow()
    spelled = contexts.filter("slot < 0").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    letters = np.zeros(CONTEXTS * SYMBOLS)
    letters[spelled["code"].to_numpy()] = spelled["n"].to_numpy()
    by_slot = np.full(SLOTS, NO_CLASS, np.uint8)
    by_slot[chosen["slot"].to_numpy()] = chosen["class"].to_numpy()
    items = Items(items.words, by_slot != NO_CLASS)
    own = np.append(own.astype(np.uint8), by_slot)

    stats = words.agg(F.sum("n").alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once"),
                      F.count_if(F.col("n") == 2).alias("twice")).first()
    n_texts = texts.count()
    discount = (stats.once + 1) / (stats.once + 2 * stats.twice + 2)
    tokens_of, words_of, links = np.zeros(classes), np.zeros(classes), np.zeros(classes * classes)
    sized = words.mapInArrow(lambda b: _sized_classes(b, items, own, classes), "class bigint, v bigint, n bigint").groupBy("class").agg(
        F.sum("v").alias("v"), F.sum("n").alias("n")).toArrow()
    words_of[sized["class"].to_numpy()], tokens_of[sized["class"].to_numpy()] = sized["v"].to_numpy(), sized["n"].to_numpy()
    linked = text.mapInArrow(lambda b: _counted_classes(b, items, own, classes), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    links[linked["pair"].to_numpy()] = linked["n"].to_numpy()
    links = links.reshape(classes, classes)
    share = (links.sum(0) + 1) / (links.sum() + classes)
    transitions = np.log10((links + 5 * share) / (links.sum(1, keepdims=True) + 5))
    order = np.argsort(table)
    model = ClassModel(items, own, transitions, np.log10(tokens_of + 1), np.log10((discount * words_of + 1) / (tokens_of + 1)),
                       spelling_costs(letters), discount, (stats.n or 0) + n_texts, stats.v + (n_texts > 0), n_texts, table[order], counts[order])
    return model, words.select("word", "n")


def score_texts(docs: DataFrame, model: ClassModel, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score, perplexity); scores are log10 probabilities.

    ``base_score`` is that of single words with one added to every count.
    """
    parts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        model.scan, "id bigint, word bigint, times bigint, class int, n_tokens bigint, n_known bigint, base_score double, score double, spelled double")
    unseen = F.element_at(F.lit(model.unseen.tolist()), F.col("class") + 1)
    scale = F.element_at(F.lit(model.scale.tolist()), F.col("class") + 1)
    seen, n, times = F.col("n").isNotNull(), F.coalesce("n", F.lit(0)), F.col("times")
    base = F.log10((n + 1) / F.lit(float(model.total + model.distinct + 1)))
    own = F.when(seen, F.log10(n - model.discount) - scale).otherwise(unseen + F.col("spelled"))
    summed = parts.join(words, "word", "left").groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(seen, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + times * base).alias("base_score"), F.sum(F.col("score") + times * own).alias("score"))
    return summed.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"),
                         "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    model, words = train(docs.filter(~out))
    return score_texts(docs, model, words).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
