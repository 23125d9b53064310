"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are encoded in ascending order of their id, each followed by an end
id, and packed one after another into sequences of ``length`` ids.  A file
holds whole documents; the rest of its last sequence is padding.  Its columns:

- ``ids``: fixed-size list of unsigned integers, as narrow as the vocabulary
  allows,
- ``mask``: fixed-size list of booleans, false for padding,
- ``ends``: the documents that end in the sequence, as id and place after
  their last token.

All lists of a column have one length, so sequence i lies at a known place of
a mapped file and is read without a copy.

Spark writes the files through its own committer to any store it can reach:
each row of a text table is one whole Arrow file.  The magic bytes that close
an Arrow file are given as the line separator, so they end each file as the
format asks.

Null and empty texts have only the end id.  Documents without an id come
first.  Repeated ids keep one entry per row.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.components import checkpointed
from deskpulse.session import run_folder
from deskpulse.sources.tables import read_table

MAGIC = b"ARROW1"
CACHED_WORDS = 900_000

# Words of these characters are lower-cased and cut into the pieces below by the word tokenizer.
LATIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LATIN_PIECES = re.compile("'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class Encoder:
    """A tokenizer that remembers the ids of words it has seen.

    ``by_word`` says that the tokenizer ignores case, drops white space and
    encodes runs of letters, single digits and runs of other characters each
    on its own.  A text's ids are then those of its words, and a Latin word's
    ids those of its pieces, which far fewer words bring anew.
    """

    def __init__(self, definition: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.by_word = Tokenizer.from_str(definition), by_word
        if by_word:
            marks = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
            self.marks = re.compile("|".join(marks) or "(?!)")  # such as <|endoftext|>: one id, never cut
            self.cut = Tokenizer.from_str(definition)  # for pieces: nothing is left to normalise or split
            self.cut.normalizer = normalizers.Sequence([])
            self.cut.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def _encode(tokenizer, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        latin, other = {}, {}
        for word in words:
            text = word.decode()
            if LATIN_WORD.fullmatch(text) and not self.marks.search(text):
                latin[word] = LATIN_PIECES.findall(text.lower())
            else:
                other[word] = text
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        new = list({p for pieces in latin.values() for p in pieces}.difference(self.pieces))
        self.pieces.update(zip(new, self._encode(self.cut, new)))
        self.known.update((word, b"".join([self.pieces[p] for p in pieces])) for word, pieces in latin.items())
        self.known.update(zip(other, self._encode(self.tokenizer, list(other.values()))))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._encode(self.tokenizer, [text])[0]
        words = text.encode().split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if new := list(set(words).difference(self.known)):
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(1)
def _encoder(definition: str, by_word: bool) -> Encoder:
    return Encoder(definition, by_word)  # kept while a Python worker lives


def arrow_file(documents: list[tuple[int | None, np.ndarray]], length: int, kind: type, place: dict[str, str]) -> bytes:
    """Pack (id, tokens) documents into the bytes of one file; ``place`` goes to its metadata."""
    ends = np.cumsum([len(t) for _, t in documents])
    rows = int(-(-ends[-1] // length))
    ids = np.zeros(rows * length, kind)
    ids[:ends[-1]] = np.concatenate([t for _, t in documents])
    row, last = np.divmod(ends - 1, length)
    entries = pa.StructArray.from_arrays(
        [pa.array([d for d, _ in documents], pa.int64()), pa.array(last + 1, pa.int32())], ["document", "end"])
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
        pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < ends[-1]), length),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), entries),
    ]
    table = pa.table(columns, ["ids", "mask", "ends"]).replace_schema_metadata(place)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as file:
        file.write_table(table)
    return sink.getvalue().to_pybytes()


def _files(batches: Iterator[pa.RecordBatch], definition: str, by_word: bool, end_id: int, length: int,
           file_tokens: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition, by_word)
    kind = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    held, tokens, number = [], 0, 0

    def packed():
        place = {"part": str(TaskContext.get().partitionId()), "number": str(number)}
        return pa.record_batch([pa.array([arrow_file(held, length, kind, place)[:-len(MAGIC)]], pa.binary())], ["file"])

    for batch in batches:
        for document, text in zip(batch["id"].to_pylist(), batch["text"]):
            ids = np.frombuffer(encoder.encode(text.as_py() or ""), "<u4")
            held.append((document, np.append(ids, end_id).astype(kind)))
            tokens += len(ids) + 1
            if tokens >= file_tokens:
                yield packed()
                held, tokens, number = [], 0, number + 1
    if held:
        yield packed()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, by_word: bool, end_id: int = 1,
                      length: int = 2048, file_tokens: int = 2_000_000, partitions: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents and write them below ``path``, which must not exist yet."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = [partitions] if partitions else []
    files = own.repartitionByRange(*parts, "id").sortWithinPartitions("id").mapInArrow(
        lambda batches: _files(batches, definition, by_word, end_id, length, file_tokens), "file binary")
    (files.select(F.col("file").cast("string")).write.option("lineSep", MAGIC.decode())
     .option("maxRecordsPerFile", 1).option("compression", "none").text(path))


def read_sequences(content: bytes) -> pa.Table:
    """The sequences of one file."""
    return pa.ipc.open_file(pa.BufferReader(content)).read_all()


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            table = read_sequences(content.as_buffer())
            part, number = (int(table.schema.metadata[k]) for k in (b"part", b"number"))
            length = table.schema.field("ids").type.list_size
            ids = np.concatenate([c.flatten().to_numpy() for c in table["ids"].chunks])
            ends = table["ends"].combine_chunks()
            sequence = np.repeat(np.arange(len(ends)), ends.value_lengths().to_numpy())
            documents = ends.flatten()
            after = sequence * length + documents.field("end").to_numpy()
            before = np.append(0, after[:-1])
            crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(before, after)]
            rows = len(documents)
            yield pa.record_batch(
                [pa.array(np.full(rows, part)), pa.array(np.full(rows, number)), documents.field("document"),
                 pa.array(before), pa.array(after - before), pa.array(crc, pa.int64())],
                ["part", "number", "doc_id", "place", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    rows = checkpointed(files.mapInArrow(
        _documents, "part bigint, number bigint, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"))
    sizes = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("a"))
    own = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("b", F.coalesce(F.sum("n").over(own), F.lit(0))).join(parts, "part")
    return rows.join(starts.select("part", "number", (F.col("a") + F.col("b")).alias("before")), ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and list where each document lies in them."""
    path = run_folder(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, by_word=True)
    return read_documents(spark, path)
