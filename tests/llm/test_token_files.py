"""Token files read back to the tokenizer's own ids, in id order and in equal-length sequences."""

from __future__ import annotations

import os
import zlib

import corpora
import numpy as np
import pytest
from tokenizers import Tokenizer

from deskpulse.llm import token_files as tf
from deskpulse.session import run_folder


@pytest.mark.parametrize("name, by_word, kind", [("word_bpe_49k.json", True, np.uint16), ("byte_bpe_50k.json", False, np.uint16)])
def test_round_trip(spark, name, by_word, kind):
    rows = [*corpora.documents(), (5000, "Ünïcode space line <|endoftext|> it's\x1cok é ÉCOLE", *[None] * 7)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", *[None] * 7)], corpora.SCHEMA)
    path, file = run_folder(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], name)
    tf.write_token_files(docs, path, file, by_word, length=64, file_tokens=500, partitions=3)

    tokenizer = Tokenizer.from_file(file)
    ordered = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    want, start = [], 0
    for r in ordered:
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = [tuple(r) for r in tf.read_documents(spark, path).orderBy("start").collect()]
    assert got == want

    files = [tf.read_sequences(bytes(r.content)) for r in spark.read.format("binaryFile").load(path).collect()]
    assert len(files) > 3 and all(t["ids"].type.list_size == 64 for t in files)
    assert all(c.flatten().to_numpy().dtype == kind for t in files for c in t["ids"].chunks)
    assert sum(sum(c.flatten().to_numpy(zero_copy_only=False).sum() for c in t["mask"].chunks) for t in files) == start


def test_empty_table(spark):
    path = run_folder(spark, "tokens")
    docs = spark.createDataFrame([], corpora.SCHEMA)
    tf.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), True)
    assert tf.read_documents(spark, path).count() == 0
