"""Repeated strings are found byte by byte as by a plain scan, with small buckets and boundaries."""

from __future__ import annotations

import random

import corpora
import numpy as np
import pytest

from deskpulse.llm import substrings as ss


def expected(rows, length):
    """What stays of each text, and the runs removed, from a table of every string's first place."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[doc] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.fixture
def rows():
    rng = random.Random(12)
    texts = [(r[0], r[1]) for r in corpora.documents(seed=9)]
    line = "a common line that is a little shorter than what counts as repeated text"
    texts += [(1000 + i, f"{corpora.sentence(rng, 9)} {line} {corpora.sentence(rng, 9)}") for i in range(60)]
    texts += [(2000, "ab" * 300), (2001, "ab" * 200 + "c"), (2002, "é" * 200), (None, texts[3][1])]
    return texts


@pytest.mark.parametrize("at_once", [1 << 20, 500])
def test_removed_bytes_equal_a_plain_scan(spark, rows, at_once, monkeypatch):
    whole = ss._sorted_bucket

    def small(batches, length):
        ss.SORTED_SUFFIXES = at_once
        return whole((b.slice(i, 20) for b in batches for i in range(0, b.num_rows, 20)), length)

    monkeypatch.setattr(ss, "_sorted_bucket", small)
    found = ss.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest)) for r in found}
    want = expected(rows, 100)
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {}
    assert len(found) == len(rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame(corpora.documents()[:30], corpora.SCHEMA)
    assert ss.without_repeats(docs.limit(0)).count() == 0
    twice = ss.without_repeats(docs.unionByName(docs)).collect()
    assert sorted(twice) == sorted(ss.without_repeats(docs).collect())


def test_text_above_the_limit_is_an_error():
    size = (1 << 28) + 1
    with pytest.raises(ValueError, match="longer than"):
        ss.find_anchors(np.zeros(size, np.uint8), np.array([0, size]), 100)
