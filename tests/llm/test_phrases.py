"""Phrases against plain counting of every word run."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm import phrases
from deskpulse.llm.phrases import mine_phrases

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, top, min_count, longest):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    hidden = {(lang, p[i:j]) for (lang, p), a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and a >= counts[lang, p[i:j]]}
    out = []
    for lang in n:
        rows = []
        for (own, p), a in found.items():
            if own == lang and (own, p) not in hidden:
                score, _, left, right = min((1000 * a * n[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k,
                                             counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    """Made-up texts with repeats, ties, overlaps, punctuation, missing languages and texts, and clashing columns."""
    rows = [("en", "Red red RED red. New York City hall; new\tYork city\nhall of new york"), ("en", None), (None, "un deux, un deux trois un deux"),
            ("en", ""), ("fr", "  .. !"), ("en", "é É new york é É"), ("und", "un deux trois"), ("de", "a b a b a b a b"), ("en", "new york city hall")] * 3
    rows.append(("en", "x y " * 4000))
    docs = spark.createDataFrame([(i, a, b, 1, "n") for i, (a, b) in enumerate(rows)], "size int, lang string, text string, a int, w0 string")
    for top, least, longest in ((50, 3, 5), (2, 2, 3), (50, 7, 4)):
        got = sorted(tuple(r) for r in mine_phrases(docs.repartition(5), top, least, longest).collect())
        assert got == plain(rows, top, least, longest)


@pytest.mark.parametrize("rows", [[], [("en", None)], [("en", "one two three")]])
def test_nothing_frequent(spark, rows):
    assert mine_phrases(spark.createDataFrame(rows, "lang string, text string")).count() == 0


@pytest.mark.parametrize("held", [1 << 20, 4])
def test_windows_are_counted_over_the_blocks_of_a_task(monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD_WINDOWS", held)
    every = np.full(phrases.BITMAP // 64, ~np.uint64(0))
    batches = [pa.record_batch([["en", "de"][::step], ["a b c", "a b c"][::step]], ["lang", "text"]) for step in (1, -1) * 10]
    rows = [r for b in phrases._counted_windows(iter(batches), every, 2) for r in b.to_pylist()]
    total = Counter()
    for r in rows:
        total[r["lang"], r["w0"], r["w1"]] += r["n"]
    assert total == {(lang, *w): 20 for lang in ("de", "en") for w in (("a", "b"), ("b", "c"), ("c", ""))}
    assert len(rows) == 6 or held == 4
