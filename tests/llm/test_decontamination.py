"""Benchmark text is found by a plain scan over word lists, and removed."""

from __future__ import annotations

import re

import corpora
import pytest

from deskpulse.llm import decontamination as dc

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, n):
    found, hit, named = words(text), set(), set()
    for item, body in items:
        w = words(body)
        size = min(n, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for at in range(len(found) - size + 1):
                if found[at:at + size] == w[i:i + size]:
                    hit.update(range(at, at + size))
                    if item is not None:
                        named.add(str(item))
    return len(found), len(hit), sorted(named)


@pytest.fixture
def items():
    rows = corpora.documents()
    long = [r[1] for r in rows if r[1] and len(r[1].split()) > 30]
    return [(10, long[0]), (9, long[3].upper().replace(" ", "--")), (9, long[3]), (2, "w1"), (3, "W2, w3!"), (4, None), (5, ""),
            (None, "w4"), (6, "ß 漢字"), (7, "never seen words here")]


def test_hits_equal_a_plain_scan(spark, items):
    rows = corpora.documents()
    docs = spark.createDataFrame(rows, corpora.SCHEMA)
    found = dc.find_benchmark_text(docs, spark.createDataFrame(items, "item_id bigint, text string"), n=10).collect()
    assert len(found) == len(rows)
    for row in found:
        hits = row.benchmark_hits
        assert (hits.n_words, hits.n_hit, hits["items"]) == expected(row.text, items, 10)
        cut = [row.text.encode()[s.start:s.end].decode() for s in hits.spans]
        assert sum(len(words(c)) for c in cut) == hits.n_hit


def test_items_without_an_id_are_removed_too(spark):
    docs = spark.createDataFrame([(1, "before some leaked words after"), (2, "nothing of it")], "doc_id bigint, text string")
    bench = spark.createDataFrame([(None, "some leaked words")], "item_id bigint, text string")
    assert [r.doc_id for r in dc.remove_benchmark_text(docs, bench).collect()] == [2]
    hits = dc.find_benchmark_text(docs, bench).filter("doc_id = 1").first().benchmark_hits
    assert hits.n_hit == 3 and hits["items"] == []


def test_removal_by_document_and_by_span(spark, items):
    docs = spark.createDataFrame(corpora.documents(), corpora.SCHEMA)
    bench = spark.createDataFrame(items[:3], "item_id bigint, text string")
    clean = {r.doc_id for r in dc.remove_benchmark_text(docs, bench).collect()}
    assert clean == {r[0] for r in corpora.documents() if not expected(r[1], items[:3], 10)[1]}
    cut = dc.remove_benchmark_text(docs, bench, unit="spans")
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert all(expected(r.text, items[:3], 10)[1] == 0 for r in cut.collect())


def test_empty_tables_and_size_limit(spark, items):
    docs = spark.createDataFrame(corpora.documents(), corpora.SCHEMA)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    assert dc.remove_benchmark_text(docs, bench.limit(0)).count() == docs.count()
    assert dc.find_benchmark_text(docs.limit(0), bench).count() == 0
    with pytest.raises(ValueError, match="suites"):
        dc.benchmark_windows(bench, max_benchmark_bytes=10)


