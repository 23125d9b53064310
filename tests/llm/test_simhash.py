"""Fingerprints bit by bit, trie pairs against all pairs, groups against a plain search."""

from __future__ import annotations

import random
import re

import corpora
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from deskpulse.llm import simhash as sh
from deskpulse.llm.components import checkpointed, connected_components, join_hot_keys


def fingerprint(text, k=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + k]) for i in range(max(len(found) - k + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("distance", [2, 3])
def test_groups_equal_a_plain_search(spark, distance):
    rows = corpora.documents(seed=3)
    found = sh.near_duplicates(spark.createDataFrame(rows, corpora.SCHEMA), distance).collect()
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance]
    assert {r.doc_id: r.component_id for r in found} == groups(close, prints)


def test_trie_pairs_equal_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 44, (40, 30)).astype(np.uint64)
    values = np.unique(np.concatenate([base, (base[:, None] ^ flips).ravel(), base ^ flips[:, 0] ^ flips[:, 1]]))
    keys = values >> np.uint64(44)
    a, b = sh.trie_pairs(values, keys, 20, 2)
    found = {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())}
    assert len(found) == len(a)
    distance = np.bitwise_count(values[:, None] ^ values[None, :])
    want = np.argwhere((distance <= 2) & (keys[:, None] == keys[None, :]))
    assert found == {(i, j) for i, j in want.tolist() if i < j}


def test_one_document_of_each_group_stays(spark):
    rows = corpora.documents(seed=4)
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", *rows[0][2:])], corpora.SCHEMA)
    kept = sh.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = sorted(k for k, v in groups(close, prints).items() if k == v)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == want
    assert kept.filter("doc_id is null").count() == 1
    assert sh.near_duplicates(docs.limit(0)).count() == 0


def test_other_texts_under_a_repeated_id_stay(spark):
    texts = {k: corpora.sentence(random.Random(i), 40) for i, k in enumerate("TU")}
    docs = spark.createDataFrame([(3, texts["T"]), (7, texts["T"]), (7, texts["U"]), (7, texts["U"])], "doc_id bigint, text string")
    assert sorted(map(tuple, sh.keep_one_per_group(docs).collect())) == [(3, texts["T"]), (7, texts["U"])]


def test_rows_of_a_hot_key_stay_in_their_tasks(spark):
    """One key has a third of all rows."""
    rows = checkpointed(spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("a"), "id").repartition(8))
    table = rows.groupBy("a").agg(F.max("id").alias("m"), F.count("*").alias("n"))
    found = join_hot_keys(rows, table, "a", "n", hot_rows=1000)
    assert found.groupBy("a").agg(F.count("*").alias("n"), F.max("m").alias("m")).exceptAll(table.select("a", "n", "m")).count() == 0
    tasks = found.filter("a = 0").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 10_000 and max(r["count"] for r in tasks) < 2000
    hub = spark.range(1, 5000).select(F.lit(0).alias("a"), F.col("id").alias("b"))
    assert connected_components(hub, hot_rows=100).groupBy("component").count().collect() == [(0, 4999)]


def test_components_of_long_chains_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (None, 3), (9, 8)]
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint"))
    real = [(a, b) for a, b in pairs if a is not None and a != b]
    want = groups(real, {n for p in real for n in p})
    rows = found.groupBy("node").agg(F.collect_list("component").alias("c")).collect()
    assert {r.node: r.c[0] for r in rows} == {k: v for k, v in want.items() if k != v}
    assert all(len(r.c) == 1 for r in rows)
