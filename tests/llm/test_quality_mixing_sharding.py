"""Held-out accuracy of the quality model, laws of the mixture, balance of the shards."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import corpora
import numpy as np
import pytest

from deskpulse.llm import mixing, quality, sharding


def labelled(count=400):
    """Invented good and bad texts: bad ones shout or carry symbols."""
    rng = random.Random(2)
    rows = []
    for i in range(count):
        text = corpora.sentence(rng, rng.randrange(20, 80), 5000)
        good = i % 4 != 0
        if not good:
            text = text.upper().replace(" ", "!! ") if i % 8 else text.replace(" ", "%%% ")
        rows.append((i, text, int(good)))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = labelled()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5] + [(9999, 1), (3, None)], "doc_id bigint, quality int")
    model = quality.train_quality_model(docs, labels, per_class=100)
    scored = quality.with_quality_score(docs, model).collect()
    right = [(r.quality_score >= 0.5) == bool(rows[r.doc_id][2]) for r in scored if r.doc_id % 5 == 0]
    assert np.mean(right) > 0.95
    odd = quality.with_quality_score(spark.createDataFrame(corpora.documents(), corpora.SCHEMA), model).collect()
    assert len(odd) == len(corpora.documents()) and all(0 <= r.quality_score <= 1 for r in odd)
    assert quality.with_quality_score(docs.limit(0), model).count() == 0


def test_score_equals_the_shares_of_the_text():
    import pyarrow as pa

    rng = np.random.default_rng(0)
    model = quality.QualityModel(rng.normal(size=1 << quality.BUCKET_BITS).astype(np.float32), 0.25)
    texts = pa.array([r[1] for r in corpora.documents()])
    for score, row in zip(model.score(texts).to_pylist(), quality.ngram_shares(texts).to_pylist()):
        logit = float(np.dot(model.logits[row["buckets"]], row["shares"])) + 0.25 if row["buckets"] else 0.25
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)


def test_training_needs_both_classes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id bigint, text string")
    with pytest.raises(ValueError, match="both"):
        quality.train_quality_model(docs, spark.createDataFrame([(1, 1), (2, 1)], "doc_id bigint, quality int"))


def test_mixture_repeats_small_sources_and_keeps_every_document(spark):
    rng = random.Random(8)
    rows = [(i, corpora.sentence(rng, 20), "big" if i % 10 < 6 else "mid" if i % 10 < 9 else None) for i in range(1000)]
    docs = spark.createDataFrame([*rows, (2000, None, "empty"), (2001, "", "big")], "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs, max_repeats=3.0, block_words=1000).collect()
    passes = defaultdict(list)
    for r in mixed:
        passes[r.doc_id].append(r.mix_pass)
    assert set(passes) == {r[0] for r in rows} | {2000, 2001}
    assert all(sorted(p) == list(range(len(p))) for p in passes.values())
    words = Counter()
    for r in mixed:
        words[r.source] += len((r.text or "").split())
    assert words["big"] == 12000
    assert words[None] == pytest.approx(3 * 2000, rel=0.02)
    weights = {r.source: r.mix_weight for r in mixed}
    total = sum(words.values())
    assert all(weights[s] == pytest.approx(words[s] / total, abs=0.01) for s in words)
    places = Counter((r.source, r.mix_block, r.mix_place, r.mix_pass) for r in mixed)
    assert max(places.values()) == 1


def test_exponent_reaches_the_target_entropy(spark):
    totals = spark.createDataFrame([("a", 9000), ("b", 900), ("c", 100)], "mix_source string, source_words bigint")
    exponent = mixing.find_exponent(totals, target_entropy=1.2)
    weights = np.array([0.9, 0.09, 0.01]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.2, abs=1e-4)
    assert mixing.find_exponent(totals, target_entropy=5) == 0.0
    assert mixing.find_exponent(totals.limit(0)) == 1.0


def test_repeats_stay_bounded_with_a_target_entropy(spark):
    docs = spark.createDataFrame([(i, "a b c d " * 500, "big") for i in range(50)] + [(100, "two words", "tiny")], "doc_id bigint, text string, source string")
    passes = Counter(r.doc_id for r in mixing.mix_sources(docs, target_entropy=1.0, max_repeats=4.0).collect())
    assert passes[100] in (4, 5) and passes[0] == 1


def test_mixture_of_odd_rows(spark):
    docs = spark.createDataFrame(corpora.documents(), corpora.SCHEMA)
    assert {r.doc_id for r in mixing.mix_sources(docs).collect()} == {r[0] for r in corpora.documents()}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_balanced_whole_and_gapless(spark):
    rows = corpora.documents(count=300)
    docs = spark.createDataFrame([*rows, rows[5], (None, "no id", *rows[0][2:])], corpora.SCHEMA)
    for pieces in (500_000, 10):
        found = sharding.assign_shards(docs, shards=5, rows_per_task=pieces).collect()
        assert len(found) == docs.count()
        shards, texts, slots = Counter(), defaultdict(set), defaultdict(list)
        for r in found:
            assert r["size"] == len((r.text or "").encode()) + 8 and r.text_crc32 == zlib.crc32((r.text or "").encode())
            shards[r.shard] += r["size"]
            texts[r.text or ""].add(r.shard)
            slots[r.shard].append(r.slot)
        assert set(shards) == set(range(5)) and max(shards.values()) - min(shards.values()) < 100
        assert all(len(s) == 1 for s in texts.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_levels_of_differencing_balance_as_one(spark):
    rng = random.Random(3)
    groups = spark.createDataFrame([(i, rng.randrange(100, 5000)) for i in range(3000)], "key bigint, bytes bigint")
    for fan in (3, 1000):
        found = sharding.balanced_groups(groups, 6, groups_per_task=100, fan=fan).join(groups, "key").collect()
        sums = Counter()
        for r in found:
            sums[r.shard] += r.bytes
        assert len(found) == 3000 and len(sums) == 6 and max(sums.values()) - min(sums.values()) < 20


def test_shuffled_slots_part_repeated_documents(spark):
    rows = [(i % 100, f"text {i % 100}") for i in range(1000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=2, shuffle=5).orderBy("shard", "slot").collect()
    assert sorted(r.slot for r in found if r.shard == 0) == list(range(sum(r.shard == 0 for r in found)))
    assert sum(a.doc_id == b.doc_id for a, b in zip(found, found[1:])) < 60


def test_differencing_keeps_sums():
    rng = np.random.default_rng(1)
    sums = rng.integers(0, 1000, (50, 6))
    goes, total = sharding.difference(sums)
    shards = np.zeros(6, np.int64)
    np.add.at(shards, goes, sums)
    assert (np.sort(goes, axis=1) == np.arange(6)).all()
    assert (shards == total).all() and total.max() - total.min() < 20
