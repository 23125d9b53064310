"""The class model is a probability distribution, scores as stated, and beats single words on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import corpora
import numpy as np
import pytest

from deskpulse.llm import language_model as lm


def corpus():
    """Two invented languages: words of one never stand in a text of the other."""
    rng = random.Random(6)
    return [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(300) if rng.random() < 0.9 else rng.randrange(10**6)}{'xy'[i % 2]}"
                         for _ in range(rng.randrange(20, 90)))) for i in range(300)]


@pytest.fixture(scope="module")
def trained(spark):
    rows = [*corpus(), (900, None), (901, ""), (902, "A0X\x0ba0x\t a0x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    model, words = lm.train(docs.filter("doc_id % 7 != 2"), classes=8, frequent=100, table_words=150)
    return rows, model, lm.score_texts(docs, model, words).collect()


def test_single_word_scores_and_counts(trained):
    rows, model, found = trained
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))


def test_classes_raise_the_score_of_held_out_text(spark, trained):
    """Two classes, one of them for ends, leave a model of single words with the same share for unseen ones.

    ``base_score`` gives every unseen word as much as a word seen once would get, so it is a fair measure for
    texts of seen words only.
    """
    rows, _, found = trained
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    single = lm.score_texts(docs, *lm.train(docs.filter("doc_id % 7 != 2"), classes=2, frequent=100, table_words=150)).collect()
    out, plain = (sum(r.score for r in x if r.doc_id % 7 == 2) for x in (found, single))
    assert out > 0.95 * plain
    seen = {w for i, t in rows if i % 7 != 2 for w in (t or "").lower().split()}
    texts = [(i, " ".join(w for w in (t or "").lower().split() if w in seen)) for i, t in rows if i % 7 == 2]
    scored = lm.score_texts(spark.createDataFrame(texts, "doc_id bigint, text string"),
                            *lm.train(docs.filter("doc_id % 7 != 2"), classes=8, frequent=100, table_words=150)).collect()
    assert sum(r.score for r in scored) > 0.92 * sum(r.base_score for r in scored)
    assert all(r.score < 0 and r.perplexity > 1 for r in found)


def test_unseen_words_share_their_probability_by_spelling(spark, trained):
    rows, model, _ = trained
    assert np.allclose((10 ** model.letters).reshape(lm.CONTEXTS, lm.SYMBOLS).sum(1), 1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    words = docs.sparkSession.createDataFrame([], "word bigint, n bigint")
    texts = spark.createDataFrame([(1, "a777777x"), (2, "q#w$e"), (3, "a777777xa777777x")], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in lm.score_texts(texts, model, words).collect()}
    assert score[1] > score[2] + 1 and score[1] > score[3] + 5


def test_rare_words_join_the_class_of_their_contexts(spark):
    """Invented words that all end alike: nouns stand after determiners, verbs after nouns."""
    rng = random.Random(4)
    rows = [(i, " ".join(f"{rng.choice(['the', 'one'])} n{rng.randrange(400)}zz v{rng.randrange(400)}zz" for _ in range(30))) for i in range(300)]
    model, _ = lm.train(spark.createDataFrame(rows, "doc_id bigint, text string"), classes=5, frequent=40)
    import pyarrow as pa
    kinds = []
    for kind in "nv":
        _, hashes, endings, _ = next(lm.tokens(pa.array([" ".join(f"{kind}{i}zz" for i in range(400))])))
        kinds.append(Counter(model.classes[model.items.of(hashes, endings)].tolist()))
    assert sum((kinds[0] & kinds[1]).values()) <= 40  # of 800


def test_probabilities_sum_to_one(spark, trained):
    rows, model, _ = trained
    assert np.allclose((10 ** model.transitions).sum(1), 1)
    counts = Counter(w for i, t in rows if i % 7 != 2 for w in (t or "").lower().split())
    within = 10 ** model.unseen
    import pyarrow as pa
    for word, n in counts.items():
        _, hashes, endings, _ = next(lm.tokens(pa.array([word])))
        k = model.classes[model.items.of(hashes, endings)][0]
        within[k] += (n - model.discount) / 10 ** model.scale[k]
    assert np.allclose(within, 1)


def test_exchange_raises_the_likelihood():
    rng = np.random.default_rng(3)
    kind = np.arange(60) % 3
    pairs = rng.poisson(np.where((kind[:, None] + 1) % 3 == kind[None, :], 30, 1))
    found = lm.exchange_classes(pairs, 4)
    for k in range(3):
        assert len(set(found[1:][kind[1:] == k])) == 1
    assert len(set(found[1:])) == 3 and found[0] == 0


def test_odd_tables(spark):
    docs = spark.createDataFrame(corpora.documents(), corpora.SCHEMA)
    model, words = lm.train(docs.limit(0))
    assert all(r.n_known == 0 for r in lm.score_texts(docs, model, words).collect())
    assert lm.score_texts(docs.limit(0), model, words).count() == 0
