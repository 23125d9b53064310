"""Links and groups of vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm import vectors


def test_links_and_groups_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    points = np.concatenate([base[rng.integers(0, 40, 700)] + rng.normal(size=(700, 16)) * 0.25, rng.normal(size=(300, 16))]).astype(np.float32)
    points[10:40] = points[9]
    labels = rng.integers(0, 2, len(points))
    rows = [(i, p.tolist(), int(k)) for i, (p, k) in enumerate(zip(points, labels))]
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [None] * 16, 0), (5003, [float("nan")] * 16, 0), (5004, points[9].tolist(), None),
           (5005, [1.0, 2.0], 1), (5006, [], 1), (5007, [float("inf")] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.link_vectors(table, shard_rows=150).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, *_ in odd)

    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    counts = np.array([found[i].n_links for i in range(len(points))])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.95 * linked.sum()
    assert counts.sum() % 2 == 0  # both ends of a link count it
    group = np.arange(len(points))
    while (new := np.minimum(group, np.where(linked, group, len(group)).min(1))).tolist() != group.tolist():
        group = new
    same = np.mean([found[i].component_id == g for i, g in enumerate(group)])
    assert same > 0.95
    assert all(found[i].kept == (found[i].component_id == i) for i in found)


def test_dense_group_larger_than_its_shards(spark):
    rng = np.random.default_rng(6)
    points = (rng.normal(size=16) + rng.normal(size=(3000, 16)) * 0.02).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id bigint, embedding array<float>, label int")
    found = vectors.link_vectors(table, shard_rows=30).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(2999, 0)}


def test_near_vectors_without_links_are_not_compared(spark):
    """All cosines lie near 0.85, below the threshold: no vector visits another shard, whatever their number."""
    rng = np.random.default_rng(9)
    for count in (500, 2000):
        noise = rng.normal(size=(count, 256))
        points = np.sqrt(0.85) * np.eye(257)[256] + np.sqrt(0.15) * np.pad(noise / np.linalg.norm(noise, axis=1, keepdims=True), ((0, 0), (0, 1)))
        rows = spark.createDataFrame([(1, i, 1, p.tolist()) for i, p in enumerate(points)], "kind bigint, node bigint, copies bigint, vector array<double>")
        centres = {1: (np.arange(count // 50), vectors.unit_rows(pa.array(points[::50].tolist())))}
        assert vectors.shards_of(rows, centres, 4, 0.93).filter("size(visits) > 0").count() == 0


def test_low_recall_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_recall", lambda *_: 0.5)
    table = spark.createDataFrame([(i, [1.0, float(i)], 1) for i in range(20)], "vec_id bigint, embedding array<float>, label int")
    with pytest.raises(RuntimeError, match="0.5000 of the links"):
        vectors.link_vectors(table)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vectors.link_vectors(table).count() == 0
