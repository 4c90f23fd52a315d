from __future__ import annotations

import random

import pytest

from gatehouse.llm.mixing import mix_sources
from tests.llm.samples import ODD, documents, sentences


def targets(sizes, weights, budget, most):
    """Targets by dealing again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    rest = budget * sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]
        open_ -= full
    return target


def test_sources_come_near_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(sentences(rng, rng.randint(1, 9))), "en", rng.choice(["b", "a", None, "ä", "Z", "b", "b"]), 0) for i in range(800)]
    df = documents(spark, rows, clashing=True)
    got = mix_sources(df).collect()
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want, source_of = targets(sizes, (5, 2, 1), 1.5, 2.0), {r[0]: r[3] for r in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = source_of[r.doc_id]
        assert r.target == pytest.approx(want[source]) and r.source_size == sizes[source] and 0 <= r.times <= 2
        taken[source] += r.times * r.size
    assert len(got) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 60 for s in sizes)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(df.repartition(7)).collect()))


def test_better_documents_come_first(spark):
    rows = [(i, "plain words only here" if i % 2 else "12 34 56 78 90 !! ??", "en", "a" if i < 4000 else "b", 0) for i in range(8000)]
    taken = mix_sources(documents(spark, rows), budget=0.5, weights=(1, 1)).where("times > 0").selectExpr("avg(doc_id % 2)").first()[0]
    assert taken > 0.55


def test_odd_rows(spark):
    got = mix_sources(documents(spark, ODD)).collect()
    assert len(got) == len(ODD) and all(r.times <= 2 for r in got)
    assert mix_sources(documents(spark, ODD).limit(0)).count() == 0
    assert {r.target for r in mix_sources(documents(spark, ODD[:3])).collect()} == {0.0}
