from __future__ import annotations

import random

import numpy as np
import pytest

from gatehouse.llm import hamming_search
from gatehouse.llm.hamming_search import SegmentIndex, nearest_codes


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]  # equal codes, more than k
    df = spark.createDataFrame([*rows, (900, None), (None, rows[0][1]), rows[3]], "vec_id long, embedding array<float>").selectExpr(
        "*", "1 AS id", "2 AS code", "3 AS query")
    queries = [r for r in rows if r[0] % 10 == 0]
    got = {}
    for width in (6, None):
        for r in nearest_codes(df, df.where("vec_id % 10 = 0"), bits=24, k=5, width=width).collect():
            got.setdefault((width, r.query_id), []).append((r["rank"], r.distance, r.neighbour_id))
    for query_id, query in queries:
        if query_id >= 900:
            continue
        want = sorted((sum((a > 0) != (b > 0) for a, b in zip(query, v)), i) for i, v in rows if i != query_id)[:5]
        for width in (6, None):
            assert [x[1:] for x in sorted(got[width, query_id])] == want


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(1, [1.0, -1.0]), (2, [1.0]), (3, [-1.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest_codes(df, df, bits=2, k=10).collect()
    assert sorted((r.query_id, r.neighbour_id, r.distance) for r in got) == [(1, 2, 0), (1, 3, 2), (2, 1, 0), (2, 3, 2), (3, 1, 2), (3, 2, 2)]
    assert nearest_codes(df.limit(0), df.limit(0), bits=2).count() == 0


@pytest.mark.parametrize("bits,width", [(64, 10), (60, 12), (8, 8)])
def test_a_block_gives_off_only_the_nearest_codes(bits, width):
    """However many codes are looked at, and of equally far ones the first."""
    rng = np.random.default_rng(3)
    signs = rng.random((3000, bits)) < 0.5
    codes = np.stack([signs[:, i:i + width] @ (1 << np.arange(len(signs[0, i:i + width]))) for i in range(0, bits, width)], 1).astype(np.int32)
    sizes = rng.integers(1, 4, len(codes))
    index = SegmentIndex(codes, sizes, width)
    for q in range(0, 3000, 300):
        rows, distances = index.nearest(codes[q], 11)
        want = (signs ^ signs[q]).sum(1)
        order = np.lexsort([np.arange(len(want)), want])
        assert len(rows) < 22 and sizes[rows].sum() >= 11
        assert rows.tolist() == order[:len(rows)].tolist() and distances.tolist() == want[rows].tolist()


def test_neighbours_in_other_blocks(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "BLOCK", 70)
    rng = random.Random(8)
    rows = [(f"v{i}", [rng.gauss(0, 1) for _ in range(40)]) for i in range(400)]
    df = spark.createDataFrame(rows, "vec_id string, embedding array<float>")
    got = {}
    for r in nearest_codes(df, df.limit(70), bits=40, k=4).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    assert len(got) == 70
    vectors = dict(rows)
    for q, found in got.items():
        assert found == sorted((sum((a > 0) != (b > 0) for a, b in zip(vectors[q], v)), i) for i, v in rows if i != q)[:4]
