"""Vector codes against the same rules in plain Python; vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from gatehouse.llm.vector_codes import codebook_digest, compress_vectors, nearest_entries, walsh_transform

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string"


def plain_codes(rows, parts, entries, rounds):
    """(id, label) -> sorted (code, error), and the codebooks."""
    rows = [(i, [math.floor(256 * np.float64(np.float32(x))) for x in v], lab) for i, v, lab in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: r[:2])
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for c in cut:
                members.setdefault(nearest(c[p], books[p])[1], []).append(c[p])
            books[p] = [[sum(col) // len(col) for col in zip(*members[n])] if n in members else e for n, e in enumerate(books[p])]
    coded = []
    for (i, _, lab), c in zip(rows, cut):
        found = [nearest(c[p], books[p]) for p in range(parts)]
        coded.append((i, lab, "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found)))
    return coded, books


@pytest.mark.parametrize("width", [1, 3, 4])
def test_codes_equal_plain_rules(spark, width):
    rng = random.Random(width)
    rows = [(i, [rng.choice([0.5, rng.gauss(0, 1), rng.gauss(3, 0.1)]) for _ in range(4 * width)], rng.choice([None, 1, 2])) for i in range(150)]
    rows += [rows[7]] * 3 + [(900, None, 1), (901, [None] * 4 * width, 1), (902, [math.nan] * 4 * width, 1), (903, [math.inf] * 4 * width, 2)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    got, books = compress_vectors(df, parts=4, entries=8, rounds=2)
    want, want_books = plain_codes(rows, 4, 8, 2)
    assert books == want_books and codebook_digest(books) == codebook_digest(want_books)
    by_label = {}
    for _, lab, _, error in want:
        by_label[lab] = by_label.get(lab, 0) + error
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*r, by_label[r[1]]) for r in want), key=str)


@pytest.mark.parametrize("top", [3, 1000, 2**40])
def test_nearest_entry_is_exact(top):
    rng = np.random.default_rng(top)
    parts, entries = rng.integers(-top, top, (300, 5)), rng.integers(-top, top, (20, 5))
    found, error = nearest_entries(parts, entries)
    exact = ((parts[:, None].astype(object) - entries[None]) ** 2).sum(2)
    assert found.tolist() == exact.argmin(1).tolist() and error.tolist() == exact.min(1).tolist()


def test_transform_is_in_order_of_sign_changes():
    rows = walsh_transform(np.eye(16, dtype=np.int64)).T
    assert [(np.diff(r) != 0).sum() for r in rows] == list(range(16))
    assert (rows @ rows.T == 16 * np.eye(16)).all()


def test_empty_short_and_huge_vectors(spark):
    frame = lambda rows: spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got, books = compress_vectors(frame([]))
    assert got.count() == 0 and codebook_digest(books) == codebook_digest([])
    got, _ = compress_vectors(frame([(1, [], 1), (None, [1.0], None)]), parts=2)
    assert {r.id: (r.code, r.error) for r in got.collect()} == {None: ("0000", 0), 1: ("0100", 0)}
    got, _ = compress_vectors(frame([(1, [1e20, 0.0], 1), (2, [-1e20, 3e9], 1), (3, [0.0, 0.0], 1)]), parts=2, entries=1, rounds=0)
    assert {(r.id, r.error, r.label_error) for r in got.collect()} == {(1, 0, 2**63 - 1), (2, 2**63 - 1, 2**63 - 1), (3, 2**63 - 1, 2**63 - 1)}
