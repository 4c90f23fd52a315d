from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from gatehouse.llm import near_copies
from gatehouse.llm.components import connected_groups
from gatehouse.llm.near_copies import WordHashes, first_arrivals, near_copy_groups, shingles
from tests.llm.samples import ODD, documents, sentences


def test_registers_agree_as_often_as_the_probability_jaccard_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    a, b = rng.integers(1, 5, 60).astype(float), rng.integers(1, 5, 60).astype(float)
    a[:15], b[45:] = 0, 0
    want = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in range(15, 45))
    agree = []
    for salt in range(60):
        e = elements ^ np.uint64(salt * 0x1234567)
        agree.append((first_arrivals(e[a > 0], a[a > 0]) == first_arrivals(e[b > 0], b[b > 0])).mean())
    assert abs(np.mean(agree) - want) < 0.03


def brute_force(rows, similarity=0.8):
    """Groups by comparing every two documents."""
    sets = {i: set(shingles(t or "", WordHashes())[0].tolist()) for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for base in range(25):
        words = " ".join(sentences(rng, rng.randint(3, 12))).split()
        for _ in range(rng.choice([1, 2, 5, 20])):
            copy = [f"new{rng.randrange(10**6)}" if rng.random() < rng.choice([0, 0.01, 0.02]) else w for w in words]
            rows.append((len(rows), " ".join(copy), "en", "a", 0))
    rows += [(i and i + 1000, *rest) for i, *rest in ODD]
    got = near_copy_groups(documents(spark, rows, clashing=True)).collect()
    want = brute_force(rows)
    found = {r.doc_id: r.group_id for r in got}
    assert found == want and len(got) == len(want)
    assert {r.group_id for r in got if r.kept} == set(want.values())
    assert all(r.group_size == list(want.values()).count(r.group_id) for r in got)


def test_repeated_lines_do_not_part_near_copies(spark):
    rng = random.Random(6)
    text, line = " ".join(sentences(rng, 40)), sentences(rng, 1)[0]
    rows = [(1, f"{text} {line}", "en", "a", 0), (2, f"{text} " + f"{line} " * 60, "en", "a", 0)]
    want = brute_force(rows)
    assert want == {1: 1, 2: 1}
    assert {r.doc_id: r.group_id for r in near_copy_groups(documents(spark, rows)).collect()} == want


def test_every_variant_of_one_text_is_in_its_group(spark):
    """Variants that are near copies of the original, but not of each other."""
    rng = random.Random(13)
    words = " ".join(sentences(rng, 25)).split()
    texts = [words]
    for _ in range(600):
        places = set(rng.sample(range(0, 300, 6), 5))
        texts.append([f"new{rng.randrange(10**9)}" if k in places else w for k, w in enumerate(words)])
    rng.shuffle(texts)
    rows = [(i, " ".join(t), "en", "a", 0) for i, t in enumerate(texts)]
    assert {r.group_id for r in near_copy_groups(documents(spark, rows)).collect()} == {0}


def few_links():
    """Documents in clusters of variants that are nearly alike, of which only a few pairs are near copies."""
    rng = random.Random(21)
    words = " ".join(sentences(rng, 25)).split()
    rows = []
    for _ in range(14):
        centre = rng.sample(range(0, 300, 6), 7)
        for _ in range(25):
            places = {*rng.sample(centre, 6), *rng.sample(range(0, 300, 6), rng.randint(0, 2))}
            rows.append((len(rows), " ".join(f"other{k}" if k in places else w for k, w in enumerate(words)), "en", "a", 0))
    return rows


def test_groups_that_few_pairs_link(spark):
    rows = few_links()
    want = brute_force(rows)
    assert {r.doc_id: r.group_id for r in near_copy_groups(documents(spark, rows)).collect()} == want


def test_a_bucket_gives_every_pair_that_can_be_a_link():
    """However many groups it holds; documents of one group are not paired."""
    sketches = np.random.default_rng(2).integers(0, 256, (1, 128), np.uint8).repeat(40, 0)
    for i, sketch in enumerate(sketches):
        sketch[i:i + 10] += 1
    rows = pa.table({"bucket": [7] * 40, "id": [f"d{i}" for i in range(40)], "group": [i // 2 for i in range(40)],
                     "sketch": [s.tobytes() for s in sketches], "home": [True] * 40})
    found = near_copies._agreeing(0.66, True)(rows)
    want = {(f"d{i}", f"d{j}") for i in range(40) for j in range(40) if i // 2 != j // 2}
    assert set(zip(found["a"].to_pylist(), found["b"].to_pylist())) == want


def test_texts_that_share_just_the_wording_of_a_large_group_are_not_paired(spark, monkeypatch):
    """150 near copies of one text and 150 texts further from it, with a few links between two of these."""
    rng = random.Random(8)
    words = " ".join(sentences(rng, 25)).split()
    rows = [(0, " ".join(words), "en", "a", 0)]
    for i in range(1, 301):
        places = set(rng.sample(range(0, 300, 6), 4 if i % 2 else 9))
        rows.append((i, " ".join(f"new{rng.randrange(10**9)}" if k in places else w for k, w in enumerate(words)), "en", "a", 0))
    rows += [(i + 1000, f"{rows[i][1]} more", "en", "a", 0) for i in range(2, 40, 4)]
    verified, counts = near_copies._verified, []
    monkeypatch.setattr(near_copies, "_verified", lambda sets, pairs, *rest: counts.append(pairs.count()) or verified(sets, pairs, *rest))
    assert {r.doc_id: r.group_id for r in near_copy_groups(documents(spark, rows)).collect()} == brute_force(rows)
    assert sum(counts) < 5 * len(rows)


def test_large_buckets_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PIECE", 20)
    test_groups_that_few_pairs_link(spark)


def test_no_rows(spark):
    assert near_copy_groups(documents(spark, ODD).limit(0)).count() == 0


def test_long_chains_are_one_group(spark, scratch):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(map(tuple, connected_groups(links, scratch).collect()))
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
