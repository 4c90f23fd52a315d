"""Collocations against counts of all phrases in plain Python; texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gatehouse.llm.collocations import _counted, _merged, _pair_bitmap, collocations, frequent_phrases, pair_bit, scored_collocations
from gatehouse.operators.joins import lookup_join
from tests.llm.samples import ODD, documents

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_phrases(rows, longest=4):
    found = Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            found[lang, ()] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    found[lang, tuple(words[i:i + k])] += 1
    return found


def plain_collocations(found, least, top, inside=80):
    out = defaultdict(list)
    dropped = set()
    for (lang, p), n in found.items():
        if len(p) > 2 and n >= least:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p) and 100 * n >= inside * found[lang, p[i:j]]:
                        dropped.add((lang, p[i:j]))
    for (lang, p), a in found.items():
        if len(p) > 1 and a >= least and (lang, p) not in dropped:
            score, _, l, r = min((2_000_000 * a // (found[lang, p[:k]] + found[lang, p[k:]]), k, found[lang, p[:k]], found[lang, p[k:]])
                                 for k in range(1, len(p)))
            out[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return sorted((lang, n + 1, p.decode(), -a, l, r, found[lang, ()], -s)
                  for lang, rows in out.items() for n, (s, a, p, l, r) in enumerate(sorted(rows)[:top]))


def texts(rng, n):
    words = ["the", "The", "of", "new", "york", "city", "état", "z\x01", "a b", "\x00", "𝔘"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "\x85 "]
    return [(i, "".join(rng.choice(["new york city ", "\tof the ", rng.choice(words)]) + rng.choice(marks) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "de", None]), "s", 0) for i in range(n)]


def test_collocations_equal_plain_counts(spark):
    rows = texts(random.Random(3), 400)
    docs = documents(spark, rows + rows[:20], clashing=True).repartition(3)
    path_free = frequent_phrases(docs, least=5, share_bytes=2000)
    found = all_phrases(rows + rows[:20])
    want = {("en" if lang == "en" else lang, " ".join(p), len(p), n) for (lang, p), n in found.items() if n >= 5 or not p}
    assert set(map(tuple, path_free.collect())) == want
    for top in (7, 2000):
        got = scored_collocations(path_free, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain_collocations(found, 5, top)


@pytest.mark.parametrize("room,burst", [(50, 10), (400, 60), (10_000, 100)])
def test_spills_and_bursts_lose_nothing(room, burst):
    rows = texts(random.Random(room), 200)
    batch = pa.RecordBatch.from_arrays([pa.array([(r[2] or "und").encode() for r in rows]), pa.array([r[1].encode() for r in rows])], ["lang", "text"])
    runs = pa.Table.from_batches(list(_counted(1, 4, 5, None, room, burst, words_at_once=100)(iter([batch]))))
    got = {}
    for share in set(runs["share"].to_pylist()):
        part = _merged(1)(runs.filter(pa.compute.equal(runs["share"], share)))
        for phrase, n in zip(part["phrase"].to_pylist(), part["n"].to_pylist()):
            assert phrase not in got  # a phrase is in one share only
            got[phrase] = n
    assert got == {f"{' '.join(p)}\t{lang}": n for (lang, p), n in all_phrases(rows).items() if n or not p}


def test_the_bitmap_has_every_pair(spark):
    words = ["a", "é", "", "𝔘x"]
    pairs = spark.createDataFrame([("en", f"{a} {b}") for a in words for b in words], "lang string, phrase string")
    bitmap = np.frombuffer(_pair_bitmap(pairs), np.uint8)
    h = np.array([xxhash.xxh64_intdigest(f"{w}\ten".encode(), 42) for w in words], np.uint64)
    bits = {int(pair_bit(a, b, 8 * len(bitmap))) for a in h for b in h}
    assert set(np.flatnonzero(np.unpackbits(bitmap, bitorder="little")).tolist()) == bits


def test_scores_are_exact_for_huge_counts(spark):
    n = 3 * 10**17
    rows = [("en", "", 0, 4 * n), ("en", "a", 1, n + 7), ("en", "b", 1, n + 1), ("en", "a b", 2, n)]
    got = scored_collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).first()
    assert (got.l, got.r, got.score) == (n + 7, n + 1, 2_000_000 * n // (2 * n + 8))


def test_phrases_inside_longer_ones_are_not_looked_up(spark, monkeypatch):
    looked_up = []

    def watched(facts, *args, **options):
        looked_up.append({r.phrase for r in facts.select("phrase").collect()})
        return lookup_join(facts, *args, **options)

    monkeypatch.setattr("gatehouse.llm.collocations.lookup_join", watched)
    monkeypatch.setattr("gatehouse.llm.collocations.BROADCAST_ROWS", 2)  # join as for a large table
    counts = {"": 900, "new": 100, "york": 90, "city": 200, "new york": 80, "york city": 85, "new york city": 70, "city new": 40}
    rows = [("en", p, len(p.split()), n) for p, n in counts.items()]
    rows += [("en", "city new", 2, 40), (None, "a", 1, 50), (None, "a a", 2, 40)]  # a repeated row, and no language
    got = scored_collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long"))
    assert sorted(map(tuple, got.collect())) == [("en", 1, "new york city", 70, 80, 200, 900, 500000), ("en", 2, "city new", 40, 200, 100, 900, 266666)]
    assert looked_up == [{"new york city", "city new", "a a"}] * 2


def test_odd_rows(spark):
    assert collocations(documents(spark, ODD).limit(0)).count() == 0
    got = sorted(map(tuple, collocations(documents(spark, ODD)).collect()))
    assert got == plain_collocations(all_phrases(ODD), 30, 2000) and len(got) == 1
