from __future__ import annotations

import random
import re

import numpy as np

from gatehouse.llm.near_copies import WordHashes, mixed
from gatehouse.llm.repeated_passages import repeated_spans, without_spans
from tests.llm.samples import ODD, documents, sentences


def test_passages_stay_in_their_first_document_only(spark):
    rng = random.Random(7)
    passages = [" ".join(sentences(rng, 5)) for _ in range(4)]
    rows, want = [], {}
    for i in range(60):
        before, after = (" ".join(sentences(rng, rng.randint(1, 6))) for _ in range(2))
        p = rng.choice([*passages, None, None])
        rows.append((i, f"{before}\n{p.upper() if i % 2 else p}\n{after}" if p else f"{before} {after}", "en", "a", 0))
        if p and p in want:
            want[p].append(i)
        elif p:
            want[p] = []
    docs = documents(spark, rows, clashing=True)
    spans = repeated_spans(docs)
    got = {r.doc_id: rows[r.doc_id][1][r.start:r.end] for r in spans.collect()}
    assert {i: text.lower() for i, text in got.items()} == {i: p.lower() for p, ids in want.items() for i in ids}
    cleaned = {r.doc_id: r.text for r in without_spans(docs, spans).collect()}
    assert cleaned == {i: t.replace(got.get(i, "\0"), "") for i, t, *_ in rows}


def test_repeats_within_a_text_and_overlapping_runs(spark):
    rng = random.Random(8)
    s = sentences(rng, 6)
    rows = [(1, " ".join([*s[:4], *s[:4], s[5]]), "en", "a", 0), (2, " ".join(s[1:]), "en", "a", 0)]
    got = {(r.doc_id, rows[r.doc_id - 1][1][r.start:r.end], r.first_id) for r in repeated_spans(documents(spark, rows)).collect()}
    assert got == {(1, " ".join(s[:4]), 1), (2, " ".join(s[1:4]), 1)}


def test_odd_rows(spark):
    df = documents(spark, ODD, clashing=True)
    spans = repeated_spans(df)
    assert {r.doc_id for r in spans.collect()} <= {6}
    assert without_spans(df, spans).count() == len(ODD)
    assert repeated_spans(df.limit(0)).count() == 0


def test_every_passage_of_50_words_is_found(spark):
    """Passages of short lines, without full stops, or cut out of the middle of long sentences."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(4000)}"
    rows, passages = [], {}
    for i in range(0, 120, 2):
        breaks = [["\n" if k % 5 == 4 else " " for k in range(49)], [" "] * 49, [". " if k in (12, 37) else " " for k in range(49)]][i // 2 % 3]
        passage = word() + "".join(b + word() for b in breaks)
        for k in (i, i + 1):
            before, after = (" ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(2))
            rows.append((k, f"{before} {passage} {after}", "en", "a", 0))
        passages[i + 1] = passage
    got = {}
    for r in repeated_spans(documents(spark, rows)).collect():
        got.setdefault(r.doc_id, []).append(rows[r.doc_id][1][r.start:r.end])
    assert got.keys() == passages.keys()
    assert all(s in passages[i] for i, found in got.items() for s in found)


def test_places_count_characters_of_the_text_as_given(spark):
    passage = " ".join(sentences(random.Random(12), 3))
    rows = [(1, passage, "tr", "a", 0), (2, f"İİİ. {passage}", "tr", "a", 0)]
    assert [(r.doc_id, rows[1][1][r.start:r.end]) for r in repeated_spans(documents(spark, rows)).collect()] == [(2, passage)]


def test_one_sentence_of_common_length_stays(spark):
    rng = random.Random(13)
    shared = sentences(rng, 1, words=18)[0]
    rows = [(i, " ".join([*sentences(rng, 2), shared, *sentences(rng, 2)]), "en", "a", 0) for i in range(2)]
    assert repeated_spans(documents(spark, rows)).count() == 0


def runs_by_definition(text: str, words: int, longest: int):
    """Every run as (its words, first piece, last piece), and the pieces' places, one word and window at a time."""
    hashes = WordHashes()
    found, opens = [], []
    for sentence in re.finditer(r"[^.\n]+\.?", text):
        inside = [m for m in re.finditer(r"\w+", sentence[0])]
        if inside:
            opens.append(len(found))
        found += [(m[0].lower(), sentence.start() + m.start()) for m in inside]
    n = len(found)
    own = np.array([hashes[w] for w, _ in found], np.uint64)
    order = mixed(own + np.roll(own, 1) * np.uint64(0x9E3779B97F4A7C15)).tolist()
    cuts = set(opens)
    for k in range(n - longest + 1):
        window = range(k, k + longest)
        if not cuts & set(opens) & set(window):
            cuts.add(min(window, key=lambda i: order[i] | 1))
    cuts = [*sorted(cuts), n]
    runs = set()
    for i in range(len(cuts) - 1):
        enough = [j for j in range(i + 1, len(cuts)) if cuts[j] - cuts[i] >= words]
        if enough:
            runs.add((i, enough[0] - 1))
    for close in [cuts.index(x) for x in [*opens[1:], n]]:
        enough = [i for i in range(close) if cuts[close] - cuts[i] >= words]
        if enough:
            runs.add((enough[-1], close - 1))
    return [(tuple(w for w, _ in found[cuts[i]:cuts[j + 1]]), i, j) for i, j in sorted(runs)], [found[c][1] for c in cuts[:-1]]


def test_spans_equal_those_of_all_runs_compared(spark):
    """Texts put together from a few passages, with one in nearly all texts."""
    rng = random.Random(14)
    parts = [" ".join(sentences(rng, 1, words=rng.choice([2, 5, 11, 30]), vocabulary=50)) for _ in range(25)]
    rows = [(i, " ".join([*rng.choices(parts, k=rng.randint(1, 9)), *parts[:4]]), "en", "a", 0) for i in range(80)]
    texts = {i: runs_by_definition(t, 24, 7) for i, t, *_ in rows}
    first = {}
    for i, (runs, _) in texts.items():
        for run, a, b in runs:
            first.setdefault(run, (i, a, b))
    want = set()
    for i, (runs, starts) in texts.items():
        covered = {p for run, a, b in runs if first[run] != (i, a, b) for p in range(a, b + 1)}
        want |= {(i, starts[p]) for p in covered if p - 1 not in covered}
    for share in (1 / 20_000, 0.5):  # all runs looked up in memory, and none
        got = {(r.doc_id, r.start) for r in repeated_spans(documents(spark, rows), hot_share=share).collect()}
        assert got == want
