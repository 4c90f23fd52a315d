"""License notices against plain searches; texts are made up around public notices."""

from __future__ import annotations

import random
import re

from gatehouse.llm.licenses import NOTICES, PHRASES, license_notices
from tests.llm.samples import ODD, documents

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").translate(FOLD))


def places(text):
    words = plain_words(text)
    return sorted((i, i + len(p.split()), label) for p, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(p.split())] == p.split())


def test_phrases_are_found_everywhere(spark):
    rng = random.Random(5)
    parts = [*PHRASES, "Under the MIT\nLicense", "Apache License, Version 2.0", "cc-by", "NC", "under the", "mit license", "é", "x", "2"]
    rows = [(i, rng.choice([" ", "-", ", "]).join(rng.choices(parts, k=rng.randrange(12))), "en", "s", 0) for i in range(300)] + ODD
    rows += rows[:5]
    got = license_notices(documents(spark, rows, clashing=True), notices={}).collect()
    want = sorted((str(i), len(plain_words(t)), places(t)) for i, t, *_ in rows)
    assert sorted((str(r.id), r.n_words, [(f.start, f.end, f.label) for f in r.found]) for r in got) == want


def test_altered_notices_are_found_and_others_left(spark):
    rng = random.Random(6)
    rows, want = [], {}
    for n, (text, label) in enumerate(NOTICES.items()):
        words = text.split()
        if len(words) > 12:  # a word left out and another put in
            del words[len(words) // 3]
            words.insert(2 * len(words) // 3, "kindly")
        before = [f"w{rng.randrange(99)}" for _ in range(n * 7)]
        rows.append((n, " ".join([*before, *words, "and more"]), "en", "s", 0))
        want[n] = (label, len(before), len(before) + len(words))
        rng.shuffle(words)
        rows.append((100 + n, " ".join(words), "en", "s", 0))
    got = {r.id: [(f.label, f.start, f.end) for f in r.found if not f.strict] for r in license_notices(documents(spark, rows)).collect()}
    assert all(want[n] in got[n] for n in want)
    assert not any(found for n, found in got.items() if n >= 100)


def test_no_documents(spark):
    assert license_notices(documents(spark, ODD).limit(0)).count() == 0
