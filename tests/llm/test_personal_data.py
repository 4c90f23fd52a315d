from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from gatehouse.llm.personal_data import KINDS, listed, personal_data
from tests.llm.samples import ODD, documents, sentences

# The plain patterns, and how a match is judged.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, digits[::-1]))) % 10 == 0


def plain_spans(text: str) -> str:
    found = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), k, m.end()))
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_base_spans_equal_the_plain_patterns(spark):
    """On made-up numbers and addresses, valid and not, in random surroundings."""
    rng = random.Random(9)
    parts = ["a.b+c@mail.example.com", "x@y.zz@q.rr", "@", "me@host", "10.0.0.255", "1.2.3.4.5.6.7.8.9", "256.1.1.1", "0010.1.1.1", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (017) 555-7713", "+44.20.7946.0958 ", "+1", "++12345678901", "ä", "𝔘", " ", "\n", "12", "-", ".", "word", "5500005555555559"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 14))), "en", "a", 0) for i in range(1500)]
    got = personal_data(documents(spark, rows, clashing=True)).select("doc_id", listed(F.col("base")).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in got} == {i: plain_spans(t) for i, t, *_ in rows}


def test_contexts_give_away_what_no_pattern_fits(spark):
    """Made-up phone numbers after the same two words; one is written in another way."""
    rng = random.Random(10)
    rows = [(i, f"{sentences(rng, 1)[0]} My phone: +1 (555) 010-{1000 + i} {sentences(rng, 1)[0]} In room {i}.", "en", "a", 0) for i in range(40)]
    rows.append((99, "Call me. My phone: 555/0199-12 or see room 12.", "en", "a", 0))
    found = {r.doc_id: [s.value for s in r.found] for r in personal_data(documents(spark, rows)).collect() if r.found}
    assert found == {99: ["555/0199-12"]}


def test_contexts_reach_over_other_matches(spark):
    """Made-up records in which each address follows a number."""
    text = "User 17 mail\n a1@x.org, User  18 mail b2@x.org c3@x.org (d4@x.org)"
    got = personal_data(documents(spark, [(1, text, "en", "a", 0)])).first()
    assert [(s.value, s.context) for s in got.base] == [
        ("a1@x.org", "00 mail"), ("b2@x.org", "00 mail"), ("c3@x.org", "mail b0@x.org"), ("d4@x.org", "")]


def test_time_grows_with_the_matches_of_one_text(spark):
    """One text of 100,000 made-up numbers and addresses."""
    text = " ".join(f"10.{i % 250}.7.1" if i % 2 else str(i) for i in range(100_000))
    began = time.monotonic()
    got = personal_data(documents(spark, [(1, text, "en", "a", 0)])).select(F.size("base"), listed(F.slice("base", -1, 1))).first()
    assert tuple(got) == (50_000, f"ip:{len(text) - len('10.249.7.1')}:{len(text)}")
    assert time.monotonic() - began < 90


def test_odd_rows(spark):
    long_runs = [(20, "1" * 100_000, "en", "a", 0), (21, "a" * 100_000, "en", "a", 0), (22, "+1" + "(" * 50_000, "en", "a", 0)]
    got = personal_data(documents(spark, ODD + long_runs, clashing=True)).collect()
    assert len(got) == len(ODD) + 3 and not any(r.base or r.found for r in got)
    assert personal_data(documents(spark, ODD).limit(0)).count() == 0
