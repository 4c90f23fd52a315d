from __future__ import annotations

import hashlib
import random

import pytest

from gatehouse.llm.exact_copies import mark_copies
from tests.llm.samples import ODD, documents

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups(rows):
    out = {}
    for doc_id, text, *_ in rows:
        out.setdefault((text or "").translate(FOLD), []).append(doc_id)
    return out


@pytest.mark.parametrize("run_rows", [3, 1000])
def test_the_largest_id_stays(spark, run_rows):
    """Also with texts that have more copies than a run holds."""
    rng = random.Random(4)
    texts = ["Same start, then Ärger A", "same START, then Ärger a", "same start, then ärger a", "x", ""]
    rows = [(i, rng.choice(texts), "en", "a", 0) for i in range(120)] + [(500 + i, f"own text {i}", "en", "a", 0) for i in range(50)]
    got = mark_copies(documents(spark, rows, clashing=True), run_rows=run_rows).selectExpr("row.doc_id", "row.text", "*").collect()
    want = groups(rows)
    assert len(got) == len(rows)
    for r in got:
        text = r.text.translate(FOLD)
        assert (r.keep_id, r.group_size) == (max(want[text]), len(want[text]))
        assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("run_rows", [1, 1000])
def test_odd_rows(spark, run_rows):
    marked = mark_copies(documents(spark, ODD), run_rows=run_rows)
    kept = marked.where("kept").select("row.*").collect()
    assert len(kept) == len(groups(ODD))  # one row of each text, though a row repeats and an id is null
    assert {r.doc_id for r in kept} == {2, 3, 5, 6, 7, 8}
    assert mark_copies(documents(spark, ODD).limit(0)).count() == 0
    assert mark_copies(documents(spark, [(None, "a", "en", "a", 1)] * 3), run_rows=run_rows).where("kept").count() == 1
