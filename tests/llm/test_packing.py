from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from gatehouse.llm.packing import allowed_cuts, best_cuts, pack_documents
from tests.llm.samples import ODD, documents, sentences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def cheapest(ends, penalties, length, inside, most_inside):
    """The least cost by trying every way."""
    at, cost = [0, *ends], [0.0]
    for j in range(1, len(at)):
        cost.append(min(cost[i] + k * inside + (k + 1) * length - (at[j] - at[i]) + penalties[j - 1]
                        for i in range(j) for k in range(most_inside + 1) if at[j] - at[i] <= (k + 1) * length))
    return cost[-1]


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        length = rng.choice([8, 16])
        ends = np.cumsum([rng.randint(1, 12) for _ in range(rng.randint(1, 25))])
        docs = np.array(sorted({*rng.sample(ends.tolist(), rng.randint(1, len(ends))), int(ends[-1])}))
        ends, penalties = allowed_cuts(docs, ends, length, 2.0)
        cuts = best_cuts(ends, penalties, length, 3.0)
        sizes = np.diff([0, *cuts])
        assert cuts[-1] == ends[-1] and (sizes > 0).all() and (sizes <= length).all()
        paid = sum(length - sizes) + sum(dict(zip(ends, penalties)).get(c, 3.0) for c in cuts)
        # A cut priced as inside a sentence may by chance lie on an allowed one, which costs less.
        assert paid <= cheapest(ends, penalties, length, 3.0, 3) + 1e-9


def test_every_token_is_in_one_piece(spark):
    rng = random.Random(2)
    rows = [(10 + i, "\n".join(sentences(rng, rng.randint(1, 40))), "en", "a", 0) for i in range(60)]
    rows += [(90, "no end " * 900, "en", "a", 0), (91, "a <|endoftext|> b", "en", "a", 0), *(r for r in ODD if r[0] != 4)]
    library = Tokenizer.from_file(PATH)
    pieces = pack_documents(documents(spark, rows, clashing=True), PATH, length=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text, *_ in rows:
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist() == want
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(want)}
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        size = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() and size <= 256
        padding += 0 if size & (size - 1) == 0 else 256 - size
    assert padding < 0.03 * sum(p.length for p in pieces)


def test_repeated_and_no_rows(spark):
    df = documents(spark, ODD)
    assert pack_documents(df.where("doc_id = 4"), PATH).count() >= 2
    assert pack_documents(df.limit(0), PATH).count() == 0
