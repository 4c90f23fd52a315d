from __future__ import annotations

import numpy as np
import pytest

from gatehouse.llm.language import codewords, fit_languages, in_fold, language_of
from gatehouse.sources.tables import read_table
from tests.llm.samples import ODD, documents


def identify(docs, model):
    return docs.withColumn("found", language_of(docs["text"], model)).select("doc_id", "lang", "found.*")


@pytest.mark.parametrize("n", [2, 3, 4, 7, 8, 20, 60])
def test_codewords_are_far_apart(n):
    code = codewords(n)
    apart = (code.shape[1] - code @ code.T) / 2 + np.eye(n) * code.shape[1]
    assert len(code) == n and apart.min() >= max(1, code.shape[1] // 4)


def test_held_out_texts_get_their_language(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    held_out = in_fold(docs["doc_id"], 5)
    rows = identify(docs.where(held_out), fit_languages(docs.where(~held_out))).collect()
    assert len(rows) > 20 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_odd_rows(spark):
    df = documents(spark, ODD, clashing=True).drop("score")
    model = fit_languages(df)
    got = identify(df, model).collect()
    assert len(got) == len(ODD)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3, 8}
    assert all(r.lang_pred == "und" and r.score == 0 for r in identify(df, fit_languages(df.limit(0))).collect())
    one = fit_languages(df.where("lang = 'en'"))
    assert {r.lang_pred for r in identify(df, one).collect()} == {"en", "und"}
    assert identify(df.limit(0), model).count() == 0
