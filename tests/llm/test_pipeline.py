from __future__ import annotations

import random

import numpy as np

from corpus_pipeline import STAGES, drop_near_copies, keep_clear_languages, run
from tests.llm.samples import ODD, SCHEMA, documents, sentences
from tests.llm.test_near_copies import brute_force, few_links


def test_stages_keep_clean_documents_and_the_last_packs_them(spark, scratch):
    rng = random.Random(12)
    rows = [(i, " ".join(sentences(rng, 6)), "en", "ab"[i % 2], 0) for i in range(60)]
    copy, near = rows[5][1].upper(), rows[6][1] + " indeed"
    rows += [(100, copy, "en", "a", 0), (101, near, "en", "a", 0), (102, "123 456", "en", "a", 0)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{len(kept)}")
        docs = spark.read.parquet(f"{scratch}/{len(kept)}")
        assert docs.columns == spark.createDataFrame([], SCHEMA).columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {r[0] for r in rows[:60]} - {5, 6}
    assert kept["language"] == clean | {5, 6, 100, 101}
    assert kept["exact copies"] == clean | {6, 100, 101}
    assert kept["near copies"] == clean | {6, 100}
    pieces = run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == kept["source mix"] and all(np.frombuffer(p.token_ids, "<u4").size == p.length for p in pieces)


def test_odd_and_no_rows(spark, scratch):
    documents(spark, ODD, clashing=True).write.parquet(f"{scratch}/odd/documents.parquet")
    assert run(spark, f"{scratch}/odd").count() > 0
    documents(spark, ODD).limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert run(spark, f"{scratch}/none").count() == 0


def test_documents_without_labels_stay_if_they_have_letters(spark, scratch):
    rows = [(1, "One two three.", None, "a", 0), (2, "Ä", None, "a", 0), (3, "123 456", None, "a", 0), (4, "1 2 3", "en", "a", 0), (5, None, "en", "a", 0)]
    assert {r.doc_id for r in keep_clear_languages(spark, documents(spark, rows), scratch).collect()} == {1, 2}


def test_one_document_of_each_group_of_near_copies_stays(spark):
    """Also where only a few pairs link the group."""
    rows = few_links()
    kept = drop_near_copies(spark, documents(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_force(rows).values()))
