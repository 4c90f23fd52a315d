"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps of `docs`;
`run` writes every stage's result to the shared folder and reads it back, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.exact_copies import mark_copies
from gatehouse.llm.language import UNDETERMINED, fit_languages, language_of
from gatehouse.llm.mixing import mix_sources
from gatehouse.llm.near_copies import near_copy_groups
from gatehouse.llm.packing import pack_documents
from gatehouse.llm.queries import tokenizer_file
from gatehouse.sources.tables import new_run_dir, read_table


def keep_clear_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages that the documents are labelled with.

    If no text with letters has a label, no language can be told: then all documents with letters stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    docs = docs.withColumn("found_language", language_of(docs["text"], model))
    clear = (F.col("found_language.lang_pred") != UNDETERMINED) & ~F.col("found_language.ambiguous")
    return docs.where(clear).drop("found_language")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return mark_copies(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    dropped = near_copy_groups(docs).where("not kept").select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or several times."""
    times = mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("times").alias("times")).where("times > 0")
    taken = docs.join(times, docs["doc_id"].eqNullSafe(times["taken_id"]))
    each = F.explode(F.sequence(F.lit(1), times["times"])).alias("copy_in_mix")
    return taken.select(*[docs[c] for c in docs.columns], each).drop("copy_in_mix")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of 1,024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_clear_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
