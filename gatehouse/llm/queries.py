"""The corpus operations over whole tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gatehouse.llm.collocations import collocations
from gatehouse.llm.exact_copies import mark_copies
from gatehouse.llm.hamming_search import nearest_codes
from gatehouse.llm.language import fit_languages, in_fold, language_of
from gatehouse.llm.licenses import license_notices
from gatehouse.llm.mixing import mix_sources
from gatehouse.llm.near_copies import near_copy_groups
from gatehouse.llm.packing import pack_documents
from gatehouse.llm.personal_data import KINDS, count_kind, listed, personal_data
from gatehouse.llm.repeated_passages import repeated_spans
from gatehouse.llm.tokens import token_counts
from gatehouse.llm.vector_codes import codebook_digest, compress_vectors
from gatehouse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5)
    found = language_of(F.col("text"), fit_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies (at least 0.8 of five-word shingles in common), and whether it stays."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, the document that stays and the text's digest."""
    marked = mark_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the strict patterns' spans, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    spans = F.array_sort(F.concat("base", "found"))
    return found.select("doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(spans).alias("spans"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their values, to every hundredth one."""
    rows = read_table(spark, data_dir, "embeddings")
    bits = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    return nearest_codes(rows, rows.where(F.col("vec_id") % 100 == 0), bits=bits)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of documents that repeat a passage of an earlier place, and the document where it stays."""
    return repeated_spans(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources at their target weights takes from each document."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size in tokens, and whether it is over 2,048."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as a code of 16 numbers below 64, with its squared error and the codebooks' digest."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    return coded.select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that most belong together."""
    return collocations(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size in words and the licenses that it names, by set phrases alone and with notices' wording."""
    found = license_notices(read_table(spark, data_dir, "documents"))
    strict = F.filter("found", lambda f: f["strict"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda f: f["label"]))), ",")
    place = lambda pick: pick(F.transform(strict, lambda f: f["start"])).cast("long")
    return found.select(F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), F.size(strict).cast("long").alias("n_base"),
                        place(F.array_min).alias("first_word"), place(F.array_max).alias("last_word"),
                        labels(strict).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("found", lambda f: f["score"])), F.lit(0.0)).alias("score"))
