"""Passages that repeat across documents, by sliding spans of sentences.

Every run of consecutive sentences in every document is hashed.  A run grows
from its first sentence until it has enough words, so short lines count as well
and one sentence of common length alone does not.
Long sentences are cut at places that the words around them fix: a passage that
begins or ends inside a sentence, or has no full stops, has the same cuts wherever
it stands.  A run found again anywhere is a repeat; all but its first occurrence
are removed, with overlapping and adjoining runs joined into one span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.near_copies import WordHashes, mixed
from gatehouse.sources.tables import new_run_dir

# A sentence: up to its closing marks, or the end of its line.
_SENTENCE = re.compile(r"[^\s.!?][^.!?\n]*[.!?]*|[.!?]+")
_words_and_gaps = re.compile(r"\w+|\W+").findall
_starts_with_word = re.compile(r"\w").match
_word_hashes = WordHashes()
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _over_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`pick` (minimum or maximum) over each `width` values in a row."""
    n = len(values) - width + 1
    out = values[:n].copy()
    for k in range(1, width):
        pick(out, values[k:k + n], out=out)
    return out


def piece_starts(hashes: np.ndarray, opens: np.ndarray, longest: int) -> np.ndarray:
    """The words that begin a piece: a sentence's first word, and others so that no piece has over `longest` words.

    Of any `longest` words in a row without a sentence's first word, the one with the least hash of itself and the
    word before begins a piece.  So words further than that from a passage's ends are cut alike wherever it stands.
    """
    n = len(hashes)
    order = mixed(hashes + np.roll(hashes, 1) * np.uint64(_BASE)) | np.uint64(1)
    order[opens] = 0
    least = np.zeros(n + longest - 1, np.uint64)
    if n >= longest:
        least[longest - 1:n] = _over_windows(np.minimum, order, longest)
    return np.flatnonzero(_over_windows(np.maximum, least, longest) == order)


def sentence_runs(text: str, words: int, longest: int) -> tuple[np.ndarray, ...]:
    """Hashes of the runs of sentences, or pieces of long ones, with `words` words; each run's first and last piece; each piece's start and end.

    A run grows from its first piece on, or from a sentence's end back, until it has `words` words.
    Sentences without a word are passed over.  Case, marks and white space make no difference.
    """
    # The one letter that gets longer in lower case would shift all places behind it.
    text = text.replace("\u0130", "i").lower()
    parts = _words_and_gaps(text)
    a_word = slice(0 if _starts_with_word(text) else 1, None, 2)
    found = parts[a_word]
    n = len(found)
    if n < words:
        return (np.zeros(0, np.int64),) * 5
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths)
    starts, ends = (ends - lengths)[a_word], ends[a_word]
    places = np.array([m.span() for m in _SENTENCE.finditer(text)])
    opens = np.searchsorted(starts, places[:, 0])
    worded = opens < np.append(opens[1:], n)
    opens, places = opens[worded], places[worded]
    starts[opens], ends[np.append(opens[1:], n) - 1] = places.T
    h = np.fromiter(map(_word_hashes.__getitem__, found), np.uint64, n)
    cuts = np.append(piece_starts(h, opens, longest), n)
    first = np.flatnonzero(cuts[:-1] + words <= n)
    closes = np.searchsorted(cuts, np.append(opens[1:], n))
    closes = closes[cuts[closes] >= words]
    last = np.searchsorted(cuts, cuts[first] + words)
    back = np.searchsorted(cuts, cuts[closes] - words, "right") - 1
    first, last = np.divmod(np.unique(np.concatenate([first * len(cuts) + last, back * len(cuts) + closes])), len(cuts))
    # A run's hash is a polynomial of its words' hashes, from sums over the text's beginnings.
    powers, inverses = (np.cumprod(np.full(n, x, np.uint64)) for x in (_BASE, _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(h * powers))
    i, j = cuts[first], cuts[last]
    hashes = mixed((sums[j] - sums[i]) * inverses[i])
    return hashes.view(np.int64), first, last - 1, starts[cuts[:-1]], ends[cuts[1:] - 1]


def _runs(words: int, longest: int):
    """(id, text) to the text's runs and their places, and its pieces' starts and ends.

    A run has at most `words` pieces, so one small number, cheap to shuffle, holds a place: first piece, how many
    more, and whether the text had the run before.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            runs, pieces = [], []
            for text in b.column(1).to_pylist():
                run, first, last, *places = sentence_runs(text, words, longest)
                again = np.ones(len(run), bool)
                again[np.unique(run, return_index=True)[1]] = False
                runs.append((run, (first * words + last - first) * 2 + again))
                pieces.append(places)
            if runs:
                run_ends, piece_ends = (pa.array(np.cumsum([0, *(len(x[0]) for x in of)]), pa.int32()) for of in (runs, pieces))
                found = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*runs)], ["run", "place"])
                starts, ends = (pa.array(np.concatenate(c)).cast(pa.int32()) for c in zip(*pieces))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.ListArray.from_arrays(run_ends, found), pa.ListArray.from_arrays(piece_ends, starts),
                     pa.ListArray.from_arrays(piece_ends, ends)], ["id", "runs", "starts", "ends"])

    return find


def repeated_spans(docs: DataFrame, *, words: int = 24, longest: int = 7, hot_share: float = 1 / 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans to remove: id, start and end (characters, end exclusive), and first_id, where the span's first run stays.

    A run has at least `words` words, in whole sentences or, where these have
    over `longest` words, pieces of them.  Every passage of 4 * `longest` +
    `words` - 2 words (50) holds a whole run, wherever it begins and ends.  A
    run's first occurrence is the earliest in the document with the smallest id.
    Null, empty and shorter texts have no runs.  Rows with equal ids are
    taken for copies of one document, which do not repeat each other; rows with
    null ids are left out.  Other columns are ignored.

    Only a run's hash, document and pieces are shuffled; places in the text are
    looked up for the spans found.  Runs that make up over `hot_share` of all,
    at most 1 / `hot_share` of them, are looked up in memory, so that a passage
    found everywhere does not land in one task.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "sentence-runs")
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    (texts.mapInArrow(_runs(words, longest), f"id {id_type}, runs array<struct<run:long,place:long>>, starts array<int>, ends array<int>")
     .where(F.size("runs") > 0).write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    runs = texts.select("id", F.explode("runs").alias("r")).select("id", "r.*")

    (runs.groupBy("run").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
     .write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    total = texts.agg(F.sum(F.size("runs"))).first()[0] or 0
    is_hot = F.col("n") > hot_share * total
    hot = F.broadcast(repeated.where(is_hot).drop("n"))
    repeats = (runs.join(hot, "run").unionByName(runs.join(hot, "run", "left_anti").join(repeated.where(~is_hot).drop("n"), "run"))
               .where("place % 2 = 1 or id != first_id")
               .selectExpr("id", f"int(place div {2 * words}) AS first", f"int(place div {2 * words} + place div 2 % {words}) AS last", "first_id"))
    # Runs that overlap or touch make one span: a span begins where no earlier run reaches.
    order = Window.partitionBy("id").orderBy("first", "last")
    gap = F.col("first") > F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) + 1
    marked = repeats.withColumn("begins", F.coalesce(gap, F.lit(True)).cast("int"))
    spans = marked.withColumn("span", F.sum("begins").over(order)).groupBy("id", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min_by("first_id", F.struct("first", "last")).alias("first_id"))
    return (spans.join(texts.select("id", "starts", "ends"), "id")
            .select(F.col("id").alias(id_col), F.get("starts", F.col("first")).alias("start"), F.get("ends", F.col("last")).alias("end"), "first_id")
            .where("start is not null and end is not null").distinct())


def without_spans(docs: DataFrame, spans: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with the spans cut out of their texts; documents without spans are unchanged."""
    cuts = (spans.groupBy(F.col(id_col).alias("cut_id"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")))
    text, cuts_ = F.col(text_col), F.col("cuts")
    # What is kept lies between one cut's end and the next one's start.
    ends = F.concat(F.array(F.lit(0)), cuts_["end"])
    starts = F.concat(cuts_["start"], F.array(F.length(text)))
    kept = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a)), "")
    joined = docs.join(cuts, docs[id_col] == cuts["cut_id"], "left")
    return joined.select(*[F.when(F.col("cut_id").isNull(), text).otherwise(kept).alias(c) if c == text_col else docs[c]
                           for c in docs.columns])
