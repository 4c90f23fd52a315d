"""Finds license notices in texts, also altered ones, by votes on diagonals.

Every run of three words in a text is looked up among the runs of the known
notices.  A hit at word i of the text and word j of a notice votes for the
diagonal i - j, the place where the notice would start.  A notice copied word by
word has all its votes on one diagonal; a word put in or left out moves the rest
to a neighbouring one, so neighbouring diagonals are merged before it is
decided whether enough of the notice is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3  # words in a run

# Phrases that name a license wherever they stand, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording of public licenses' own notices, in lower case and without marks, with the license's label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "the software is provided as is without warranty of any kind express or implied": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "under the terms of the gnu general public license": "gpl",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}


def text_words(text: Column) -> Column:
    """The text's words: letters and digits, A-Z as a-z, and all characters beyond ASCII."""
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _notice_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(hash, run, notice, at, runs, label, strict): every run of words of each notice."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = text.split()
        runs = [" ".join(words[i:i + RUN]) for i in range(len(words) - RUN + 1)]
        if not runs:
            raise ValueError(f"a notice needs at least {RUN} words: {text!r}")
        rows += [(run, number, i, len(runs), label, number < len(phrases)) for i, run in enumerate(runs)]
    table = spark.createDataFrame(rows, "known string, notice int, at int, runs int, label string, strict boolean")
    return table.select(F.xxhash64("known").alias("hash"), "*")


def license_notices(docs: DataFrame, *, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, least: float = 0.5,
                    short: int = 12, drift: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The license notices of each document: id, n_words and `found`, an array of (start, end, label, strict, score) in order.

    A phrase is found wherever all its words stand in a row (`strict`, score 1).
    A notice is found where at least the share `least`, its score, of its runs of
    three words votes for diagonals of which each is at most `drift` words from
    the next; of a notice of up to `short` words, which one word can turn into that of
    another license, all runs must.  start and end number the words of the text from 0, end excluded.

    Null and empty texts have no words and no notices.  Rows with equal ids and
    texts each give a row; other columns are ignored.  The notices' runs, a table that
    only the two arguments set the size of, are the one thing sent to all tasks; texts are not shuffled.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text_words(text).alias("words"))
    # The first row stands for the document itself, so that the text is read only once.
    run = F.transform("words", lambda w, i: F.when(i + RUN <= F.size("words"), F.concat_ws(" ", w, *[F.get("words", i + k) for k in range(1, RUN)])))
    each = words.select("id", "digest", F.size("words").alias("n_words"), F.posexplode(F.concat(F.array(F.lit("")), run)).alias("place", "run"))
    known = _notice_runs(spark, phrases, notices)
    document = spark.createDataFrame([("", -1, 0, 0, None, False)], "known string, notice int, at int, runs int, label string, strict boolean")
    known = known.unionByName(document.select(F.xxhash64("known").alias("hash"), "*"))
    hits = each.join(F.broadcast(known), (F.xxhash64("run") == F.col("hash")) & (F.col("run") == F.col("known")))

    # A diagonal's votes; the document's own row counts how often the document comes.
    keys = ["id", "digest", "n_words"]
    diagonal = F.col("place") - 1 - F.col("at")
    votes = hits.groupBy(*keys, "notice", diagonal.alias("diagonal"), "runs", "label", "strict").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("at").alias("hit"))
    order = Window.partitionBy(*keys, "notice").orderBy("diagonal")
    apart = F.col("strict") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > drift, F.lit(True))
    spans = (votes.withColumn("span", F.sum(apart.cast("int")).over(order))
             .groupBy(*keys, "notice", "span", "runs", "label", "strict")
             .agg(F.max("n").alias("n"), F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
                  F.min(F.col("diagonal") + F.array_min("hit")).alias("start"), F.max(F.col("diagonal") + F.array_max("hit") + RUN).alias("end")))
    score = F.size("hit") / F.col("runs")
    enough = F.when(F.col("strict") | (F.col("runs") <= short - RUN + 1), score == 1).otherwise(score >= least)
    found = F.struct("start", "end", "label", "strict", score.alias("score"))
    notice = F.col("notice") >= 0
    rows = spans.groupBy(*keys).agg(F.array_sort(F.collect_list(F.when(notice & enough, found))).alias("found"),
                                    F.max(F.when(~notice, F.col("n"))).alias("copies"))
    return rows.select("id", "n_words", "found", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")
