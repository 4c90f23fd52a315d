"""Personal data by bootstrapped contextual extraction.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.
These seeds show in which contexts (the two words before) each kind is written.
Contexts and the tokens met in them form a graph, in which scores go back and
forth: a context is as good for a kind as the tokens after it, and an unknown
token as good as the best context it is met in.  Tokens with a digit or an @
that only follow good contexts are then found too, though no strict pattern fits
them.

All of it is Spark SQL functions on columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.sources.tables import new_run_dir

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the look-behinds keep matching linear on long runs; they match the same spans as plain repeats.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A token with a digit or an @.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
IP = rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"

_SPAN = "array<struct<start:int,end:int,value:string,context:string>>"


def luhn(digits: Column) -> Column:
    """Whether a text of digits has a right Luhn check digit."""
    last = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, last - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), last - 1), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is one."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(IP)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def in_blocks(values: Column, use: Callable[[Column], Column], size: int = 256) -> Column:
    """`use` of the array of all blocks of `size` values; appending to or searching a block costs little in any text."""
    blocks = lambda v: F.transform(F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(size)),
                                   lambda i: F.slice(v, i + 1, F.lit(size)))
    # As elements of arrays, the values and their blocks are computed once, not for each use.
    return F.transform(F.transform(F.array(values), blocks), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches with their place, in code points, and the two words before them.

    The text between matches and the matches themselves take turns, so their
    lengths give the places.  Context words have blanks around them and are in
    lower case, with digits as 0; of very long ones, the last 200 characters count.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("value"))
    plain = lambda part: F.regexp_replace(F.translate(F.lower(part), "123456789", "0" * 9), r"\s+", " ")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        before = F.concat(state["recent"], F.right(plain(pair["before"]), F.lit(400)))
        words = F.when(F.endswith(before, F.lit(" ")), F.trim(F.substring_index(before, " ", -3))).otherwise("")
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.regexp_replace(words, " +", " ").alias("context"))
        recent = F.right(F.substring_index(F.concat(before, plain(pair["value"])), " ", -2), F.lit(400))
        return F.struct(end.alias("at"), recent.alias("recent"), F.array_append(state["spans"], span).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), state["recent"].alias("recent"), F.array().cast(_SPAN).alias("spans"))
        return F.aggregate(block, start, add, lambda end: F.struct(
            end["at"].alias("at"), end["recent"].alias("recent"), F.array_append(state["blocks"], end["spans"]).alias("blocks")))

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("recent"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
    spans = in_blocks(pairs, lambda blocks: F.aggregate(blocks, nothing, add_block, lambda state: F.flatten(state["blocks"])))
    return F.filter(spans, lambda s: s["value"].isNotNull())  # what follows the last match has none


def _valid_spans(kind: str, number: int) -> Column:
    """The valid matches in the column named after the kind, with the kind's number behind their start."""
    return F.transform(F.filter(kind, lambda s: is_valid(kind, s["value"])),
                       lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"),
                                          s["value"].alias("value"), s["context"].alias("context")))


def untouched(tokens: Column, spans: Column, sizes: tuple[int, ...] = (8192, 512, 32)) -> Column:
    """The tokens that no span overlaps; both are in order, so ever smaller blocks of tokens meet ever fewer spans."""
    touch = lambda s, start, end: (s["start"] < end) & (start < s["end"])
    if not sizes:
        return F.filter(tokens, lambda t: ~F.exists(spans, lambda s: touch(s, t["start"], t["end"])))

    def inside(block: Column) -> Column:
        near = F.filter(spans, lambda s: touch(s, F.get(block, F.lit(0))["start"], F.element_at(block, -1)["end"]))
        return F.transform(F.array(near), lambda few: untouched(block, few, sizes[1:]))[0]

    return in_blocks(tokens, lambda blocks: F.flatten(F.transform(blocks, inside)), sizes[0])


def base_spans(docs: DataFrame) -> DataFrame:
    """(id, text) to (id, base, tokens): valid matches of the strict patterns, and the tokens that none of them touches."""
    text, none = F.col("text"), F.array().cast(_SPAN)
    has_digit, has_at = text.rlike("[0-9]"), F.contains(text, F.lit("@"))
    worth = {"email": has_at, "ip": has_digit, "card": has_digit, "phone": has_digit}
    found = docs.select("id", *[F.when(worth[k], matches(text, PATTERNS[k])).otherwise(none).alias(k) for k in KINDS],
                        F.when(has_digit | has_at, matches(text, TOKEN)).otherwise(none).alias("tokens"))
    base = F.array_sort(F.concat(*[_valid_spans(k, i) for i, k in enumerate(KINDS)]))
    found = found.select("id", base.alias("base"), "tokens")
    free = F.when(F.size("tokens") > 0, untouched(F.col("tokens"), F.col("base"))).otherwise(none)
    return found.select("id", "base", free.alias("tokens"))


def good_contexts(spans: DataFrame, folder: str, *, rounds: int = 3, seeds: int = 5, confidence: float = 0.8) -> DataFrame:
    """(context, kind) of the contexts after which tokens are most surely of that kind.

    `spans` has the columns base and tokens.  A good context has at least
    `seeds` different seeds and, over all different tokens after it, an average
    score of `confidence`.  Texts are compared as shapes, with digits as 0.
    """
    spark = spans.sparkSession
    shape = lambda value: F.regexp_replace(value, "[0-9]", "0")
    seen = spans.select(F.explode("base").alias("s")).select("s.context", "s.kind", "s.value", F.lit(1.0).alias("score"))
    unseen = spans.select(F.explode("tokens").alias("s")).select("s.context", "s.value").where("context != ''").distinct()
    seen = seen.where("context != ''").distinct()
    support = seen.groupBy("context", "kind").agg(F.count(F.lit(1)).alias("n_seeds")).where(F.col("n_seeds") >= seeds)
    others = unseen.join(support.select("context").distinct(), "context", "left_semi").withColumn("shape", shape("value"))
    others.write.parquet(f"{folder}/others")
    support.write.parquet(f"{folder}/support")
    others, support = spark.read.parquet(f"{folder}/others"), spark.read.parquet(f"{folder}/support")
    n_others = others.groupBy("context").agg(F.count(F.lit(1)).alias("n_others"))
    contexts = (support.join(n_others, "context", "left").fillna(0, ["n_others"])
                .withColumn("score", F.col("n_seeds") / (F.col("n_seeds") + F.col("n_others"))))
    for number in range(rounds):
        contexts.write.parquet(f"{folder}/contexts-{number}")
        contexts = spark.read.parquet(f"{folder}/contexts-{number}")
        shapes = (others.join(contexts.select("context", "kind", "score"), "context")
                  .groupBy("shape", "kind").agg(F.max("score").alias("its_score")))
        after = (others.join(shapes, "shape").groupBy("context", "kind").agg(F.sum("its_score").alias("gained")))
        contexts = (contexts.drop("score").join(after, ["context", "kind"], "left")
                    .withColumn("score", (F.col("n_seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("n_seeds") + F.col("n_others")))
                    .drop("gained"))
    return contexts.where(F.col("score") >= confidence).groupBy("context").agg(F.max_by("kind", "score").alias("kind"))


def personal_data(docs: DataFrame, *, seeds: int = 5, confidence: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Each row's id, `base` (spans of the strict patterns) and `found` (spans that their contexts give away).

    Spans are structs of start, kind (its place in KINDS), end (exclusive),
    value and context, by start and then kind; places are code points.  Null
    texts count as empty and have none.  Rows with equal ids get each other's
    found spans only if their texts are equal too.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    base_spans(texts).write.parquet(f"{folder}/base")
    spans = spark.read.parquet(f"{folder}/base")
    contexts = good_contexts(spans, folder, seeds=seeds, confidence=confidence)
    key = F.xxhash64("id", "base", "tokens")
    found = (spans.where(F.size("tokens") > 0).select(key.alias("key"), F.explode("tokens").alias("t")).distinct()
             .withColumn("context", F.col("t.context")).join(contexts, "context")
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("t.start", "kind", "t.end", "t.value", "context"))).alias("found")))
    none = F.array().cast(spans.schema["base"].dataType)
    return (spans.withColumn("key", key).join(found, "key", "left")
            .select(F.col("id").alias(id_col), "base", F.coalesce("found", none).alias("found")))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")

