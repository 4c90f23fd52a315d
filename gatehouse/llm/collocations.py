"""Collocations: phrases whose words stand together far more often than apart.

Every place in a text gives one window of the words that follow it, up to the
longest phrase.  A task keeps windows and their counts in a burst trie: under a
shallow level of word numbers hang hash containers, which each hold the windows
of several first words and split in two when they grow too large.  When the
task's room is full, the largest containers are spilled, whole subtrees at a
time.  A spilled run is sorted, so windows with the same first words are
neighbours and their counts add up to those of every shorter phrase.  Runs are
cut by a hash of the whole phrase, so that each share of phrases is merged by
itself and no common word or pair makes one task do more than the others.

Words and pairs are counted first.  A longer phrase is frequent only if all its
pairs are, so the second reading counts windows no further than frequent pairs
reach, which leaves little of most texts.  Tasks know the frequent pairs by a
bitmap of bounded size; pairs that it takes for frequent by mistake cost time only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.joins import lookup_join
from gatehouse.options import BROADCAST_ROWS
from gatehouse.sources.tables import new_run_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"  # end a piece of text; phrases don't cross them
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_FOLD = bytes.maketrans(_UPPER + b"\t" + BREAKS, _LOWER + b" " + b"\n" * len(BREAKS))
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordNumbers(dict):
    """Numbers the words of one language as they come; 0 is the end of a piece, -1 is no word."""

    def __init__(self, trie: PhraseTrie, lang: bytes) -> None:
        super().__init__({b"\n": 0, b"": -1})
        self.trie, self.lang = trie, lang

    def __missing__(self, word: bytes) -> int:
        n, end = len(self.trie.words), word + b"\t" + self.lang
        self[word] = n
        self.trie.words.append(word)
        self.trie.ends.append(end)
        self.trie.hashes.append(xxhash.xxh64_intdigest(end, 42))  # as Spark's xxhash64
        return n


class PhraseTrie:
    """Counts windows of `shortest` to `longest` words and gives them off as sorted runs when there are too many.

    Windows go on only where `pairs`, a bitmap by hash of a pair, has a bit.
    """

    def __init__(self, shortest: int, longest: int, pairs: np.ndarray | None, room: int, burst: int) -> None:
        self.shortest, self.longest, self.pairs, self.room, self.burst = shortest, longest, pairs, room, burst
        self.forget_words()

    def forget_words(self) -> None:
        self.words, self.ends, self.hashes, self.numbers = [b""], [b""], [0], {}
        self.containers: list[Counter] = [Counter()]
        self.container_of = np.zeros(1, np.int32)  # by the number of the first word

    def word_numbers(self, text: bytes, lang: bytes) -> np.ndarray:
        """The text's words as numbers, with 0 after each piece."""
        numbers = self.numbers.get(lang)
        if numbers is None:
            numbers = self.numbers[lang] = WordNumbers(self, lang)
        found = (text.translate(_FOLD) + b"\n").replace(b"\n", b" \n ").split(b" ")
        out = np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))
        return out[out >= 0]

    def add(self, words: np.ndarray) -> None:
        """Count the window at each word."""
        goes_on = np.r_[(words[:-1] != 0) & (words[1:] != 0), False]
        if self.pairs is not None:
            hashes = np.array(self.hashes, np.uint64)[words]
            bit = pair_bit(hashes[:-1], hashes[1:], 8 * len(self.pairs))
            goes_on[:-1] &= (self.pairs[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        columns, reached = [words], np.arange(len(words))
        for _ in range(1, self.longest):
            on = (columns[-1] != 0) & goes_on[reached]
            reached = reached + on
            columns.append(np.where(on, words[reached], 0))
        windows = np.stack(columns, 1)[columns[self.shortest - 1] != 0]
        if len(self.container_of) < len(self.words):  # new words go to the last container
            self.container_of = np.pad(self.container_of, (0, 2 * len(self.words)), constant_values=len(self.containers) - 1)
        place = self.container_of[windows[:, 0]]
        order = np.argsort(place, kind="stable")
        keys = np.ascontiguousarray(windows[order]).view(f"S{4 * self.longest}").ravel().tolist()
        ends = np.cumsum(np.bincount(place, minlength=len(self.containers))).tolist()
        for n, (start, end) in enumerate(zip([0, *ends], ends)):
            if end > start:
                self.containers[n].update(keys[start:end])
                if len(self.containers[n]) > self.burst:
                    self._split(n)

    def _unpacked(self, container: Counter) -> np.ndarray:
        width = 4 * self.longest  # trailing zero bytes are not kept in keys
        return np.frombuffer(b"".join([k.ljust(width, b"\0") for k in container]), np.int32).reshape(-1, self.longest)

    def _split(self, n: int) -> None:
        """Give half of the container's windows, by first word, a container of their own."""
        first = self._unpacked(self.containers[n])[:, 0]
        middle = int(np.median(first))
        if first.min() == first.max():
            return  # one word's subtree stays whole
        upper = first > middle if (first > middle).any() else first >= middle
        keys, counts = list(self.containers[n]), list(self.containers[n].values())
        halves = [Counter(), Counter()]
        for k, c, u in zip(keys, counts, upper.tolist()):
            halves[u][k] = c
        self.containers[n] = halves[0]
        self.container_of[np.unique(first[upper])] = len(self.containers)
        self.containers.append(halves[1])

    def full(self) -> bool:
        return sum(map(len, self.containers)) > self.room or len(self.words) > self.room // 2

    def spill(self, everything: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Phrases with their language, their hashes and counts, of the largest containers or of all."""
        everything = everything or len(self.words) > self.room // 2
        left, chosen = sum(map(len, self.containers)), []
        for n in sorted(range(len(self.containers)), key=lambda n: -len(self.containers[n])):
            if everything or left > self.room // 2:
                chosen.append(n)
                left -= len(self.containers[n])
        windows = np.concatenate([self._unpacked(self.containers[n]) for n in chosen])
        counts = np.fromiter((c for n in chosen for c in self.containers[n].values()), np.int64, len(windows))
        for n in chosen:
            self.containers[n] = Counter()
        words, ends = pa.array(self.words, pa.binary()), pa.array(self.ends, pa.binary())
        hashes = np.array(self.hashes, np.uint64)
        by_text = np.empty(len(words), np.int32)
        by_text[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        order = np.lexsort([by_text[windows[:, k]] for k in reversed(range(self.longest))])
        windows, counts = windows[order], counts[order]
        phrases, keys, totals = [], [], []
        change = np.zeros(len(windows), bool)
        change[:1] = True
        joined = np.zeros(len(windows), np.uint64)
        for k in range(self.longest):
            column = windows[:, k]
            change[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(change)
            joined = (joined ^ hashes[column]) * _MIX
            joined ^= joined >> np.uint64(29)
            if k + 1 < self.shortest:
                continue
            sums = np.add.reduceat(counts, starts) if len(starts) else counts
            real = column[starts] != 0
            starts = starts[real]
            parts = [words.take(pa.array(windows[starts, j])) for j in range(k)] + [ends.take(pa.array(column[starts]))]
            phrases.append(pc.binary_join_element_wise(*parts, b" "))
            keys.append(joined[starts])
            totals.append(sums[real])
        if everything:
            self.forget_words()
        return pa.concat_arrays(phrases), np.concatenate(keys), np.concatenate(totals)


def pair_bit(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """The place of pairs of words, by the words' hashes, in a bitmap whose size is a power of two."""
    return (first ^ (second >> np.uint64(1))) & np.uint64(bits - 1)


def _runs(phrases: pa.Array, keys: np.ndarray, counts: np.ndarray, shares: int) -> pa.RecordBatch:
    """One row (share, lengths, phrases, counts), packed, for each share of the phrases."""
    share = (keys % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    phrases, counts, share = phrases.take(pa.array(order)), counts[order], share[order]
    _, offsets, data = phrases.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(phrases) + 1)
    pack, whole = zstandard.ZstdCompressor().compress, memoryview(data or b"")
    starts = np.flatnonzero(np.r_[True, share[1:] != share[:-1]][:len(share)]).tolist()
    rows = [(int(share[a]), pack(np.diff(offsets[a:b + 1]).tobytes()), pack(whole[offsets[a]:offsets[b]]), pack(counts[a:b].tobytes()))
            for a, b in zip(starts, [*starts[1:], len(share)])]
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] + [pa.binary()] * 3)],
                                      ["share", "lengths", "phrases", "counts"])


def _counted(shortest: int, longest: int, shares: int, pairs: Broadcast | None = None, room: int = 500_000, burst: int = 50_000,
             words_at_once: int = 200_000) -> Callable:
    """(lang, text as bytes) to packed runs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = pairs and np.frombuffer(pairs.value, np.uint8)
        trie, totals, waiting, n = PhraseTrie(shortest, longest, bitmap, room, burst), Counter(), [], 0
        for batch in batches:
            for row in zip(batch.column(0), batch.column(1)):
                lang, text = (value.as_py() for value in row)
                words = trie.word_numbers(text, lang)
                totals[lang] += int(np.count_nonzero(words))
                waiting.append(words)
                n += len(words)
                if n > words_at_once:
                    trie.add(np.concatenate(waiting))
                    waiting, n = [], 0
                    if trie.full():
                        yield _runs(*trie.spill(), shares)
        if waiting:
            trie.add(np.concatenate(waiting))
        yield _runs(*trie.spill(everything=True), shares)
        langs = list(totals) if shortest == 1 else []  # a phrase without words stands for all words of its language
        yield _runs(pa.array([b"\t" + lang for lang in langs], pa.binary()),
                    np.fromiter(map(xxhash.xxh3_64_intdigest, langs), np.uint64, len(langs)),
                    np.array([totals[lang] for lang in langs], np.int64), shares)
    return count


def _merged(least: int) -> Callable:
    """The phrases of one share that occur often enough: (phrase, n)."""
    def merge(runs: pa.Table) -> pa.Table:
        unpack, parts = zstandard.ZstdDecompressor().decompress, []
        for lengths, phrases, counts in zip(*(runs.column(c).to_pylist() for c in ("lengths", "phrases", "counts"))):
            offsets = np.concatenate([[0], np.cumsum(np.frombuffer(unpack(lengths), np.int32))]).astype(np.int32)
            keys = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(unpack(phrases))])
            parts.append(pa.table({"phrase": keys, "n": np.frombuffer(unpack(counts), np.int64)}))
        sums = pa.concat_tables(parts).group_by("phrase").aggregate([("n", "sum")])
        kept = sums.filter(pc.or_(pc.greater_equal(sums["n_sum"], least), pc.starts_with(sums["phrase"], b"\t")))
        return pa.table({"phrase": kept["phrase"].cast(pa.string()), "n": kept["n_sum"]})
    return merge


def frequent_phrases(docs: DataFrame, *, longest: int = 4, least: int = 30, lang_col: str = "lang", text_col: str = "text",
                     share_bytes: int = 4 << 20) -> DataFrame:
    """(lang, phrase, words, n): every phrase of up to `longest` words that occurs at least `least` times in its language.

    The empty phrase, of no words, stands for all words of the language.  A-Z
    count as a-z; words are what spaces and tabs divide, and phrases lie between
    punctuation marks and line ends.  A null language is `und`; null and empty texts have no
    words, and repeated rows count as often as they come.  Other columns are ignored.
    Phrases are merged in as many shares as `share_bytes` goes into the texts' size.  The result is a table in the shared folder.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).cast("binary").alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0

    def counted(shortest: int, longest: int, pairs: Broadcast | None = None) -> DataFrame:
        runs = texts.mapInArrow(_counted(shortest, longest, 16 + size // share_bytes, pairs),
                                "share long, lengths binary, phrases binary, counts binary")
        merged = runs.groupBy("share").applyInArrow(_merged(least), "phrase string, n long")
        cut = F.instr("phrase", "\t")
        phrase = F.substring(F.col("phrase"), F.lit(1), cut - 1)
        rows = merged.select(F.substring(F.col("phrase"), cut + 1, F.length("phrase")).alias("lang"), phrase.alias("phrase"),
                             F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("words"), "n")
        rows.write.parquet(f"{folder}/{longest}")
        return spark.read.parquet(f"{folder}/{longest}")

    short = counted(1, min(2, longest))
    if longest < 3:
        return short
    pairs = spark.sparkContext.broadcast(_pair_bitmap(short.where("words = 2")))
    return short.unionByName(counted(3, longest, pairs))


def _pair_bitmap(pairs: DataFrame, most_bits: int = 1 << 28) -> bytes:
    """A bit for each pair of words: 16 to 32 times as many bits as pairs, but at most `most_bits` (32 MB)."""
    bits = min(most_bits, 1 << max(15, (16 * pairs.count()).bit_length()))
    first, second = (F.xxhash64(F.concat_ws("\t", F.get(F.split("phrase", " "), F.lit(i)), "lang")) for i in (0, 1))
    bit = first.bitwiseXOR(F.shiftrightunsigned(second, 1)).bitwiseAND(bits - 1)
    # Spark's bitmaps have 2**15 bits each.
    maps = (pairs.select(F.shiftright(bit, 15).alias("number"), bit.bitwiseAND((1 << 15) - 1).alias("bit"))
            .groupBy("number").agg(F.bitmap_construct_agg("bit").alias("map")).collect())
    out = bytearray(bits // 8)
    for r in maps:
        out[r.number << 12:(r.number + 1) << 12] = r.map
    return bytes(out)


def scored_collocations(phrases: DataFrame, *, top: int = 2000, inside: int = 80) -> DataFrame:
    """The `top` collocations of each language among counted `phrases` (lang, phrase, words, n).

    A phrase seen a times is cut in two where its parts, seen l and r times, fit
    best without each other; its score is 2,000,000 * a / (l + r), rounded down: a
    million if the parts never stand apart.  A phrase is left out if it lies
    within a longer one that makes up at least `inside` percent of its places.
    Ties go by the phrase's bytes.
    """
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    counts = phrases.select(F.struct("lang", "phrase").alias("key"), "n")
    several = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    longer = several.where("words > 2").withColumn("w", F.split("phrase", " "))
    longer = longer.withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    longer = (longer.groupBy("lang", F.array_join(F.slice("w", F.col("start"), F.col("length")), " ").alias("phrase"))
              .agg(F.max("a").alias("longer")))
    # Not broadcast, though the file that it comes from may be small enough.
    alone = several.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * inside))

    def looked_up(rows: DataFrame, part: str, out: str) -> DataFrame:
        key = F.struct("lang", F.expr(part).alias("phrase")).alias("key")
        # Single words begin or end very many phrases; longer parts don't.
        found = lookup_join(rows.select("*", key), counts, "key", how="inner", max_broadcast_rows=BROADCAST_ROWS,
                            salt_buckets=8, salt_columns=["phrase"], may_be_hot=~F.col("key.phrase").contains(" "))
        return found.withColumnRenamed("n", out).drop("key")

    cuts = alone.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = looked_up(looked_up(cuts, "substring_index(phrase, ' ', k)", "l"), "substring_index(phrase, ' ', k - words)", "r")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    kept = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # The best of each share first, so that no task sorts a whole language.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    kept = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for groups in (["lang", "share"], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*best))).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("lang", "n")
    return kept.join(F.broadcast(totals) if totals.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, **options) -> DataFrame:
    """The documents' collocations, by both functions above."""
    return scored_collocations(frequent_phrases(docs, **options))
