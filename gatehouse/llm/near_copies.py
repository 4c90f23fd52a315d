"""Near copies by ProbMinHash.

A document is the set of its shingles (runs of five words), each weighted by how
often it occurs.  Every shingle sends arrivals of a Poisson process, at its
weight as rate, to random registers; a register keeps the shingle that arrives
first.  Shingles stop sending once they can only be late.  Two documents agree
in a register with the probability Jaccard similarity of their weighted
shingles as probability.  Texts with repeated shingles have registers for equal
weights too, which agree as often as the plain sets are similar.

Documents that agree in several registers in a row (a band) meet in a bucket.
Buckets with one document are dropped at once, others when all their documents
are in one group.  In a bucket, every document's registers are compared with all
others'; a large bucket is dealt to pieces, and the document that meets most
others, such as the original among changed copies, is compared with all pieces.
In each round, a document's pair in another group whose registers agree most is
verified on the full shingle sets, and verified links join documents into groups.
When that finds few more links, the documents of all buckets that still hold
several groups are compared by their shingles, from rare to common: a near copy
shares one of a document's first few, so early in both that enough are left to be
alike.  Every such pair is verified, so no link is missed for want of a turn, and
the many texts that share just the common wording of a large group are never paired.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.components import connected_groups
from gatehouse.operators.joins import small_side
from gatehouse.options import BROADCAST_ROWS
from gatehouse.sources.tables import new_run_dir

REGISTERS = 128
BAND = 6  # registers in a band
PIECE = 4096  # documents of a bucket that are compared together
ROWS_AT_ONCE = 20_000  # sketches that a task holds
CELLS = 1 << 18  # counters that tell rare shingles from common ones

_find_words = re.compile(r"\w+").findall
_GOLDEN, _M1, _M2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Maps each recent word to its hash."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 400_000:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str, hashes: dict[str, int], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles' hashes, ascending, and how often each occurs.

    Words are runs of letters, digits and underscores in lower case.  A text with fewer words than a shingle is one shingle.
    """
    found = _find_words(text.lower())
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    n = max(1, len(h) - words + 1)
    run = h[:n]
    for k in range(1, min(words, len(h))):
        run = run * _M2 + h[k:k + n]
    return np.unique(mixed(run), return_counts=True)


def first_arrivals(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """For each register the element that arrives first (ProbMinHash).

    `registers` is a power of two.  Arrivals come in rounds of a few per element; an element drops out once
    its latest arrival is later than what every register has.
    """
    first, owner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    per_round = -(-6 * registers // len(elements))
    sent, now = 0, np.zeros(len(elements))
    while len(elements):
        ticks = np.arange(sent + 1, sent + per_round + 1, dtype=np.uint64) * _GOLDEN
        drawn = mixed(elements[:, None] + ticks)
        waits = -np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights[:, None]
        waits[:, 0] += now
        times = np.cumsum(waits, 1)
        early = times < first.max()
        at, to = times[early], (drawn[early] & np.uint64(registers - 1)).astype(np.int64)
        np.minimum.at(first, to, at)
        wins = at == first[to]
        owner[to[wins]] = np.broadcast_to(elements[:, None], times.shape)[early][wins]
        on = times[:, -1] < first.max()
        elements, weights, now, sent = elements[on], weights[on], times[on, -1], sent + per_round
    return owner


def band_keys(owner: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    rows = owner[:len(owner) // BAND * BAND].reshape(-1, BAND)
    key = np.arange(len(rows), dtype=np.uint64)
    for k in range(BAND):
        key = mixed(key * _GOLDEN + rows[:, k])
    return key.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, content, bands, sketch): a hash of all shingles, the band keys, and a byte of each register for equal weights."""
    hashes = WordHashes()  # of this task alone, so that idle workers keep no memory
    for b in batches:
        rows = []
        for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            found, counts = shingles(text, hashes)
            if len(found):
                owner = first_arrivals(found, np.ones(len(found)))
                bands = band_keys(owner)
                if counts.max() > 1:
                    bands = np.union1d(bands, band_keys(first_arrivals(found, counts.astype(np.float64))))
                rows.append((doc_id, xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63), bands,
                             (owner >> np.uint64(56)).astype(np.uint8).tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        types = [b.column(0).type, pa.int64(), pa.list_(pa.int64()), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "content", "bands", "sketch"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, shingles), 32 bits for each shingle."""
    hashes = WordHashes()
    for b in batches:
        sets = [np.unique((shingles(t, hashes)[0] >> np.uint64(32)).astype(np.uint32)).view(np.int32) for t in b.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sets, pa.list_(pa.int32()))], ["id", "shingles"])


def _agreeing(least: float, every: bool) -> Callable:
    """For some buckets' (bucket, id, group, sketch, home): pairs (a, b, share) of other groups with at least that share of equal registers.

    Each document is compared with those at home in the bucket; b's best pair is given, or `every` one.
    If the rows tell their `need` and `spare` (see `_rarest_shingles`), pairs that these rule out are left out.
    """

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket").combine_chunks()
        bucket, home = rows["bucket"].to_numpy(), rows["home"].to_numpy()
        group = rows["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
        need, spare = (rows[c].to_numpy() if c in rows.column_names else np.zeros(len(bucket)) for c in ("need", "spare"))
        ends = np.append(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)).tolist()
        pairs, shares = [np.zeros((2, 0), np.int64)], [np.zeros(0)]
        for start, end in zip([0, *ends], ends):
            homes = start + np.flatnonzero(home[start:end])
            for first in range(start, end if len(homes) else start, 64):
                some = slice(first, min(first + 64, end))
                if every:
                    b, a = np.nonzero((group[some, None] != group[None, homes]) & (spare[some, None] >= need[None, homes])
                                      & (spare[None, homes] >= need[some, None]))
                    share = np.count_nonzero(sketch[first + b] == sketch[homes[a]], axis=1) / REGISTERS
                else:
                    shared = np.count_nonzero(sketch[some, None] == sketch[None, homes], axis=2) / REGISTERS
                    shared[group[some, None] == group[None, homes]] = 0
                    b, a, share = np.arange(len(shared)), shared.argmax(1), shared.max(1)
                enough = share >= least
                pairs.append(np.stack([homes[a], first + b])[:, enough])
                shares.append(share[enough])
        a, b = np.concatenate(pairs, 1)
        return pa.table({"a": rows["id"].take(pa.array(a)), "b": rows["id"].take(pa.array(b)), "share": np.concatenate(shares)})

    return compare


def _rarest_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """(band, id, weight, need, spare): each document in the buckets (`band`) of its rarest shingles, one of which every near copy has.

    Near copies a and b share at least part * (size of a + size of b) shingles.  At the first one that both have, in one
    order of all shingles, as many must be left in a as in b, so a's `spare`, what is left beyond part * its own size,
    is at least b's `need`, part * its size, and the other way round.
    """
    part = similarity / (1 + similarity)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(CELLS, np.int64)
        for b in batches:
            n += np.bincount(b.column(0).flatten().to_numpy() & (CELLS - 1), minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["cell", "n"])

    counted = sets.select("shingles").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(CELLS, np.int64)
    common[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    common = sets.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bands, owners, needs, spares = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
            for row, found in enumerate(b.column(1)):
                found = found.values.to_numpy()
                first = int((1 - similarity) * len(found) + 1e-6) + 1
                bands.append(found[np.lexsort((found, common.value[found & (CELLS - 1)]))[:first]])
                owners.append(np.full(len(bands[-1]), row))
                needs.append(np.full(len(bands[-1]), part * len(found)))
                spares.append(len(found) - np.arange(len(bands[-1])) - part * len(found) + 1e-6)
            band, owner, need, spare = map(np.concatenate, (bands, owners, needs, spares))
            yield pa.RecordBatch.from_arrays([pa.array(band.astype(np.int64)), b.column(0).take(pa.array(owner)), pa.array(need.astype(np.int64)),
                                              pa.array(need), pa.array(spare)], ["band", "id", "weight", "need", "spare"])

    id_type = sets.schema["id"].dataType.simpleString()
    return sets.select("id", "shingles").mapInArrow(rarest, f"band long, id {id_type}, weight long, need double, spare double")


def _mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members (band, id, weight and others) of the buckets that hold several groups, with their group and the bucket's n, hub and largest group."""
    grouped = members.join(small_side(groups, BROADCAST_ROWS), members["id"] == groups["node"], "left").select(
        *[members[c] for c in members.columns], F.coalesce("group_id", "id").alias("group"))
    parts = grouped.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("weight", "id")).alias("hub"))
    mixed = parts.groupBy("band").agg(F.sum("n").alias("n"), F.max("hub")["id"].alias("hub"), F.max(F.struct("n", "group"))["group"].alias("largest"),
                                      F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
    return grouped.join(small_side(mixed, BROADCAST_ROWS), "band")


def _candidates(buckets: DataFrame, tested: DataFrame | None, number: int, similarity: float, every: bool) -> DataFrame:
    """Untested pairs (a, b) of different groups whose registers agree enough: each document's best one, or `every` one."""
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(number)), pieces).cast("int")
    everywhere = (F.col("id") == F.col("hub")) | (F.lit(every) & (F.col("group") != F.col("largest")))
    piece = F.explode(F.when(everywhere, F.sequence(F.lit(0), pieces - 1)).otherwise(F.array(own)))
    kept = ["id", "group", "sketch", *(["need", "spare"] if every else [])]
    dealt = buckets.select("band", *kept, own.alias("own"), piece.alias("piece"), (F.col("id") == F.col("hub")).alias("is_hub")).select(
        F.xxhash64("band", "piece").alias("bucket"), *kept, ((F.col("own") == F.col("piece")) | F.col("is_hub")).alias("home"))
    id_type, tasks = buckets.schema["id"].dataType.simpleString(), 8 + buckets.count() // ROWS_AT_ONCE
    # The share of registers that agree strays from the similarity by 0.035, four times which is left as margin.
    agreeing = (dealt.groupBy(F.pmod("bucket", F.lit(tasks)).alias("task"))
                .applyInArrow(_agreeing(similarity - 0.14, every), f"a {id_type}, b {id_type}, share double"))
    if not every:
        agreeing = agreeing.groupBy("b").agg(F.max_by("a", F.struct("share", "a")).alias("a"))
    pairs = agreeing.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.join(small_side(tested, BROADCAST_ROWS), ["a", "b"], "left_anti") if tested else pairs


def _verified(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    # Few enough pairs are sent to the sets, so that only sets in pairs are shuffled.
    sent = small_side(pairs, BROADCAST_ROWS)
    of = lambda x: sets.join(sent, sets["id"] == sent[x]).select("a", "b", F.col("shingles").alias(f"shingles_{x}"))
    return (of("a").join(of("b"), ["a", "b"])
            .where(both >= F.lit(similarity) * (F.size("shingles_a") + F.size("shingles_b") - both))
            .select("a", "b").distinct())


def near_copy_groups(docs: DataFrame, *, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's group: id, group_id (its smallest id), group_size and kept (true for that smallest id).

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least `similarity`; links join documents into groups.  Null, empty and
    wordless texts are groups of one.  Rows with equal ids count as one
    document, and rows with null ids are left out.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-copies")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")
    id_type = texts.schema["id"].dataType.simpleString()
    signed = written(texts.mapInArrow(_signatures, f"id {id_type}, content long, bands array<long>, sketch binary"), "signatures")

    # Texts with the same shingles are one node of the graph: the smallest id stands for all.
    same = signed.groupBy("content").agg(F.min("id").alias("node"))
    nodes = written(signed.join(same.select(F.col("node").alias("id")), "id", "left_semi"), "nodes")
    groups = nodes.select(F.col("id").alias("node"), F.col("id").alias("group_id"))
    each = nodes.select("id", F.explode("bands").alias("band"))
    shared = each.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(each.join(shared, "band"), "members")
    # A document's weight is how often it meets another.
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    # Few enough documents are looked up in place, so that the texts need no shuffle.
    sets = written(texts.join(small_side(weights.select("id"), BROADCAST_ROWS), "id", "left_semi")
                   .mapInArrow(_shingle_sets, f"id {id_type}, shingles array<int>"), "sets")
    members = members.join(weights.join(nodes.select("id", "sketch"), "id"), "id").select("band", "id", "weight", "sketch")
    members = written(_mixed_buckets(members, groups), "buckets")
    links, tested, number, every, most = None, None, 0, False, 0
    while True:
        pairs = written(_candidates(members, tested, number, similarity, every), f"pairs-{number}")
        tested = tested.union(pairs) if tested else pairs
        found = written(_verified(sets, pairs, similarity), f"links-{number}")
        more = found.count()
        if more:
            links = links.union(found) if links else found
            groups = connected_groups(links, f"{folder}/round-{number}")
        if every:
            break
        if more:
            members = written(_mixed_buckets(members.select("band", "id", "weight", "sketch"), groups), f"buckets-{number}")
        most = max(most, more)
        every, number = more <= most / 10, number + 1
        if every:
            left = members.select("id", "sketch").distinct()
            rarest = _rarest_shingles(sets.join(small_side(left.select("id"), BROADCAST_ROWS), "id", "left_semi"), similarity)
            members = written(_mixed_buckets(rarest, groups).join(small_side(left, BROADCAST_ROWS), "id"), "rarest")

    grouped = (same.join(groups, "node", "left")
               .select("content", F.coalesce("group_id", "node").alias("group_id")))
    members = signed.select("id", "content").distinct().join(grouped, "content").groupBy("id").agg(F.min("group_id").alias("group_id"))
    members = texts.select("id").distinct().join(members, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select(
        F.col("id").alias(id_col), "group_id", "group_size", (F.col("id") == F.col("group_id")).alias("kept"))
