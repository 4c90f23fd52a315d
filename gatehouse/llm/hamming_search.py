"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each an index of its own.  A query first looks up
codes that equal it in a segment, then codes that differ there in one bit, in
two, and so on, one segment after another.  When the first s of m segments are
searched to radius r and the others to r - 1, every code within m * r + s - 1
bits has been met; a query is finished once its k-th nearest lies within that,
so the result is exact.

Codes are dealt to blocks, which are indexed and searched each by itself, so that
what is written grows with the nearest codes found and not with those looked at.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.sources.tables import new_run_dir

BLOCK = 1 << 18  # codes that are searched together
SHARES = 8  # the most tasks that divide the queries to one block


def sign_code(vector: Column, bits: int, width: int) -> Column:
    """The signs of a vector's first `bits` values as an array of segments of `width` bits (the last may be narrower)."""
    segments = []
    for start in range(0, bits, width):
        places = range(start, min(start + width, bits))
        segments.append(sum((F.when(F.get(vector, F.lit(p)) > 0, F.lit(1 << i)).otherwise(F.lit(0))
                             for i, p in enumerate(places)), F.lit(0)))
    return F.array(*segments)


class SegmentIndex:
    """Finds the codes nearest to a query among the rows of `codes`, which stand for `sizes` rows each."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, width: int) -> None:
        self.codes, self.sizes, self.width = codes, sizes, width
        self.order = [np.argsort(values, kind="stable") for values in codes.T]  # rows by their value in each segment
        self.starts = [np.append(0, np.cumsum(np.bincount(values, minlength=1 << width))) for values in codes.T]
        self.flips: list[np.ndarray] = []  # by radius
        self.met = np.zeros(len(codes), bool)

    def _looked_up(self, segment: int, own: int, radius: int) -> np.ndarray:
        """The rows that differ from `own` in `radius` bits of a segment."""
        if radius == len(self.flips):
            self.flips.append(np.array([sum(1 << i for i in c) for c in combinations(range(self.width), radius)]))
        values, starts = own ^ self.flips[radius], self.starts[segment]
        first, n = starts[values], starts[values + 1] - starts[values]
        return self.order[segment][np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the codes that can hold the k nearest; of equally far codes, those that come first."""
        segments, left = len(query), len(self.codes)
        rows, distances, at_distance = [], [], np.zeros(segments * self.width + 1)
        self.met[:] = False
        for step in range(segments * (self.width + 1)):
            radius, segment = divmod(step, segments)
            # With more values to look up than codes left, the codes are compared one by one.
            met = self._looked_up(segment, query[segment], radius) if comb(self.width, radius) < left else np.arange(len(self.codes))
            met = met[~self.met[met]]
            self.met[met] = True
            left -= len(met)
            rows.append(met)
            distances.append(np.bitwise_count(self.codes[met] ^ query).sum(1, dtype=np.int64))
            at_distance += np.bincount(distances[-1], self.sizes[met], len(at_distance))
            if not left or at_distance[:step + 1].sum() >= k:
                break
        row, distance = np.concatenate(rows), np.concatenate(distances)
        last = np.searchsorted(np.cumsum(at_distance), k)  # the distance of the k-th nearest
        row, distance = row[distance <= last], distance[distance <= last]
        order = np.lexsort([row, distance])[:np.count_nonzero(distance < last) + k]
        return row[order], distance[order]


def _search(width: int, k: int) -> Callable:
    """(code, ids) and (query) of one block to (query, ids, distance)."""

    def search(codes: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(codes) or not len(queries):
            return pa.table({"query": queries["query"][:0], "ids": codes["ids"][:0], "distance": pa.array([], pa.int64())})
        codes = codes.append_column("first", pc.list_element(codes["ids"], 0)).sort_by("first")
        plain = lambda column: column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
        index = SegmentIndex(plain(codes["code"]), pc.list_value_length(codes["ids"]).to_numpy(), width)
        found = [index.nearest(query, k) for query in plain(queries["query"])]
        of_query = np.repeat(np.arange(len(found)), [len(rows) for rows, _ in found])
        return pa.table({"query": queries["query"].take(pa.array(of_query)),
                         "ids": codes["ids"].take(pa.array(np.concatenate([rows for rows, _ in found]))),
                         "distance": np.concatenate([distances for _, distances in found])})

    return search


def nearest_codes(rows: DataFrame, queries: DataFrame, *, bits: int, k: int = 10, width: int | None = None,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` rows nearest to each query: query_id, neighbour_id, distance in bits, rank.

    Codes are the signs of the vectors' first `bits` values; a missing or null
    value counts as not positive.  Ties go to the smaller id; a query is not its
    own neighbour.  Rows with a null vector or id are neither found nor
    searched for, and rows with equal id and code count once.  With fewer than k
    other rows, all are returned.  `width` is the bits in a segment: by default
    about the logarithm of the number of codes in a block, so that a segment's value is
    shared by few codes at any size.  Equal codes are searched for and found once,
    with the k + 1 smallest of their ids.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "nearest")
    block_rows = min(BLOCK, rows.count())
    width = width or -(-bits // max(1, -(-bits // 20), round(bits / max(4, block_rows.bit_length()))))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def coded(df: DataFrame) -> DataFrame:
        return (df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
                .select(F.col(id_col).alias("id"), sign_code(F.col(vector_col), bits, width).alias("code")).distinct())

    # The smallest ids of each code: first within shares of a code's rows, then overall.
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    ids = coded(rows).withColumn("place", F.row_number().over(Window.partitionBy("code", part).orderBy("id"))).where(F.col("place") <= k + 1)
    ids = ids.withColumn("place", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("place") <= k + 1)
    codes = written(ids.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    asked = written(coded(queries), "queries")
    different = asked.select(F.col("code").alias("query")).distinct()

    # Each block of codes meets each share of the queries in a group of its own.
    blocks, shares = 1 + codes.count() // BLOCK, min(SHARES, 1 + asked.count() // 32)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    blocked = codes.select("code", "ids", dealt("code", blocks).alias("block"), numbers(shares).alias("share"))
    shared = different.select("query", dealt("query", shares).alias("share"), numbers(blocks).alias("block"))
    id_type = asked.schema["id"].dataType.simpleString()
    found = (blocked.groupBy("block", "share").cogroup(shared.groupBy("block", "share"))
             .applyInArrow(_search(width, k + 1), f"query array<int>, ids array<{id_type}>, distance long"))

    def ranked(pairs: DataFrame, query: str, most: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(query).orderBy("distance", "neighbour_id"))
        return pairs.withColumn("rank", rank).where(F.col("rank") <= most)

    nearest = ranked(found.select("query", F.explode("ids").alias("neighbour_id"), F.col("distance").cast("int").alias("distance")), "query", k + 1)
    pairs = (asked.join(nearest, asked["code"] == nearest["query"])
             .select(F.col("id").alias("query_id"), "neighbour_id", "distance").where("query_id != neighbour_id"))
    return ranked(pairs, "query_id", k)
