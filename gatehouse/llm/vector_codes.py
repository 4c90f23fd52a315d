"""Short codes for vectors: each part is replaced by the number of its nearest codebook entry.

All arithmetic is on integers.  Parts and entries, filled up with zeros to a
power of two, go through a Walsh-Hadamard transform, which multiplies every
squared distance by the same factor.  Most of a part's size then lies in its
first values in sequency order (from few changes of sign to many), so the sum
of squared differences over them soon shows that an entry is too far off, and it
is dropped before the rest is summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.joins import lookup_join
from gatehouse.options import BROADCAST_ROWS
from gatehouse.sources.tables import new_run_dir

LONG_MAX = 2**63 - 1


def walsh_transform(rows: np.ndarray) -> np.ndarray:
    """Each row's Walsh-Hadamard transform in sequency order; rows are as long as a power of two."""
    size = rows.shape[1]
    out, half = rows, 1
    while half < size:
        pairs = out.reshape(len(rows), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows.shape)
        half *= 2
    # The value with s changes of sign stands at the reversed bits of s's Gray code.
    bits = size.bit_length() - 1
    places = [int(format(s ^ (s >> 1), f"0{bits}b")[::-1], 2) if bits else 0 for s in range(size)]
    return out[:, places]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the number of the nearest entry (the lowest of several) and its squared distance.  Exact."""
    width = max(1, parts.shape[1])
    size = 1 << (width - 1).bit_length()
    top = max(int(np.abs(a).max(initial=0)) for a in (parts, entries))
    # Sums of squares stay below this bound; Python's own integers take over where 64 bits don't hold it.
    whole = np.int64 if (2 * top * size) ** 2 * size < LONG_MAX else object

    def transformed(rows: np.ndarray) -> np.ndarray:
        filled = np.zeros((len(rows), size), whole)
        filled[:, :rows.shape[1]] = rows
        return walsh_transform(filled)

    x, y = transformed(parts), transformed(entries)
    # The entry nearest in the first value gives each part a distance that the nearest one can't exceed.
    guess = np.abs(x[:, :1] - y[None, :, 0]).argmin(1)
    bound = ((x - y[guess]) ** 2).sum(1)
    row, entry = (a.ravel() for a in np.indices((len(x), len(y))))
    total = np.zeros(len(row), whole)
    for s in range(size):
        total = total + (x[row, s] - y[entry, s]) ** 2
        near = (total <= bound[row]).astype(bool)
        row, entry, total = row[near], entry[near], total[near]
    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, int)
    least = np.minimum.reduceat(total, starts) if len(row) else total
    hits = np.flatnonzero(total == least[row])
    first = hits[np.unique(row[hits], return_index=True)[1]]
    return entry[first], total[first] // size


def scaled(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    """floor(scale * value) of each value, as one row per vector; short vectors go on with zeros."""
    counts = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    small = np.abs(values).max(initial=0) < 2.0**62
    out = np.zeros((len(vectors), length), np.int64 if small else object)
    out[np.arange(length) < counts[:, None]] = values.astype(np.int64) if small else [int(v) for v in values]
    return out


def _in_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """(part, vector, place)"""
    return vectors.reshape(len(vectors), parts, vectors.shape[1] // parts).transpose(1, 0, 2)


def _partial_sums(books: list[np.ndarray], length: int, scale: int) -> Callable:
    """Sums each entry's parts over a task's rows: (part, entry, place, total, n)."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(b.shape, object) for b in books]
        counts = [np.zeros(len(b), np.int64) for b in books]
        for batch in filter(len, batches):
            for p, rows in enumerate(_in_parts(scaled(batch.column(0), length, scale), len(books))):
                found, _ = nearest_entries(rows, books[p])
                rows = rows.astype(np.int64 if np.abs(rows).max(initial=0) < 2**40 else object)
                here = np.zeros(books[p].shape, rows.dtype)
                np.add.at(here, found, rows)
                totals[p] += here.astype(object)
                counts[p] += np.bincount(found, minlength=len(books[p]))
        rows = [(p, e, i, Decimal(int(v)), int(counts[p][e])) for p, total in enumerate(totals)
                for e in np.flatnonzero(counts[p]).tolist() for i, v in enumerate(total[e])]
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int32(), pa.int32(), pa.int32(), pa.decimal128(38, 0), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "entry", "place", "total", "n"])
    return sums


def _coded(books: list[np.ndarray], length: int, scale: int) -> Callable:
    """(vector, id, label) to (id, label, code, error)."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [nearest_entries(rows, books[p]) for p, rows in enumerate(_in_parts(scaled(batch.column(0), length, scale), len(books)))]
            numbers = np.stack([f for f, _ in found], 1).astype(np.uint8)
            errors = sum(e.astype(object) for _, e in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([n.tobytes().hex() for n in numbers], pa.string()),
                 pa.array([min(int(e), LONG_MAX) for e in errors], pa.int64())], ["id", "label", "code", "error"])
    return code


def compress_vectors(rows: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, list[list[list[int]]]]:
    """Each vector's code and squared error, and the codebooks (part, entry, place) that read the codes.

    Values become integers, floor(scale * value), and a vector is cut into
    `parts` equal parts.  A part's codebook starts as that part of the `entries`
    (at most 256) vectors with the smallest ids; `rounds` times, every part goes to its nearest
    entry and each entry becomes the mean, rounded down, of its parts.  The
    frame has id, label, code (two hex digits for each part), error, and
    label_error, the errors' sum over equal labels (null is one label).

    Rows whose vector is null or holds a null, NaN or infinite value are left
    out; repeated rows count as often as they come, and null ids come first.  Vectors
    shorter than the longest are taken to go on with zeros, up to a length that
    `parts` divides.  Without any vector, the frame and the codebooks are empty.
    Sums hold values up to 10**30; errors too large for a long are given as the greatest long.
    Only codebooks and their sums, whose size `parts`, `entries` and the vectors' length set, reach the driver.
    """
    spark = rows.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(vector_col).alias("vector"), F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    length = -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 1) // parts) * parts
    first = kept.orderBy("id", "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    books = [b.astype(object) for b in _in_parts(scaled(first, length, scale), parts)]
    for _ in range(rounds):
        sums = (kept.select("vector").mapInArrow(_partial_sums(books, length, scale), "part int, entry int, place int, total decimal(38,0), n long")
                .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        for r in sums:
            books[r.part][r.entry, r.place] = int(r.total) // r.n

    path = new_run_dir(spark, "vector-codes")
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    kept.mapInArrow(_coded(books, length, scale), f"id {types['id']}, label {types['label']}, code string, error long").write.parquet(path)
    # A struct equals another one with the same null, so null labels meet.
    coded = spark.read.parquet(path).withColumn("same", F.struct("label"))
    total = F.sum(F.col("error").cast("decimal(20,0)"))
    errors = coded.groupBy("same").agg(F.least(total, F.lit(LONG_MAX)).cast("long").alias("label_error"))
    coded = lookup_join(coded, errors, "same", max_broadcast_rows=BROADCAST_ROWS, salt_buckets=32, salt_columns=["id"])
    return coded.select("id", "label", "code", "error", "label_error"), [b.tolist() for b in books]


def codebook_digest(codebooks: list[list[list[int]]]) -> str:
    """SHA-256 of all values of the codebooks in order, joined by commas."""
    return hashlib.sha256(",".join(str(v) for part in codebooks for entry in part for v in entry).encode()).hexdigest()
