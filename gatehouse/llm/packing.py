"""Order-preserving packing of tokenised documents into training sequences.

Each task reads its documents in order as one stream of token ids and cuts it
into sequences of at most `length` tokens.  Cuts may fall where a document or a
sentence ends, or, at a higher price, anywhere.  Dynamic
programming picks the cuts with the least padding plus penalties for documents
and sentences cut in two; as a sequence reaches back a bounded number of tokens,
the best previous cut is the head of a monotone queue, so the work is linear.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tokens import byte_symbols

# How byte-level BPE cuts a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class Encoder:
    """Token ids of texts by a byte-level BPE file; special tokens written out in a text count as such."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)
        self.ends_sentence = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
        for token, i in ranks.items():
            self.ends_sentence[i] = token.endswith((b".", b"!", b"?", b"\n"))

    def encode(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special=self.special)


def best_cuts(ends: list[int], penalties: list[float], length: int, inside: float, most_inside: int = 3) -> list[int]:
    """Positions that close each sequence, at least cost, over the allowed cuts `ends` (ascending, no gap over `length`).

    From one allowed cut to the next chosen one lie up to `most_inside` full
    sequences, each closed by a cut anywhere at the cost `inside`, and one last
    sequence, which costs its padding and the penalty of its end.
    """
    at, cost, back = [0, *ends], [0.0], [(0, 0)]
    # Cuts that can still be the best to start from, with cost + position ascending: the monotone queue.
    # It has one head for each number of full sequences, as those reach further back.
    queue, reaches = [0], [0.0]
    heads = [0] * (most_inside + 1)
    extra = [(k, length * (k + 1), inside * k) for k in range(most_inside + 1)]
    for j, penalty in enumerate(penalties, 1):
        pos = at[j]
        best, source = float("inf"), (0, 0)
        for k, span, paid in extra:
            head = heads[k]
            while at[queue[head]] < pos - span:
                head += 1
            heads[k] = head
            total = reaches[head] + span + paid
            if total < best:
                best, source = total, (queue[head], k)
        cost.append(best - pos + penalty)
        back.append(source)
        reach = cost[j] + pos
        while reaches and reaches[-1] >= reach:
            reaches.pop()
            queue.pop()
        queue.append(j)
        reaches.append(reach)
        newest = len(queue) - 1
        if heads[0] > newest:
            heads = [min(h, newest) for h in heads]
    cuts, j = [], len(ends)
    while j:
        i, k = back[j]
        cuts += [at[j], *(at[i] + length * n for n in range(k, 0, -1) if at[i] + length * n < at[j])]
        j = i
    return cuts[::-1]


def allowed_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, length: int, penalty: float) -> tuple[list[int], list[float]]:
    """All allowed cuts with their penalties: none where a document ends, `penalty` elsewhere.

    Where neither a document nor a sentence ends for more than `length` tokens, every `length`-th position is allowed.
    """
    ends = np.union1d(doc_ends, sentence_ends)
    starts = np.concatenate([[0], ends[:-1]])
    long = np.flatnonzero(ends - starts > length)
    if len(long):
        ends = np.union1d(ends, np.concatenate([np.arange(starts[k] + length, ends[k], length) for k in long]))
    return ends.tolist(), np.where(np.isin(ends, doc_ends), 0.0, penalty).tolist()


def _powers(total: int) -> list[int]:
    """The powers of two that make up `total`, largest first."""
    return [1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1]


class Packer:
    """Packs a stream of documents in order; gives the pieces of finished sequences."""

    def __init__(self, ends_sentence: np.ndarray, length: int, penalty: float, inside: float,
                 first_sequence: int, block: int = 128) -> None:
        self.ends_sentence, self.length, self.block = ends_sentence, length, block * length
        self.penalty, self.inside = penalty, inside
        self.sequence = first_sequence
        self.docs: deque[tuple] = deque()  # (id, ids not yet packed, ids packed before, ids in all)
        self.waiting = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        self.docs.append((doc_id, ids, 0, len(ids)))
        self.waiting += len(ids)
        if self.waiting >= self.block:
            yield from self._pack(self._cuts()[:-8])  # the last cuts may change with what follows

    def finish(self) -> Iterator[tuple]:
        """The rest.  Its last, partly filled sequence is split into powers of two, which need no padding."""
        if self.waiting:
            cuts = self._cuts()
            last = cuts[-2] if len(cuts) > 1 else 0
            yield from self._pack([*cuts[:-1], *(last + np.cumsum(_powers(cuts[-1] - last))).tolist()])

    def _cuts(self) -> list[int]:
        ids = np.concatenate([d[1] for d in self.docs])
        doc_ends = np.cumsum([len(d[1]) for d in self.docs])
        sentence_ends = np.flatnonzero(self.ends_sentence[ids]) + 1
        return best_cuts(*allowed_cuts(doc_ends, sentence_ends, self.length, self.penalty), self.length, self.inside)

    def _pack(self, cuts: list[int]) -> Iterator[tuple]:
        done = 0
        for cut in cuts:
            offset = 0
            while done < cut:
                doc_id, ids, start, total = self.docs.popleft()
                piece = ids[: cut - done]
                yield doc_id, start, len(piece), total, self.sequence, offset, piece.tobytes()
                done, offset = done + len(piece), offset + len(piece)
                if len(piece) < len(ids):
                    self.docs.appendleft((doc_id, ids[len(piece):], start + len(piece), total))
            self.sequence += 1
        self.waiting -= done


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Encoder:
    """The worker process's encoder of this tokenizer, kept from one task to the next."""
    return Encoder(tokenizer_json)


def pack_documents(docs: DataFrame, tokenizer: str, *, length: int = 1024, end_id: int = 0, penalty: float = 2.0,
                   inside: float = 6.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence, with the piece's token ids (little-endian, 32 bits each).

    Every document is its tokens by the byte-level BPE file at path `tokenizer`,
    then `end_id`; a null text counts as empty and so is `end_id` alone.  Each
    token lies in exactly one piece; pieces follow each other without gaps in
    their sequence.  `penalty` is what a cut between two sentences of a document
    costs, in tokens of padding, and `inside` what one inside a sentence costs.  Each task packs its own documents, so at most one
    sequence a task is left partly filled, and that is split into powers of
    two.  Repeated rows are packed as often as they occur; other columns are
    ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        packer = Packer(encoder.ends_sentence, length, penalty, inside, TaskContext.get().partitionId() << 33)
        end = np.uint32(end_id)
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        id_type, names = None, ["id", *(c.split()[0] for c in PIECES.split(", "))]
        for b in batches:
            id_type = b.column(0).type
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                rows.extend(packer.add(doc_id, np.append(encoder.encode(text), end).astype("<u4")))
                if len(rows) >= 2000:
                    yield batch()
        if id_type is not None:
            rows.extend(packer.finish())
            yield batch()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    packed = rows.mapInArrow(pack, f"id {rows.schema['id'].dataType.simpleString()}, {PIECES}")
    return packed.withColumnRenamed("id", id_col)
