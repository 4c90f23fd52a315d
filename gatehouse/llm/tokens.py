"""Token counts by heap-driven byte-pair merging.

A text is cut into words by the tokenizer file's own rules.  Each word starts
as one symbol per byte; a heap holds its adjacent pairs by merge rank and a
linked list holds the symbols left, so the lowest-ranked pair merges next until
no pair has a rank.  A word then has as many tokens as symbols it began with,
less its merges: no token identifier is ever produced.  Words repeat, so each
worker remembers the counts of recent ones.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Separators that str.split() knows but the tokenizer's white space does not include.
_CONTROLS = re.compile("[\x1c-\x1f]")
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def merged_length(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many symbols are left once every ranked pair has merged, lowest rank first."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(found[0], i) for i in range(n - 1) if (found := ranks.get((symbols[i], symbols[i + 1])))]
    heapq.heapify(heap)
    left = n
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] < 0:
            continue
        found = ranks.get((symbols[i], symbols[j]))
        if not found or found[0] != rank:
            continue  # one of the two symbols has merged since
        symbols[i], symbols[j] = found[1], -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        left -= 1
        if before[i] >= 0 and (found := ranks.get((symbols[before[i]], symbols[i]))):
            heapq.heappush(heap, (found[0], before[i]))
        if after[i] < n and (found := ranks.get((symbols[i], symbols[after[i]]))):
            heapq.heappush(heap, (found[0], i))
    return left


class TokenCounter(dict):
    """Counts tokens as the tokenizer file describes.

    It maps each recent stretch without white space to its count, and keeps the
    counts of recent words, which recur with other capitals and marks around them.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 400_000) -> None:
        super().__init__()
        spec = json.loads(tokenizer_json)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.ranks = {(vocab[a], vocab[b]): (i, vocab[a + b]) for i, (a, b) in enumerate(spec["model"]["merges"])}
        self.inner = [vocab[c] for c in byte_symbols()]
        self.last = [vocab[c + suffix] for c in byte_symbols()]
        self.find_words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        library = Tokenizer.from_str(tokenizer_json)
        self.normalize, self.cut_words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.cut_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.words: dict[str, int] = {}
        self.remembered = remembered

    def __missing__(self, stretch: str) -> int:
        if stretch.isascii():
            found = self.find_words(stretch.lower())
        else:  # the tokenizer's own steps, as versions of Unicode differ on rare characters
            text = self.normalize(stretch)
            found = [text[a:b] for _, (a, b) in self.cut_words(text)]
        total = 0
        for word in found:
            n = self.words.get(word)
            total += self._merge(word) if n is None else n
        if len(self) >= self.remembered:
            self.clear()
        self[stretch] = total
        return total

    def _merge(self, word: str) -> int:
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        if len(self.words) >= self.remembered:
            self.words.clear()
        n = self.words[word] = merged_length(symbols, self.ranks)
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            parts = self.cut_special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        stretches = _SPACES.split(text) if _CONTROLS.search(text) else text.split()
        return sum(map(self.__getitem__, stretches))


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    """The worker process's counter of this tokenizer, kept from one task to the next."""
    return TokenCounter(tokenizer_json)


def token_counts(docs: DataFrame, tokenizer: str, *, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's size in bytes and tokens, and whether it has more than `limit` tokens.

    `tokenizer` is the path of a byte-level BPE file with word ends, read by the
    driver.  A null text counts as empty and has no tokens; repeated rows and
    null identifiers are counted like any other row; other columns are ignored.
    Special tokens written out in a text count as one token each.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for b in batches:
            tokens = pa.array([counter.count(t) for t in b.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), tokens], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
