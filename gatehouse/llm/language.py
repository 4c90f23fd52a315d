"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier over hashed
letter n-grams predicts each bit, and a text gets the language whose codeword
loses least against the predicted margins, each bit weighing as much as its
classifier has proved reliable.  A few wrong bits do no harm, as codewords
differ in many; where two codewords lose about the same, the text is flagged as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 13
UNDETERMINED = "und"


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each of `n` languages.

    Up to seven languages have the exhaustive code: a column for every way to
    part them in two.  More have the random code, of 200 drawn, whose two
    closest rows are farthest apart.
    """
    if n <= 7:
        parts = np.arange(1, 1 << max(0, n - 1))
        rest = [np.where(parts >> k & 1, -1, 1) for k in range(n - 1)]
        return np.array([np.ones_like(parts), *rest])[:n].astype(np.float32)
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (n, 10 * int(np.ceil(np.log2(n)))))
        code = code[:, np.abs(code.sum(0)) < n]
        closest = ((code.shape[1] - code @ code.T) // 2 + np.eye(n, dtype=int) * code.shape[1]).min()
        if closest > apart:
            best, apart = code, closest
    return best.astype(np.float32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def letter_grams(text: str) -> np.ndarray | None:
    """The text's hashed two- and three-letter n-grams, word edges included, as a unit vector; None without letters."""
    c = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")]
    a, b, d = c[:-2], c[1:-1], c[2:]
    inside = np.flatnonzero(b)
    if not len(inside):
        return None
    a, b, d = a[inside], b[inside], d[inside]
    two = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)
    three = (two ^ (two >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + d * np.uint32(0x27D4EB2F)
    counts = np.bincount(two >> np.uint32(19), minlength=FEATURES) + np.bincount(three >> np.uint32(19), minlength=FEATURES)
    v = np.sqrt(counts.astype(np.float32))
    return v / np.linalg.norm(v)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the bit classifiers' weights and each bit's reliability."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, vectors: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Each vector's language, and how clearly it wins: 0 for a tie with the next, 1 for no loss at all."""
        if len(self.languages) == 1:
            return self.languages * len(vectors), np.ones(len(vectors))
        margins = vectors @ self.weights
        loss = np.stack([np.maximum(0, 1 - margins * word) @ self.reliability for word in self.code], 1)
        first, second = np.sort(loss, 1)[:, :2].T
        return [self.languages[i] for i in loss.argmin(1)], (second - first) / np.maximum(first + second, 1e-9)


def fit_bits(vectors: np.ndarray, labels: np.ndarray, languages: list[str], ridge: float = 0.1) -> LanguageModel:
    """Fits all bits at once by ridge regression on the codewords.

    A bit's reliability is how much better than chance it predicts rows when
    they are left out, which ridge regression gives without fitting anew.
    """
    code = codewords(len(languages))
    if len(languages) == 1:
        return LanguageModel(languages, code, np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    target = code[labels]
    inverse = np.linalg.inv(vectors @ vectors.T + ridge * np.eye(len(vectors), dtype=np.float32))
    dual = inverse @ target
    left_out = target - dual / np.diag(inverse)[:, None]
    reliability = np.maximum(2 * (left_out * target > 0).mean(0) - 1, 0.01)
    return LanguageModel(languages, code, (vectors.T @ dual).astype(np.float32), reliability)


def fit_languages(docs: DataFrame, *, sample: int = 1200, seed: int = 11, text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel | None:
    """Fits a model on about `sample` labelled rows, as many of each language as there are; None without labelled rows.

    Only the sampled rows' n-gram vectors come to the driver, never texts.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    each = max(20, sample // max(1, len(counts)))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(lang, v.tobytes()) for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
                     if (v := letter_grams(text)) is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.binary())], ["lang", "v"])

    rows = (labelled.sampleBy(lang_col, {lang: min(1.0, each / n) for lang, n in counts.items()}, seed)
            .select(lang_col, text_col).mapInArrow(vectors, "lang string, v binary").collect())
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    return fit_bits(np.array([np.frombuffer(r[1], np.float32) for r in rows]),
                    np.array([languages.index(r[0]) for r in rows]), languages)


def language_of(text: Column, model: LanguageModel | None, *, clear: float = 0.02) -> Column:
    """A text's language, as struct of lang_pred, score (0 to 1) and ambiguous (a score under `clear`).

    Null texts and texts without a letter are `und`, with score 0 and not
    ambiguous; so is every text if there is no model.
    """

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts), 256):
            part = [(start + i, v) for i, text in enumerate(texts[start:start + 256].to_pylist())
                    if model and text and (v := letter_grams(text)) is not None]
            if part:
                found, scores[[i for i, _ in part]] = model.predict(np.array([v for _, v in part]))
                for (i, _), language in zip(part, found):
                    languages[i] = language
        languages = pa.array(languages, pa.string())
        unclear = (scores < clear) & (languages.to_numpy(zero_copy_only=False) != UNDETERMINED)
        return pa.StructArray.from_arrays([languages, pa.array(scores), pa.array(unclear)], ["lang_pred", "score", "ambiguous"])

    return predict(text)


def in_fold(doc_id: Column, folds: int, fold: int = 0) -> Column:
    """Whether a document belongs to one of `folds` folds, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
