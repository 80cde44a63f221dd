"""Fingerprints of documents that add up: one vector for each paragraph, summed.

A paragraph (a line of the text) is hashed to a vector of two parts, and a document's
fingerprint is the sum of its paragraphs' vectors:

* 8 lanes modulo 2^64, filled by a 512-bit hash of the paragraph.  Two texts agree here
  exactly when they hold the same paragraphs equally often, in any order.
* 128 lanes modulo 2^16.  Each window of five words (all words of a shorter paragraph)
  adds 1 to one lane or takes 1 from it.  The squared distance of two such vectors
  estimates how many windows the texts don't share.

So a paragraph can be added to or taken from a fingerprint without the rest of the text:
``combined`` of two texts' fingerprints is that of both joined by a newline, and
``without`` undoes it.

A null text counts as empty, which is one empty paragraph.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from starkeep.llm.common import text_slices

EXACT_LANES, WINDOW_LANES, WINDOW = 8, 128, 5
EXACT_BYTES = 8 * EXACT_LANES
SIZE = EXACT_BYTES + 2 * WINDOW_LANES

_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept for the next text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        found = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = found
        return found


_words = WordHashes()


def window_hashes(words: np.ndarray, paragraph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each window of five words within a paragraph, or for all words of a
    shorter one, and the paragraph it lies in.  ``paragraph`` ascends."""
    at = np.arange(len(words))
    first = np.searchsorted(paragraph, paragraph)
    starts = (at == first) | (at + WINDOW <= np.searchsorted(paragraph, paragraph, side="right"))
    at = at[starts]
    hashes = np.zeros(len(at), np.uint64)
    for k in range(WINDOW):
        inside = at + k < len(words)
        inside[inside] = paragraph[at[inside] + k] == paragraph[at[inside]]
        hashes *= _STEP
        hashes[inside] += words[at[inside] + k]
    hashes ^= hashes >> np.uint64(32)
    return hashes * _STEP, paragraph[at]


def fingerprints(texts: list[bytes]) -> list[bytes]:
    """The fingerprint of each text."""
    paragraphs = [text.split(b"\n") for text in texts]
    document = np.repeat(np.arange(len(texts)), [len(p) for p in paragraphs])
    flat = [paragraph for own in paragraphs for paragraph in own]
    digests = b"".join(hashlib.blake2b(paragraph).digest() for paragraph in flat)
    vectors = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES)
    exact = np.add.reduceat(vectors, np.searchsorted(document, np.arange(len(texts)))).astype("<u8")

    words = [paragraph.split() for paragraph in flat]
    where = np.repeat(np.arange(len(flat)), [len(w) for w in words])
    numbers = np.fromiter((_words[word] for own in words for word in own), np.uint64, len(where))
    hashes, within = window_hashes(numbers, where)
    lanes = document[within] * WINDOW_LANES + (hashes >> np.uint64(57)).astype(np.int64)
    signs = 1 - 2 * (hashes >> np.uint64(56) & np.uint64(1)).astype(np.int64)
    sums = np.bincount(lanes, signs, len(texts) * WINDOW_LANES).astype(np.int64).astype("<u2")
    return [a.tobytes() + b.tobytes() for a, b in zip(exact, sums.reshape(-1, WINDOW_LANES))]


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, ``SIZE`` bytes."""
    return pa.array([found for part in text_slices(texts) for found in fingerprints(part)], pa.binary())


def _lanes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    table = np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(-1, SIZE)
    return np.ascontiguousarray(table[:, :EXACT_BYTES]).view("<u8"), np.ascontiguousarray(table[:, EXACT_BYTES:]).view("<u2")


def _packed(exact: np.ndarray, windows: np.ndarray) -> pa.Array:
    return pa.array([a.tobytes() + b.tobytes() for a, b in zip(exact, windows)], pa.binary())


@F.arrow_udf(BinaryType())
def combined(a: pa.Array, b: pa.Array) -> pa.Array:
    """The fingerprint of the paragraphs of both texts."""
    return _packed(*(x + y for x, y in zip(_lanes(a), _lanes(b))))


@F.arrow_udf(BinaryType())
def without(a: pa.Array, b: pa.Array) -> pa.Array:
    """The fingerprint of the first text after its loss of the second one's paragraphs."""
    return _packed(*(x - y for x, y in zip(_lanes(a), _lanes(b))))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of five-word windows that two texts have in common, estimated from their
    fingerprints: 1 for equal ones, about 0 for texts that share nothing.  The standard
    error is at most 0.09."""
    (exact_a, x), (exact_b, y) = _lanes(a), _lanes(b)
    size = lambda lanes: (lanes.view("<i2").astype(np.float64) ** 2).sum(axis=1)
    both = size(x) + size(y)
    shared = 1 - size(x - y) / np.maximum(both, 1)
    same = (exact_a == exact_b).all(axis=1) & (x == y).all(axis=1)
    return pa.array(np.where(same, 1.0, np.where(both > 0, np.clip(shared, 0, 1), 0.0)))


def readable(value: Column | str) -> Column:
    """A fingerprint as text."""
    return F.base64(value)


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The documents with the fingerprint of a text column; a column of that name is replaced."""
    return docs.withColumn(name, fingerprint(text))
