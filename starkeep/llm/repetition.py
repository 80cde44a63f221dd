"""Quality rules: how much of a text lies in repeated word n-grams and lines, and
whether it has enough words and few symbols.

Texts become arrays of word numbers; a rolling hash gives each window of n words
one 64-bit value, and windows with equal values within a text are repeats.  A
repeated window of n+1 words starts with a repeated window of n, so only the
shortest length looks at every word and each longer one only at what the length
before has found.  A word's characters count once however many repeated windows
cover it, and first occurrences don't count against the text.

Whole texts are measured.  A null or empty text has no words and fails the
minimum of words.  Each text is judged by itself: repeated rows get equal results.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm.common import struct_array, struct_type, text_slices

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_WORD_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
#: Greatest share of a text's word characters in later copies of n-word windows, by n.
#: A short text may close with its opening sentence and stay below.
MAX_NGRAM_SHARE = {5: 0.3, 7: 0.3, 10: 0.3}
#: Greatest share of word characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.3
BASE_WINDOW = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)

RESULT = struct_type(
    n_words="long", word_chars="long", n_symbols="long", n_dup_lines="long", n_repeat_words="long",
    line_share="double", ngram_share="[double]", base_failed="boolean", kept="boolean",
)


class Numbers(dict):
    """Gives every new key the next whole number."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def mixed(values: np.ndarray) -> np.ndarray:
    """Whole numbers spread over all 64 bits, one to one."""
    z = (values.astype(np.uint64) + np.uint64(1)) * _STEP
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values that occur more than once, in order, and which of them
    repeat an earlier position."""
    ordered = np.sort(hashes)
    often = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(often):
        return np.empty(0, np.int64), np.empty(0, bool)
    marked = np.zeros(1 << 20, bool)  # a quick first look; the exact one follows
    low = np.uint64((1 << 20) - 1)
    marked[often & low] = True
    at = np.flatnonzero(marked[hashes & low])
    _, first, inverse, counts = np.unique(hashes[at], return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(at), bool)
    later[first] = False
    several = counts[inverse] > 1
    return at[several], later[several]


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words from one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int32)
    edges[:-1] += np.bincount(starts, minlength=n_words).astype(np.int32)
    np.subtract.at(edges, starts + length, 1)
    return np.cumsum(edges[:-1]) > 0


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts and shares for each text of a list."""
    numbers = Numbers()
    words = [text.split() for text in texts]  # bytes split at the ASCII white space 09-0D and 20 only
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    total = int(n_words.sum())
    flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, total)
    length = np.fromiter((len(word.decode()) for word in numbers), np.int64, len(numbers))
    chars = length[flat]
    document = np.repeat(np.arange(len(texts)), n_words)
    per_text = lambda weights: np.bincount(document, weights, minlength=len(texts))
    word_chars = per_text(chars).astype(np.int64)

    key = mixed(np.arange(len(numbers)))[flat]
    rolling = key + mixed(document + (1 << 40))  # equal words of two texts differ
    at = np.arange(total)
    width, shares, repeat_words = 1, [], np.zeros(len(texts), np.int64)
    for n in (BASE_WINDOW, *MAX_NGRAM_SHARE):
        at = at[at + n <= total]
        at = at[document[at] == document[at + n - 1]]
        hashes = rolling[at]
        while width < n:
            hashes = hashes * _STEP + key[at + width]
            width += 1
        found, later = repeats(hashes)
        rolling[at] = hashes
        at = at[found]
        if n == BASE_WINDOW:
            repeat_words = per_text(covered(at, n, total)).astype(np.int64)
        else:
            inside = per_text(chars * covered(at[later], n, total))
            shares.append(inside / np.maximum(word_chars, 1))
    dup_lines, dup_line_chars = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        lines = text.split(b"\n")
        if len(lines) > 1 and len(seen := set(lines)) < len(lines):
            again = [line for line in lines if line not in seen or seen.discard(line)]
            again = [parts for line in again if (parts := line.split())]
            dup_lines[i] = len(again)
            dup_line_chars[i] = sum(length[numbers[word]] for parts in again for word in parts)
    symbols = np.fromiter((len(t) - len(t.translate(None, SYMBOLS)) for t in texts), np.int64, len(texts))
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words, "line_share": dup_line_chars / np.maximum(word_chars, 1),
        "ngram_share": np.stack(shares, axis=1),
    }


@F.arrow_udf(RESULT)
def repetition(texts: pa.Array) -> pa.Array:
    """Repetition measures and verdict of each text."""
    parts = [measure(part) for part in text_slices(texts)]
    out = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]} if parts else measure([])
    failed = (out["n_words"] < MIN_WORDS) | (out["n_repeat_words"] > MAX_REPEAT_WORD_SHARE * out["n_words"])
    within = (out["ngram_share"] <= np.array(list(MAX_NGRAM_SHARE.values()))).all(axis=1)
    clean = out["n_symbols"] <= MAX_SYMBOLS_PER_WORD * out["n_words"]
    out["base_failed"], out["kept"] = failed, ~failed & within & clean & (out["line_share"] <= MAX_LINE_SHARE)
    out["ngram_share"] = list(out["ngram_share"])
    return struct_array(**out)


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: its id, the repetition measures and whether it stays."""
    measures = docs.select("doc_id", repetition("text").alias("measures")).select("doc_id", "measures.*")
    shares = ["line_share", "ngram_share"]
    return measures.select(*[name for name in measures.columns if name not in shares], *shares)


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(repetition("text")["kept"])


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every row of ``documents``."""
    return repetition_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
