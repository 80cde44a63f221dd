"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Both sides are normalised alike: A-Z in lower case, words of digits, letters and
all characters beyond ASCII.  A document is contaminated by an item where both
share a run of ``WINDOW`` words, or the whole item if it is shorter.  Any such run
holds one of the item's blocks of ``BLOCK`` words counted from its start, so the
automaton holds only these blocks, each once, and stays about as large as the
benchmark's own text.  One scan of a document finds its blocks; each is extended
to the full run in both directions, and runs are mapped back to character
offsets of the original text.

Benchmark items come to the workers in parts of at most ``PART_BYTES`` of text.
Normally that is one part; a larger benchmark takes one scan for each part.

A null or empty text has no words, a null item none either.  An item without an id
marks words but isn't listed.  Equal items under several ids are all listed, equal
ids once.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm.common import staged, struct_array, struct_type, text_slices

WINDOW = 10
BLOCK = 5
PART_BYTES = 4 << 20

_IS_WORD = np.array([48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 for c in range(128)])
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or _IS_WORD[c] else 32 for c in range(256))

FOUND = struct_type(n_words="long", n_hit="long", items="[string]", starts="[long]", ends="[long]")
_automata: dict[str, Blocks] = {}


def normal_words(text: bytes) -> list[bytes]:
    """The normalised words of a text in UTF-8."""
    return text.translate(_NORMAL).split()


def word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends, in characters of the text."""
    codes = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    inside = (codes >= 128) | _IS_WORD[np.minimum(codes, 127)]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


class Blocks:
    """The automaton over a list of (id, text) items, and the items' words."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.ids = [item_id for item_id, _ in items]
        self.words = [normal_words(text) for _, text in items]
        places = defaultdict(list)
        for item, words in enumerate(self.words):
            if len(words) < WINDOW:
                places[tuple(words)].append((item, 0))
            else:
                for at in range(0, len(words) - BLOCK + 1, BLOCK):
                    places[tuple(words[at : at + BLOCK])].append((item, at))
        places.pop((), None)
        self.automaton = ahocorasick.Automaton()
        for block, found in places.items():
            self.automaton.add_word(f" {b' '.join(block).decode()} ", (len(block), found))
        if places:
            self.automaton.make_automaton()

    def runs(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(item, first word, end) of each shared run, by one scan over the words."""
        if not len(self.automaton) or not words:
            return []
        text = f" {b' '.join(words).decode()} "
        hits = list(self.automaton.iter(text))
        if not hits:
            return []
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        ends = np.searchsorted(spaces, [end for end, _ in hits]).tolist()
        out, reached = [], {}
        for end, (_, (length, places)) in zip(ends, hits):
            for item, at in places:
                theirs, start = self.words[item], end - length
                if reached.get((item, start - at), 0) >= end:
                    continue  # inside a run that an earlier block has found
                first, last = start, end
                while at > 0 and first > 0 and theirs[at - 1] == words[first - 1]:
                    at, first = at - 1, first - 1
                while last < len(words) and at + last - first < len(theirs) and theirs[at + last - first] == words[last]:
                    last += 1
                reached[item, first - at] = last
                if last - first >= min(WINDOW, len(theirs)):
                    out.append((item, first, last))
        return out


def finder(key: str, items: Broadcast):
    """A column function of (text, what earlier parts found): the runs that each text
    shares with the broadcast items."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        if key not in _automata:
            _automata.clear()
            _automata[key] = Blocks(items.value)
        blocks, before = _automata[key], iter(earlier)
        n_words, n_hit, ids, starts, ends = [], [], [], [], []
        for text in (text for part in text_slices(texts) for text in part):
            words, prior = normal_words(text), next(before).as_py()
            runs = blocks.runs(words)
            hit, names, first, last = np.zeros(len(words) + 1, bool), set(), [], []
            if runs or prior and prior["starts"]:
                begins, stops = word_offsets(text)
                for item, a, b in runs:
                    hit[a:b] = True
                    names.add(blocks.ids[item])
                if prior:
                    names.update(prior["items"])
                    for a, b in zip(prior["starts"], prior["ends"]):
                        hit[np.searchsorted(begins, a) : np.searchsorted(stops, b) + 1] = True
                edges = np.flatnonzero(np.diff(hit, prepend=False))
                first, last = begins[edges[::2]].tolist(), stops[edges[1::2] - 1].tolist()
            n_words.append(len(words))
            n_hit.append(int(hit.sum()))
            ids.append(sorted(names - {None}))
            starts.append(first)
            ends.append(last)
        lists = lambda values, kind: pa.array(values, pa.list_(kind))
        return struct_array(
            n_words=pa.array(n_words, pa.int64()), n_hit=pa.array(n_hit, pa.int64()),
            items=lists(ids, pa.string()), starts=lists(starts, pa.int64()), ends=lists(ends, pa.int64()),
        )

    return find


def with_contamination(docs: DataFrame, benchmark: DataFrame, out: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``out``: n_words, n_hit (words in shared runs), the
    sorted ids of the items and the character spans (starts, ends) of the runs."""
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    docs = docs.withColumn(out, F.lit(None).cast(FOUND))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text", "id"), F.lit(parts)) == part).collect()  # PART_BYTES or so
        sent = spark.sparkContext.broadcast([(row["id"], bytes(row["text"])) for row in rows])
        docs = staged(docs, "contamination") if part else docs
        docs = docs.withColumn(out, finder(uuid.uuid4().hex, sent)("text", out))
    return docs


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words in benchmark passages, the items by number and
    by a digest of their ids, and the passages' character spans."""
    found = with_contamination(docs.select("doc_id", "text"), benchmark).select("doc_id", "contamination.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "starts", "ends",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    rows = docs.select("text", F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    return with_contamination(rows, benchmark).where("contamination.n_hit = 0").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rows of ``documents`` hold passages of ``benchmark``."""
    return contamination_report(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
