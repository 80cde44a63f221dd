"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary and merges come from a published tokenizer's JSON file.  A piece of
text is encoded by merging neighbouring symbols: the merge of lowest rank comes first,
the leftmost of equal ones.  Pieces of up to ``SHORT`` bytes take their merges side by
side, one each at a time; a longer piece has a priority queue of merge ranks over a
doubly linked list of symbols, whose entries are skipped when they come up if their
symbols have changed since.  Decoding joins the vocabulary's byte strings.

The texts of a slice are encoded together.  They are cut into chunks at white space
that follows another character, since pieces never cross such a place, and each
distinct chunk is encoded once.  Each worker keeps the ids of recent chunks, about
100 MB; this store is emptied when full and changes nothing but the speed.

The tokenizer's special tokens are recognised in the text, as the tokenizer's own
library does by default, and no other is added.  A null text counts as empty and has
no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm.common import text_slices

TOKENIZER = "byte_bpe_50k.json"
LONGEST_KEPT, CHUNKS_KEPT = 64, 800_000
SLICE_BYTES = 4 << 20
SHORT = 32

#: The published split of a text into the pieces that are encoded one by one.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: ASCII white space, and by the last two bytes before a place whether white space may end there.
BLANK = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
AFTER_SPACE = np.zeros((256, 256), bool)
AFTER_SPACE[:, :33] = True
for _space in filter(str.isspace, map(chr, range(128, 0x3001))):
    AFTER_SPACE[tuple(_space.encode()[-2:])] = True

_coders: dict[tuple[str, str], Coder] = {}


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the rest from code 256 up in order."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in kept]
    return {chr(byte): byte for byte in kept} | {chr(256 + i): byte for i, byte in enumerate(others)}


def gathered(values: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted ones of consecutive lists, given the length of each: their values and lengths."""
    own = counts[wanted]
    shift = (np.cumsum(counts) - counts)[wanted] - (np.cumsum(own) - own)
    return values[np.repeat(shift, own) + np.arange(own.sum())], own


def joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and the length of each."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, counts.sum()), counts


class Coder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        to_byte = byte_characters()
        as_bytes = lambda token: bytes(map(to_byte.__getitem__, token))
        vocab = {as_bytes(token): i for token, i in spec["model"]["vocab"].items() if token.isprintable() and
                 all(c in to_byte for c in token)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {}
        for rank, (left, right) in enumerate((as_bytes(a), as_bytes(b)) for a, b in pairs):
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.first = [vocab[bytes([byte])] for byte in range(256)]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = {i: token for token, i in vocab.items()}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.special_chunks = {token.encode(): i.to_bytes(4, "little") for token, i in self.special.items()}
        self.at_special = re.compile(b"|".join(map(re.escape, sorted(self.special_chunks, key=len, reverse=True))) or b"(?!)")
        self.chunks = dict(self.special_chunks)
        # The merges as arrays: pairs of symbols in order with their ranks, and what each rank makes.
        self.none = max((rank for rank, _ in self.merges.values()), default=-1) + 1
        pairs = sorted((left << 32 | right, rank) for (left, right), (rank, _) in self.merges.items())
        self.pairs, self.ranks = np.array([*pairs, (1 << 62, self.none)], np.int64).T.copy()
        self.made = np.zeros(self.none + 1, np.int64)
        for rank, symbol in self.merges.values():
            self.made[rank] = symbol

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        symbols = list(map(self.first.__getitem__, piece))
        size, find = len(symbols), self.merges.get
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        # What each symbol would do with the next one.  An entry of the queue that says otherwise is stale.
        planned = list(map(find, zip(symbols, symbols[1:])))
        planned.append(None)
        queue = [(plan, at) for at, plan in enumerate(planned) if plan]
        heapify(queue)
        while queue:
            plan, at = heappop(queue)
            if planned[at] is not plan:
                continue
            nxt = after[at]
            symbols[at] = merged = plan[1]
            symbols[nxt], planned[nxt] = -1, None
            after[at] = end = after[nxt]
            if end < size:
                before[end] = at
                planned[at] = plan = find((merged, symbols[end]))
                if plan:
                    heappush(queue, (plan, at))
            else:
                planned[at] = None
            if (start := before[at]) >= 0:
                planned[start] = plan = find((symbols[start], merged))
                if plan:
                    heappush(queue, (plan, start))
        return [symbol for symbol in symbols if symbol >= 0]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of symbols (``none``: there isn't one)."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], self.none)

    def merge_short(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces of ``size`` bytes, and how many each has.  A row of symbols stands for each
        piece; a merged symbol takes the first one's place and leaves -1 in the other's."""
        symbols = np.array(self.first)[np.frombuffer(b"".join(pieces), np.uint8)].reshape(-1, size)
        ranks = np.full(symbols.shape, self.none)  # of each symbol's merge with the next one
        ranks[:, :-1] = self.rank(symbols[:, :-1], symbols[:, 1:])
        after = np.tile(np.arange(1, size + 1), (len(symbols), 1))
        before = after - 2
        row = np.arange(len(symbols))
        while len(row):
            at = ranks[row].argmin(axis=1)
            best = ranks[row, at]
            going = best < self.none
            row, at, best = row[going], at[going], best[going]
            gone = after[row, at]
            end = after[row, gone]
            symbols[row, at] = merged = self.made[best]
            symbols[row, gone], ranks[row, gone], ranks[row, at], after[row, at] = -1, self.none, self.none, end
            more = end < size
            r, a, e = row[more], at[more], end[more]
            before[r, e] = a
            ranks[r, a] = self.rank(merged[more], symbols[r, e])
            start = before[row, at]
            more = start >= 0
            r, b = row[more], start[more]
            ranks[r, b] = self.rank(symbols[r, b], merged[more])
        left = symbols >= 0
        return symbols[left], left.sum(axis=1)

    def merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has."""
        by_size: dict[int, list[int]] = {}
        for at, size in enumerate(map(len, pieces)):
            by_size.setdefault(size if size <= SHORT else 0, []).append(at)
        parts = [
            self.merge_short([pieces[i] for i in own], size) if size else joined([self.merge(pieces[i]) for i in own])
            for size, own in by_size.items()
        ]
        place = np.empty(len(pieces), np.int64)
        place[[*chain.from_iterable(by_size.values())]] = np.arange(len(pieces))
        return gathered(*map(np.concatenate, zip(*parts)), place)

    def encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of chunks that hold no special token, and how many each has."""
        numbers, split = {}, []
        for chunk in map(bytes.decode, chunks):
            own = [chunk] if chunk[chunk[0] == " " :].isalpha() else PIECES.findall(chunk)
            split.append([numbers.setdefault(piece, len(numbers)) for piece in own])
        pieces, per_chunk = joined(split)
        ids, counts = gathered(*self.merge_all([piece.encode() for piece in numbers]), pieces)
        ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(per_chunk))]
        return ids, np.diff(ends)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian 32-bit integers."""
        return self.encode_all([text.encode()])[0].tobytes()

    def encode_all(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each whole text, as 32-bit integers."""
        content, ends = b"".join(texts), np.cumsum([0, *map(len, texts)])
        if not content:
            return [np.empty(0, "<u4") for _ in texts]
        data = np.frombuffer(content, np.uint8)
        blank = np.flatnonzero(BLANK[data[2:]]) + 2
        starts = np.zeros(len(data) + 1, bool)
        starts[blank[~AFTER_SPACE[data[blank - 2], data[blank - 1]]]] = True
        starts[ends] = True
        for text, start in zip(texts, ends.tolist()):
            if any(token in text for token in self.special_chunks):
                for found in self.at_special.finditer(text):
                    starts[start + found.start() : start + found.end()] = False
                    starts[[start + found.start(), start + found.end()]] = True
        starts = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(content)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers).dictionary_encode()
        known = self.known(chunks.dictionary.to_pylist())
        counts = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, counts = gathered(np.frombuffer(b"".join(known), "<u4"), counts, chunks.indices.to_numpy())
        return np.split(ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, ends[1:-1])])

    def known(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of distinct chunks, as little-endian 32-bit integers."""
        new = [chunk for chunk in chunks if chunk not in self.chunks]
        if len(self.chunks) + len(new) > CHUNKS_KEPT:
            self.chunks = dict(self.special_chunks)
            new = [chunk for chunk in chunks if chunk not in self.chunks]
        if new:
            ids, counts = self.encode_chunks(new)
            content, ends = ids.astype("<u4").tobytes(), np.cumsum(np.append(0, 4 * counts)).tolist()
            self.chunks.update(zip(new, map(content.__getitem__, map(slice, ends, ends[1:]))))
        found = list(map(self.chunks.__getitem__, chunks))
        for chunk in new:
            if len(chunk) > LONGEST_KEPT:
                del self.chunks[chunk]
        return found

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def coder(tokenizer_json: Broadcast, kind: type[Coder] = Coder) -> Coder:
    """This worker's coder for a broadcast tokenizer file."""
    key = kind.__name__, hashlib.sha256(tokenizer_json.value.encode()).hexdigest()
    if key not in _coders:
        _coders.clear()
        _coders[key] = kind(tokenizer_json.value)
    return _coders[key]


def tokenizer_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's JSON (about a megabyte), read by the driver and sent to the workers.
    ``path`` defaults to the published 50k vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(text: Column | str, tokenizer: Broadcast) -> Column:
    """A binary column: the ids of each text, as little-endian 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = coder(tokenizer)
        return pa.array([ids.tobytes() for part in text_slices(texts, SLICE_BYTES) for ids in own.encode_all(part)], pa.binary())

    return encode(text)


def decoded(ids: Column | str, tokenizer: Broadcast) -> Column:
    """A string column: the text of each value that ``encoded`` has made (null: empty)."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        own = coder(tokenizer)
        return pa.array([own.decode(v) for part in text_slices(values) for v in part], pa.string())

    return decode(ids)


def with_tokens(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """One row per document: doc_id, the number of its ids and the ids as an array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = coder(tokenizer)
        ids = [ids.view("<i4") for part in text_slices(texts, SLICE_BYTES) for ids in own.encode_all(part)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "<i4"), *ids]))

    tokens = docs.select("doc_id", encode("text").alias("token_ids"))
    return tokens.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


def round_trip_report(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """One row per document: the number of its ids, and digests of the ids and of the text
    decoded from them."""
    ids = docs.select("doc_id", encoded("text", tokenizer).alias("ids"))
    return ids.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded("ids", tokenizer).cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encodes and decodes every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return round_trip_report(docs, tokenizer_file(spark, tokenizer_path))
