"""How two tokenizers cut the same texts: groups of tokens that cover equal bytes, and how
many documents link each pair of ids.

Tokenizer A is a byte-level BPE vocabulary, tokenizer B a sentencepiece model.  A gets each
text with a space before it, which B adds by itself.  Wherever a token of each ends at the
same byte, the text is cut; what lies between two cuts is a group.  Two tokens are linked
if their bytes overlap.

Most links join tokens of the same bytes.  A table from each id of A to the id of B with its
bytes picks them out, and a vector as long as A's vocabulary counts them.  Only the other
pairs are shuffled to be counted.

A text that is null or empty, or whose tokens don't spell it (B has no way to write some
characters), has no tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm.byte_bpe import LONGEST_KEPT, PIECES, Coder, tokenizer_file
from starkeep.llm.common import staged, struct_array, struct_type, text_slices

PIECE_MODEL = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 19  # aligning takes some 60 bytes of memory for each byte of text

ALIGNMENT = struct_type(
    n_a="long", n_b="long", n_groups="long", n_links="long", groups_sha256="string", same="[integer]", pairs="[long]", times="[integer]"
)


class ByteCoder:
    """Encodes with a byte-level BPE vocabulary.  Strings of special tokens are ordinary text."""

    def __init__(self, tokenizer_json: str):
        own = Coder(tokenizer_json)
        made = [i for _, i in sorted(own.merges.values())]
        if made != sorted(made):
            raise ValueError("the vocabulary isn't numbered in the order of its merges")
        self.bytes_of = [own.strings.get(i, b"") for i in range(max(own.strings) + 1)]
        ranks = {string: i for i, string in own.strings.items() if i not in own.special.values()}
        self.encoding = tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.array(self.encoding.encode_ordinary(text), np.int64) for text in texts]


class PieceCoder:
    """Encodes with a sentencepiece model.  It keeps the ids of chunks, each some spaces and what
    follows them up to the next space: no piece reaches over the end of one."""

    chunks_kept = 200_000
    CHUNKS = re.compile(" +[^ ]*")

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the model has pieces with a space after other characters")
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.space = np.array([self.model.piece_to_id("▁")], "<u4").tobytes()
        self.chunks: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, which begins with the space that the model adds.  To the model the
        character that marks spaces in its pieces is a space too."""
        split = [self.CHUNKS.findall(text.replace("▁", " ")) for text in texts]
        new = {chunk for own in split for chunk in own if chunk not in self.chunks}
        if len(self.chunks) + len(new) > self.chunks_kept:
            self.chunks = {}
            new = {chunk for own in split for chunk in own}
        new = sorted(new)
        ids = self.model.encode([chunk[1:] for chunk in new], num_threads=1)  # the model adds one space
        self.chunks |= {chunk: np.array(own, "<u4").tobytes() for chunk, own in zip(new, ids)}
        self.chunks[" "] = self.space
        out = [np.frombuffer(b"".join(map(self.chunks.__getitem__, own)), "<u4").astype(np.int64) for own in split]
        for chunk in new:
            if len(chunk) > LONGEST_KEPT:
                del self.chunks[chunk]
        return out


def piece_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The sentencepiece model (half a megabyte), read by the driver and sent to the workers.
    ``path`` defaults to the published 32k model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class Aligner:
    """Aligns the tokens of two coders."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a, self.b = a, b = ByteCoder(tokenizer_json), PieceCoder(piece_model)
        self.length_a, self.length_b = (np.array([len(s) for s in own.bytes_of]) for own in (a, b))
        by_bytes = {string: i for i, string in enumerate(b.bytes_of)}
        self.same = np.array([by_bytes.get(string, -1) for string in a.bytes_of])
        # Each id in a description of groups, by what follows it: another of its side, or not.
        ids = lambda own, end: np.array([f"{i}{end}" for i in range(len(own.bytes_of))], object)
        self.more_a, self.last_a, self.more_b, self.last_b = ids(a, ","), ids(a, "|"), ids(b, ","), ids(b, ";")

    def align(self, texts: list[bytes]) -> pa.StructArray:
        """A row of ``ALIGNMENT`` for each text: sizes, a digest of the groups, the ids of A in links
        of equal bytes (once for each link), the other pairs and how often each occurs.

        Texts end where a token of each side ends, so all are aligned as one long text."""
        spaced = [" " + text.decode() for text in texts]
        per_a, per_b = self.a.encode(spaced), self.b.encode(spaced)
        spelt = [b"".join(map(self.b.bytes_of.__getitem__, own.tolist())) for own in per_b]
        none = np.empty(0, np.int64)  # A spells any text
        usable = [bool(text) and string == b" " + text for text, string in zip(texts, spelt)]
        per_a, per_b = ([own if ok else none for own, ok in zip(per, usable)] for per in (per_a, per_b))
        n_a, n_b = (np.array([len(own) for own in per]) for per in (per_a, per_b))
        a, b = np.concatenate([none, *per_a]), np.concatenate([none, *per_b])
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])

        # Between two neighbouring ends of either side lies the overlap of one pair.
        total = int(ends_a[-1]) + 1 if len(a) else 1
        is_end_a, is_end_b = np.zeros(total, bool), np.zeros(total, bool)
        is_end_a[ends_a], is_end_b[ends_b] = True, True
        ends = np.flatnonzero(is_end_a | is_end_b)
        at_a, at_b = (np.cumsum(own[ends]) - own[ends] for own in (is_end_a, is_end_b))
        cut_a, cut_b = is_end_b[ends_a], is_end_a[ends_b]  # tokens that end a group
        document = np.repeat(np.arange(len(texts)), n_a)[at_a]
        linked_a, linked_b = a[at_a], b[at_b]

        # A group's tokens of A, then those of B.
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        until_a, until_b = np.append(0, np.flatnonzero(cut_a) + 1), np.append(0, np.flatnonzero(cut_b) + 1)
        described = np.empty(len(a) + len(b), object)
        described[np.arange(len(a)) + until_b[group_a]] = np.where(cut_a, self.last_a[a], self.more_a[a])
        described[np.arange(len(b)) + until_a[group_b + 1]] = np.where(cut_b, self.last_b[b], self.more_b[b])
        at = np.cumsum(np.append(0, n_a + n_b)).tolist()
        groups = [
            hashlib.sha256("".join(described[start:end].tolist())[:-1].encode()).hexdigest() if end > start else ""
            for start, end in zip(at, at[1:])
        ]

        equal = self.same[linked_a] == linked_b
        size_a, size_b = len(self.length_a), len(self.length_b)
        same = np.sort(document[equal] * size_a + linked_a[equal])
        pairs, times = np.unique((document * size_a + linked_a)[~equal] * size_b + linked_b[~equal], return_counts=True)
        count = lambda of: np.bincount(of, minlength=len(texts))
        lists = lambda of, values: pa.ListArray.from_arrays(np.append(0, np.cumsum(count(of))).astype(np.int32), values)
        owner, pair = np.divmod(pairs, size_a * size_b)
        return struct_array(
            n_a=n_a, n_b=n_b, n_groups=count(np.repeat(np.arange(len(texts)), n_a)[cut_a]), n_links=count(document),
            groups_sha256=pa.array(groups, pa.string()), same=lists(same // size_a, pa.array((same % size_a).astype(np.int32))),
            pairs=lists(owner, pa.array(pair // size_b << 32 | pair % size_b)), times=lists(owner, pa.array(times.astype(np.int32))),
        )


_aligners: dict[tuple[str, bytes], Aligner] = {}


def aligner(tokenizer: Broadcast, pieces: Broadcast) -> Aligner:
    """This worker's aligner for two broadcast files."""
    key = hashlib.sha256(tokenizer.value.encode()).hexdigest(), hashlib.sha256(pieces.value).digest()
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(tokenizer.value, pieces.value)
    return _aligners[key]


def alignments(docs: DataFrame, tokenizer: Broadcast, pieces: Broadcast) -> DataFrame:
    """Each document's doc_id, a number of its own (``row``) and its alignment."""

    @F.arrow_udf(ALIGNMENT)
    def align(texts: pa.Array) -> pa.Array:
        own = aligner(tokenizer, pieces)
        parts = [own.align(part) for part in text_slices(texts, SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else own.align([])

    aligned = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), align("text").alias("alignment"))
    return aligned.select("doc_id", "row", "alignment.*")


def same_counts(aligned: DataFrame, size: int) -> DataFrame:
    """For each id of A (``a``) the documents that link it to B's id of the same bytes (``docs``).
    A vector of ``size`` numbers collects them within each partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(size, np.int64)
        for batch in batches:
            lists = batch.column(0)
            ids = lists.flatten().to_numpy()
            document = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            first = np.ones(len(ids), bool)  # ids are in order within each document
            first[1:] = (ids[1:] != ids[:-1]) | (document[1:] != document[:-1])
            docs += np.bincount(ids[first], minlength=size)
        used = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(docs[used])], ["a", "docs"])

    return aligned.select("same").mapInArrow(count, "a long, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each other pair of ids (``pair``: A's id times 2^32 plus B's) the documents that link it."""
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))


def alignment_report(docs: DataFrame, tokenizer: Broadcast, pieces: Broadcast) -> DataFrame:
    """One row per document: its numbers of tokens, groups and links, how many links join an id
    of A to a partner that no other beats in number of documents (``n_best``), the sum of these
    numbers over its links (``count_sum``), and a digest of its groups."""
    spark = docs.sparkSession
    aligned = staged(alignments(docs, tokenizer, pieces), "alignments")
    size = len(aligner(tokenizer, pieces).length_a)
    counts = staged(pair_counts(aligned).withColumn("a", F.shiftright("pair", 32)), "pair_counts")
    # At most one number for each id of A comes to the driver.
    same, top = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for a, n in same_counts(aligned, size).collect():
        same[a] = n
    for a, n in counts.groupBy("a").agg(F.max("docs")).collect():
        top[a] = n
    top = np.maximum(top, same)
    vectors = spark.sparkContext.broadcast((same, same == top, top))

    @F.arrow_udf(struct_type(n_best="long", count_sum="long"))
    def of_same(lists: pa.Array) -> pa.Array:
        docs_of, is_best, _ = vectors.value
        ids, ends = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()])
        within = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[ids])])[ends])
        return struct_array(n_best=within(is_best.astype(np.int64)), count_sum=within(docs_of))

    @F.arrow_udf("long")
    def highest(ids: pa.Array) -> pa.Array:
        return pa.array(vectors.value[2][ids.to_numpy()])

    known = counts.select("pair", "docs", (F.col("docs") == highest("a")).alias("best"))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    others = links.join(known, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best"), F.sum(F.col("times") * F.col("docs")).alias("sum")
    )
    rows = aligned.select("*", of_same("same").alias("own")).join(others, "row", "left")
    plus = lambda own, other: (F.col(own) + F.coalesce(other, F.lit(0))).cast("long")
    return rows.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("own.n_best", "best").alias("n_best"),
        plus("own.count_sum", "sum").alias("count_sum"), "groups_sha256",
    )


def document_alignments(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, pieces_path: str | None = None
) -> DataFrame:
    """Aligns the tokens of every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return alignment_report(docs, tokenizer_file(spark, tokenizer_path), piece_file(spark, pieces_path))
