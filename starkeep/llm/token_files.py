"""Token files: ids ranked by how often the corpus uses them, in byte-aligned
variable-length coding.

The commonest id gets rank 0, so nearly all tokens take one or two bytes.  Ranks are
stored in groups of four: one control byte holds the four byte counts, and control
bytes lie apart from data bytes.  A reader needs no loop over tokens: a table with a
row for each of the 256 control bytes says where the bytes of its group's numbers
lie, and numpy gathers them all at once.

A folder holds ``ranking`` (the ids in order of rank, one little-endian 32-bit integer
each) and ``blocks``: files in ascending order of doc_id, each a series of blocks of
whole documents.  A block is

    header      magic, documents, tokens, data bytes (four 64-bit integers)
    doc_ids     one 64-bit integer each (the smallest one stands for null)
    counts      tokens of each document, 64-bit
    control     one byte for every four tokens
    data        1 to 4 bytes a token, low byte first

and one newline byte follows each block and the ranking.  All integers are
little-endian.

An end id closes each document, so a null or empty text has one token.  Documents
with equal ids lie next to each other, those without an id come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starkeep.llm.byte_bpe import SLICE_BYTES, Coder, byte_characters, coder, tokenizer_file
from starkeep.llm.common import read_binary, shared_path, staged, struct_type, text_slices, write_binary

END_ID = 0
MAGIC = 0x31304B4F54  # "TOK01"
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 24
NO_ID = -(1 << 63)

#: For each control byte: the byte count of each of its four numbers, and where in the
#: group's data each of their 4 x 4 bytes lies (16: none, it is zero).
LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)])
PLACES = np.array([
    [sum(row[:i]) + byte if byte < row[i] else 16 for i in range(4) for byte in range(4)] for row in LENGTHS.tolist()
])


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """The control and data bytes of 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[: len(numbers)] = numbers
    more = (padded >= 1 << 8).astype(np.uint8) + (padded >= 1 << 16) + (padded >= 1 << 24)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= more[:, None]
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The numbers back, by table lookup."""
    ends = np.cumsum(LENGTHS.sum(axis=1)[control])
    places = PLACES[control]
    at = (ends - LENGTHS.sum(axis=1)[control])[:, None] + places
    at[places == 16] = len(data)
    return np.append(data, np.uint8(0))[at].view("<u4").ravel()[:count]


class LibraryCoder(Coder):
    """Leaves the merging of each piece to the tokenizers library's BPE model.  Pieces that are kept as
    chunks are not merged again."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.model = Tokenizer.from_str(tokenizer_json).model
        self.characters = {byte: character for character, byte in byte_characters().items()}

    def merge(self, piece: bytes) -> list[int]:
        return [token.id for token in self.model.tokenize(piece.decode("latin-1").translate(self.characters))]

    def merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.chunks.get(piece) or np.array(self.merge(piece), "<u4").tobytes() for piece in pieces]
        return np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


def token_ids(docs: DataFrame, tokenizer: Broadcast, width: str) -> DataFrame:
    """doc_id and the ids of each whole text with the end id, as a binary column of
    integers of the given width."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = coder(tokenizer, LibraryCoder)
        ids = (ids for part in text_slices(texts, SLICE_BYTES) for ids in own.encode_all(part))
        return pa.array([np.append(x, END_ID).astype(width).tobytes() for x in ids], pa.binary())

    return docs.select("doc_id", encode("text").alias("ids"))


def ranking(tokens: DataFrame, vocabulary: int, width: str) -> tuple[np.ndarray, int]:
    """All ids of the vocabulary, the most frequent one in all documents first, and the
    number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for part in text_slices(batch["ids"]):
                counts += np.bincount(np.frombuffer(b"".join(part), width), minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen, "n": counts[seen]})

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    total = np.zeros(vocabulary, np.int64)
    for row in counts.collect():  # a row for each id of the vocabulary at most
        total[row["id"]] = row["n"]
    return np.lexsort((np.arange(vocabulary), -total)).astype("<u4"), int(total.sum())


def block(doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """One block of a token file from the ranks of whole documents."""
    ranks = np.concatenate(texts)
    control, data = pack(ranks)
    header = np.array([MAGIC, len(texts), len(ranks), len(data)], "<i8")
    names = np.array([NO_ID if i is None else i for i in doc_ids], "<i8")
    counts = np.array([len(text) for text in texts], "<i8")
    return b"".join([header.tobytes(), names.tobytes(), counts.tobytes(), control, data])


def blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, token counts, ranks) of each block of a file."""
    at = 0
    while at < len(content):
        magic, documents, tokens, size = np.frombuffer(content, "<i8", 4, at).tolist()
        if magic != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        doc_ids = np.frombuffer(content, "<i8", documents, at := at + 32)
        counts = np.frombuffer(content, "<i8", documents, at := at + 8 * documents)
        control = np.frombuffer(content, np.uint8, -(-tokens // 4), at := at + 8 * documents)
        data = np.frombuffer(content, np.uint8, size, at := at + len(control))
        at += size + 1
        yield doc_ids, counts, unpack(control, data, tokens)


def write_token_files(docs: DataFrame, path: str, tokenizer: Broadcast) -> None:
    """Encodes every document and writes the files below a new folder ``path``."""
    spark = docs.sparkSession
    vocabulary = Tokenizer.from_str(tokenizer.value).get_vocab_size()
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    tokens = staged(token_ids(docs, tokenizer, width), "token-ids")
    ranked, total = ranking(tokens, vocabulary, width)
    rank_of = np.empty(vocabulary, "<u4")
    rank_of[ranked] = np.arange(vocabulary)
    sent = spark.sparkContext.broadcast(rank_of)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                doc_ids.append(doc_id)
                texts.append(sent.value[np.frombuffer(ids.as_buffer(), width)])
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield pa.record_batch({"block": [block(doc_ids, texts)]})
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield pa.record_batch({"block": [block(doc_ids, texts)]})

    ordered = tokens.repartitionByRange(total // FILE_TOKENS + 1, "doc_id").sortWithinPartitions("doc_id")
    write_binary(ordered.mapInArrow(write, "block binary"), "block", f"{path}/blocks")
    first = spark.range(1).select(F.lit(ranked.tobytes()).alias("ranking"))
    write_binary(first.coalesce(1), "ranking", f"{path}/ranking")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token files: file, doc_id, in_file (the ids of
    the file's documents before it), n_tokens and ids (32-bit, little-endian)."""
    content = read_binary(spark, f"{path}/ranking").first()["content"]
    sent = spark.sparkContext.broadcast(np.frombuffer(bytes(content[:-1]), "<u4"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                start = 0
                for doc_ids, counts, ranks in blocks(data.as_buffer()):
                    ids, ends = sent.value[ranks], np.cumsum(counts)
                    yield pa.record_batch({
                        "file": pa.repeat(file, len(counts)),
                        "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID),
                        "in_file": start + ends - counts,
                        "n_tokens": counts,
                        "ids": pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                    })
                    start += int(ends[-1])

    return read_binary(spark, f"{path}/blocks").mapInArrow(
        read, "file string, doc_id long, in_file long, n_tokens long, ids binary"
    )


def with_starts(found: DataFrame) -> DataFrame:
    """Adds up the files: ``start`` counts from the first file on.  Files are numbered in the
    order of their documents; the window sees one row a file."""
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    number = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).cast("long")  # as text, 100000 comes before 99999
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return found.join(before, "file").withColumn("start", F.col("before") + F.col("in_file"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all of ``documents`` as token files and reports each document's place, length
    and checksum as read back from them."""
    path = shared_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file(spark, tokenizer_path))
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(staged(found, "token-report")).select("doc_id", "start", "n_tokens", "ids_crc32")
