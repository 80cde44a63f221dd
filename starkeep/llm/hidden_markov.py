"""Scores texts with a hidden Markov language model trained on the corpus itself.

Words fall into ``CLASSES`` classes by a hash, the end of a text has a class of its own.  The
probability of a text is that of its sequence of classes, times the probability of each word
within its class:

*   The classes come from a hidden Markov model of ``STATES`` states.  In each round of
    Baum-Welch every partition runs the forward and backward recursions over its whole texts;
    Spark adds up the expected counts, and only these (states times classes) reach the driver.
    Rounds go on until a token's mean log-likelihood rises by less than ``LEAST_GAIN``.
*   Words within a class are counted over all training texts; each class keeps the weight of
    one word for all unseen ones, so the probabilities add up to 1.

The scaled forward recursion gives the exact likelihood of a whole text, however long.  The
report also has the score of a plain unigram model with the same counts.

Texts are held as blocks of about ``BLOCK_BYTES``: the texts' words as numbers, and each distinct
word once, by a 64-bit hash.  Word counts are exchanged for each block, not for each text, so a
frequent word costs one row a block.  The rounds read only the classes of training texts, laid out
by step once.  A task holds one block at a time, however many it goes through.

A null or empty text has one token, its end.  A null doc_id belongs to the training part.
Repeated rows are scored one by one and all count in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkeep.llm.common import staged, text_slices
from starkeep.llm.repetition import Numbers

STATES = 8
CLASSES = 4096
LEAST_GAIN = 1e-4
BLOCK_BYTES = 16 << 20
GROUP_TOKENS = 800_000
SCALED, COUNTED = 8, 1 << 13
FOLDS, HELD_OUT_FOLD = 7, 2

BLOCK = (
    "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, tokens binary, "
    "words array<struct<word: bigint, n: bigint>>"
)
#: Writes few of such large rows to a row group, since readers and writers hold a whole one.
ONE_BLOCK, SOME_GROUPS = {"parquet.block.row.count.limit": 1}, {"parquet.block.row.count.limit": 16}
SCORE = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass
class Model:
    """Probabilities of the first state, of the next state and of each class by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        share = lambda counts, axis, least: (counts + least) / (counts + least).sum(axis=axis, keepdims=True)
        return cls(share(start, 0, 0.1), share(move, 1, 0.1), share(emit, 0, 0.01))

    @classmethod
    def random(cls) -> Model:
        random = np.random.default_rng(0)
        stay = np.eye(STATES) * 10 * STATES
        return cls.from_counts(np.ones(STATES), stay + 1, random.gamma(1.0, size=(CLASSES + 1, STATES)))

    def recursion(
        self, symbols: np.ndarray, slices: list[slice], states: np.ndarray
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The forward recursion over sequences that advance together, written to ``states`` (a row for
        each position): the natural log of each one's likelihood and, by step, the scales that the
        states were divided by.  A step's factor is far above 1e-30, so one step in ``SCALED`` needs scaling."""
        scales, now = {}, None
        logs, ones = np.zeros(slices[0].stop), np.ones(STATES)  # small sums and products are quickest by dot
        for step, at in enumerate(slices):
            here = states[at]
            self.emit.take(symbols[at], axis=0, out=here, mode="clip")
            here *= self.start if now is None else now[: len(here)].dot(self.move)
            if step % SCALED == SCALED - 1:
                scales[step] = scale = here.dot(ones)[:, None]
                here /= scale
                logs[: len(here)] += np.log(scale[:, 0])
            going = slices[step + 1].stop - at.stop if step + 1 < len(slices) else 0
            if going < len(here):
                logs[going : len(here)] += np.log(here[going:].dot(ones))
            now = here
        return logs, scales

    def forward(self, by_step: Steps) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """The natural log of each sequence's likelihood, the states and their scales."""
        states = np.empty((len(by_step.symbols), STATES))
        logs, scales = self.recursion(by_step.symbols, by_step.slices, states)
        return logs, states, scales

    def expected(
        self, symbols: np.ndarray, slices: list[slice], states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The log-likelihood, and expected counts of first states, moves, and classes by state.
        ``states`` is working memory, a row for each position."""
        logs, scales = self.recursion(symbols, slices, states)
        back, ones, moves, going = self.move.T.copy(), np.ones(STATES), np.zeros((STATES, STATES)), 0
        ahead, later = np.empty((2, len(logs), STATES))
        for step in range(len(slices) - 1, -1, -1):
            here = states[slices[step]]
            if going:
                moves += here[:going].T.dot(ahead[:going])
                np.dot(ahead[:going], back, out=later[:going])
            if going < len(here):  # the others end here
                later[going : len(here)] = 1 / here[going:].dot(ones)[:, None]
            going = len(here)
            here *= later[:going]
            self.emit.take(symbols[slices[step]], axis=0, out=ahead[:going], mode="clip")
            ahead[:going] *= later[:going]
            if step in scales:
                ahead[:going] /= scales[step]
        emit = np.zeros((STATES, CLASSES + 1))
        for at in range(0, len(symbols), COUNTED):  # numpy counts by far faster from rows than from columns
            part = symbols[at : at + COUNTED]
            emit += [np.bincount(part, state, CLASSES + 1) for state in states[at : at + COUNTED].T.copy()]
        return logs.sum(keepdims=True), states[slices[0]].sum(axis=0), moves * self.move, emit.T


def step_slices(going: np.ndarray) -> list[slice]:
    """The slice of each step, given how many sequences go on in it."""
    ends = np.cumsum(going)
    return [slice(end - n, end) for n, end in zip(going.tolist(), ends.tolist())]


class Steps:
    """Sequences laid out by step: the first symbols of all, then the second ones, and so on.
    ``length`` falls from one sequence to the next, so those that go on come first and each
    step is one slice."""

    def __init__(self, symbols: np.ndarray, length: np.ndarray):
        self.count = len(length)
        self.going = self.count - np.cumsum(np.bincount(length))[:-1]
        self.slices = step_slices(self.going)
        sequence = np.repeat(np.arange(self.count), length)
        step = np.arange(len(symbols)) - np.repeat(np.cumsum(length) - length, length)
        place = (np.cumsum(self.going) - self.going)[step] + sequence
        self.symbols = np.empty_like(symbols)
        self.symbols[place] = symbols


def groups(tokens: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, Steps]]:
    """The texts of a block in groups of similar length: their numbers and their tokens."""
    first = np.cumsum(length) - length
    order = np.argsort(-length, kind="stable")
    part = (np.cumsum(length[order]) - length[order]) // GROUP_TOKENS
    for texts in np.split(order, np.flatnonzero(np.diff(part)) + 1) if len(order) else []:
        own = length[texts]
        begin = np.cumsum(own) - own
        yield texts, Steps(tokens[np.repeat(first[texts] - begin, own) + np.arange(own.sum())], own)


def as_blocks(docs: DataFrame) -> DataFrame:
    """All texts as blocks of numbered words, one row a block."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = docs.select("doc_id", F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "text")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"], BLOCK_BYTES):
                numbers, parts = Numbers({b"": 0}), []  # no word is empty: 0 is the end of a text
                for text in texts:
                    words = text.lower().split()  # bytes: A-Z and ASCII white space only
                    parts.append(np.fromiter(map(numbers.__getitem__, [*words, b""]), np.int32, len(words) + 1))
                length = np.array([len(part) for part in parts])
                tokens, own = np.concatenate(parts), batch.slice(at, len(texts))
                at += len(texts)
                training = np.repeat(~own["held_out"].to_numpy(zero_copy_only=False), length)
                counts = np.bincount(tokens[training], minlength=len(numbers))
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers)).view(np.int64)
                words = pa.StructArray.from_arrays([pa.array(hashes), pa.array(counts)], ["word", "n"])
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.record_batch({
                    "doc_ids": whole(own["doc_id"].cast(pa.int64())), "held_out": whole(own["held_out"]),
                    "lengths": whole(pa.array(length)), "tokens": pa.array([tokens.tobytes()], pa.binary()),
                    "words": whole(words),
                })

    blocks = docs.mapInArrow(number, BLOCK).withColumn("block", F.monotonically_increasing_id())
    return staged(blocks, "word-blocks", **ONE_BLOCK)


def classes(words: np.ndarray) -> np.ndarray:
    """The class of each word of a block; the first one is the end of a text."""
    found = words % CLASSES
    found[:1] = CLASSES
    return found


def training_steps(blocks: DataFrame) -> DataFrame:
    """The classes of all training texts, in groups laid out by step (16-bit), and how many texts go
    on in each step (32-bit)."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words = batch["words"][row].values.field("word").to_numpy()
                tokens = np.frombuffer(batch["tokens"][row].as_buffer(), np.int32)
                length = batch["lengths"][row].values.to_numpy()
                training = ~batch["held_out"][row].values.to_numpy(zero_copy_only=False)
                symbols = classes(words.copy()).astype(np.uint16)[tokens[np.repeat(training, length)]]
                for _, by_step in groups(symbols, length[training]):
                    parts = by_step.symbols.tobytes(), by_step.going.astype(np.int32).tobytes()
                    yield pa.record_batch({name: pa.array([part]) for name, part in zip(("symbols", "going"), parts)})

    needed = blocks.select("held_out", "lengths", "tokens", "words")
    return staged(needed.mapInArrow(lay_out, "symbols binary, going binary"), "training-steps", **SOME_GROUPS)


def train(blocks: DataFrame) -> Model:
    """Baum-Welch over the training texts of all blocks."""
    spark, steps = blocks.sparkSession, training_steps(blocks)
    size = 1 + STATES * (1 + STATES + CLASSES + 1)
    model, before = Model.random(), -np.inf
    while True:
        sent = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            total, states = np.zeros(size), np.empty((0, STATES))
            for batch in batches:
                for symbols, going in zip(batch["symbols"], batch["going"]):
                    symbols = np.frombuffer(symbols.as_buffer(), np.uint16).astype(np.int64)
                    slices = step_slices(np.frombuffer(going.as_buffer(), np.int32))
                    if len(states) < len(symbols):  # kept, since new memory costs as much time as a pass over it
                        states = np.empty((len(symbols), STATES))
                    found = sent.value.expected(symbols, slices, states[: len(symbols)])
                    total += np.concatenate([part.ravel() for part in found])
            yield pa.record_batch({"cell": np.arange(size), "n": total})

        total = np.zeros(size)
        for cell, n in steps.mapInArrow(expect, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect():
            total[cell] = n
        likelihood, start, move, emit = np.split(total, [1, 1 + STATES, 1 + STATES + STATES**2])
        if likelihood[0] - before <= LEAST_GAIN * emit.sum():
            return model
        before = likelihood[0]
        model = Model.from_counts(start, move.reshape(STATES, STATES), emit.reshape(-1, STATES))


def score(docs: DataFrame) -> DataFrame:
    """One row per document: tokens, known tokens, and the log10 probability of its text under
    a unigram model and under the hidden Markov model."""
    spark = docs.sparkSession
    blocks = as_blocks(docs)
    word = Window.partitionBy("word")
    counts = blocks.select("block", F.posexplode("words").alias("at", "w")).select("block", "at", "w.*").select(
        "block", F.col("at").cast("int").alias("at"), "word", F.sum("n").over(word).alias("n"),
        (F.row_number().over(word.orderBy("block")) == 1).alias("first"),
    )
    counts = staged(counts, "word-counts")
    kind = F.when(F.col("at") == 0, CLASSES).otherwise(F.pmod("word", F.lit(CLASSES)))
    by_class = counts.where("first and n > 0").groupBy(kind.alias("class")).agg(F.sum("n"), F.count("n")).collect()
    weight, n_train, n_distinct = np.ones(CLASSES + 1), 0, 0
    for found, tokens, distinct in by_class:
        weight[found] += tokens + distinct
        n_train, n_distinct = n_train + tokens, n_distinct + distinct
    sent = spark.sparkContext.broadcast((train(blocks), np.log10(weight)))

    def judge(block: pa.Table, known: pa.Table) -> pa.Table:
        model, log_weight = sent.value
        block = block.combine_chunks().to_batches()[0]
        words = block["words"][0].values.field("word").to_numpy()
        seen = np.zeros(len(words), np.int64)
        seen[known["at"].to_numpy()] = known["n"].to_numpy()
        tokens = np.frombuffer(block["tokens"][0].as_buffer(), np.int32)
        length = block["lengths"][0].values.to_numpy()
        kinds, text = classes(words.copy()), np.repeat(np.arange(len(length)), length)
        per_text = lambda values: np.bincount(text, values[tokens], minlength=len(length))
        counted = per_text(np.log10(seen + 1))
        likelihood = np.zeros(len(length))
        for texts, by_step in groups(kinds[tokens], length):
            likelihood[texts] = model.forward(by_step)[0] / np.log(10)
        return pa.table({
            "doc_id": block["doc_ids"][0].values, "held_out": block["held_out"][0].values,
            "n_tokens": length, "n_known": per_text(seen > 0).astype(np.int64),
            "train_tokens": np.full(len(length), n_train),
            "base_score": counted - length * np.log10(n_train + n_distinct + 1),
            "score": likelihood + counted - per_text(log_weight[kinds]),
        })

    # A block's counts come to it as a sorted stream: gathered in arrays they would fill the heap.
    known = counts.select("block", "at", "n").groupBy("block")
    return blocks.groupBy("block").cogroup(known).applyInArrow(judge, SCORE)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every row of ``documents``; a seventh of them is held out from training."""
    return score(spark.read.parquet(f"{data_dir}/documents.parquet"))
