"""Near copies by ProbMinHash over weighted word shingles, banding and verification.

A text is a set of shingles of ``SHINGLE`` normalised words, weighted by how often they
occur in it; a shorter text is one shingle.  Texts are near copies from a probability
Jaccard similarity of ``SIMILARITY`` on (for weights of 1 this is the usual Jaccard
similarity).  The steps:

1.  Texts with equal words are one node, named by the smallest doc_id among them.
2.  Each node's sketch has a register for each of ``REGISTERS`` slots.  A shingle
    arrives at random slots as a Poisson process with its weight as the rate; a slot
    keeps the shingle that came first, and a shingle stops once it is later than
    every slot.  Two sketches agree in a slot with the probability of their similarity.
3.  Nodes that agree in a whole band of slots are candidates.  At a similarity of 0.8
    two nodes miss each other in all bands with a probability below 0.0001.
4.  In each band's bucket every node is compared with one: the node that shares most
    buckets, which in a group of copies is the one in its middle.  So a group of thousands
    costs thousands of comparisons, not millions.
5.  Nodes of a small bucket that are still in different classes are all compared with each other.
    Those of large buckets, such as a family of texts on one template, are indexed once by their
    rarest shingles: near copies must share one among the rarest that make up a fifth of a text's
    weight.  Nodes that share such a shingle with few others are all compared.  Where many share it,
    they are first compared with one of them; then all those still in different classes are compared
    with each other, chunk by chunk, so no pair of them is left out.
6.  Comparisons use the exact similarity of whole texts.  Linked nodes form classes.

A text without words is in a class of its own.  A row without doc_id can't be named: it
is left out of the report and stays in filtering.  Rows with the same doc_id but
different texts share the class of all these texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starkeep.llm.common import staged, struct_array, struct_type, text_slices
from starkeep.llm.components import components
from starkeep.llm.contamination import normal_words
from starkeep.llm.repetition import Numbers, mixed, repeats

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5
SMALL_BUCKET = 16
CHUNK_BYTES = 1 << 20
COLUMNS = 4096
REGISTERS = BANDS * ROWS
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, and its distinct shingles: number of the text, hash of the
    shingle, and how often it occurs there."""
    numbers = Numbers()
    words = [normal_words(text) for text in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, n_words.sum())
    key = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))[flat]
    text = np.repeat(np.arange(len(texts)), n_words)
    first = np.cumsum(n_words) - n_words
    place = np.arange(len(flat)) - first[text]
    at = np.flatnonzero((place + SHINGLE <= n_words[text]) | (place == 0))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        there = np.minimum(at + i, len(flat) - 1)
        hashes = hashes * _BASE + np.where(place[at] + i < n_words[text[at]], key[there], np.uint64(0))
    text, weights, stay = text[at], np.ones(len(at), np.int64), np.ones(len(at), bool)
    own = hashes ^ mixed(text)
    found, later = repeats(own)
    stay[found[later]] = False
    _, inverse, counts = np.unique(own[found], return_inverse=True, return_counts=True)
    weights[found] = counts[inverse]
    return words, text[stay], hashes[stay], weights[stay]


def sketches(n_texts: int, text: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text the shingle that arrived first at each slot."""
    earliest = np.full(n_texts * REGISTERS, np.inf)
    holder = np.zeros(n_texts * REGISTERS, np.uint64)
    time, seeds = np.zeros(len(text)), hashes
    while len(text):
        seeds = seeds + _BASE
        random = mixed(seeds)
        time = time - np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / weights
        slot = text * REGISTERS + (mixed(random) % np.uint64(REGISTERS)).astype(np.int64)
        sooner = np.flatnonzero(time < earliest[slot])
        np.minimum.at(earliest, slot[sooner], time[sooner])
        won = sooner[time[sooner] == earliest[slot[sooner]]]
        holder[slot[won]] = hashes[won]
        on = time < earliest.reshape(-1, REGISTERS).max(axis=1)[text]
        text, hashes, weights, time, seeds = text[on], hashes[on], weights[on], time[on], seeds[on]
    return holder.reshape(-1, REGISTERS)


@F.arrow_udf(struct_type(words="binary", bands="[long]"))
def sketched(texts: pa.Array) -> pa.Array:
    """A digest of each text's words and a key for each band of its sketch (none for a text
    without words)."""
    digests, keys = [], []
    for part in text_slices(texts):
        words, text, hashes, weights = shingles(part)
        slots = sketches(len(part), text, hashes, weights).reshape(len(part), BANDS, ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), slots.shape[:2])
        for i in range(ROWS):
            bands = mixed(bands ^ slots[:, :, i])
        digests += [hashlib.blake2b(b" ".join(own), digest_size=16).digest() if own else None for own in words]
        keys += [band if own else [] for band, own in zip(bands.view(np.int64), words)]
    return struct_array(words=pa.array(digests, pa.binary()), bands=pa.array(keys, pa.list_(pa.int64())))


@F.arrow_udf(struct_type(hashes="binary", weights="binary"))
def shingled(texts: pa.Array) -> pa.Array:
    """Each text's distinct shingles in order of their hashes (64-bit), and their weights
    (32-bit; none if all are 1)."""
    out = []
    for part in text_slices(texts):
        _, text, hashes, weights = shingles(part)
        order = np.lexsort((hashes, text))
        ends = np.searchsorted(text[order], np.arange(1, len(part)))
        for h, w in zip(np.split(hashes[order], ends), np.split(weights[order], ends)):
            out.append((h.tobytes(), b"" if (w == 1).all() else w.astype("<u4").tobytes()))
    hashes, weights = zip(*out) if out else ((), ())
    return struct_array(hashes=pa.array(hashes, pa.binary()), weights=pa.array(weights, pa.binary()))


def probability_jaccard(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    """The similarity of two weighted sets: sorted elements a and b with weights x and y."""
    both, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    pairs, counts = np.unique(np.stack([x[in_a], y[in_b]]), axis=1, return_counts=True)
    rest = np.delete(x, in_a).sum(), np.delete(y, in_b).sum()
    total = 0.0
    for (p, q), n in zip(pairs.T, counts):
        total += n / ((np.maximum(pairs[0] / p, pairs[1] / q) * counts).sum() + rest[0] / p + rest[1] / q)
    return total


def sets(column: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingles and weights of texts as ``shingled`` gives them."""
    for hashes, weights in zip(column.field("hashes"), column.field("weights")):
        h, w = np.frombuffer(hashes.as_buffer(), np.uint64), np.frombuffer(weights.as_buffer(), "<u4")
        yield h, w.astype(float) if len(w) else np.ones(len(h))


@F.arrow_udf(DoubleType())
def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """The exact similarity of two texts, each as ``shingled`` gives it."""
    return pa.array([probability_jaccard(h, g, x, y) for (h, x), (g, y) in zip(sets(a), sets(b))], pa.float64())


@F.arrow_udf(ArrayType(struct_type(band="long", share="double")))
def weighted_shingles(texts: pa.Array) -> pa.Array:
    """Each shingle of a text with its part of the text's weight."""
    hashes, shares = zip(*[(h.view(np.int64), w / w.sum()) for h, w in sets(texts)]) if len(texts) else ((), ())
    ends = np.cumsum([0, *map(len, hashes)])
    empty = np.empty(0)
    parts = struct_array(band=np.concatenate([empty.astype(np.int64), *hashes]), share=np.concatenate([empty, *shares]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)


def with_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) with the shingles of both.  Texts and pairs always meet by merging, so disk
    and time follow their number, and no plan changes once a table outgrows a broadcast."""
    named = lambda name: texts.select(F.col("id").alias(name), F.col("set").alias(f"set_{name}")).hint("merge")
    return pairs.join(named("a"), "a").join(named("b"), "b")


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar enough."""
    pairs = staged(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    return staged(with_sets(pairs, texts).where(similarity("set_a", "set_b") >= SIMILARITY).select("a", "b"), "near-copies")


def with_company(bands: DataFrame) -> DataFrame:
    """(band, id, near): the buckets of several nodes, and how much company each node has in all its
    buckets."""
    shared = staged(bands.groupBy("band").agg(F.count("id").alias("n")).where("n > 1"), "shared-bands")
    found = bands.join(shared, "band").groupBy("id").agg(F.sum("n").alias("near"), F.collect_list("band").alias("bands"))
    return staged(found.select(F.explode("bands").alias("band"), "id", "near"), "buckets")


def middles(buckets: DataFrame) -> DataFrame:
    """(band, a): in each bucket the node that has most company in all its buckets."""
    best = buckets.groupBy("band").agg(F.max(F.struct("near", (-F.col("id")).alias("id"))).alias("best"))
    return staged(best.select("band", (-F.col("best.id")).alias("a")), "middles")


def merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (id, component) after these links between their nodes."""
    return classes if links.isEmpty() else components(classes.toDF("a", "b").union(links))


def still_apart(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """(band, id, class, n) for the nodes of buckets that hold several classes; n is their number."""
    placed = buckets.select("band", "id").join(classes, "id", "left")
    placed = staged(placed.select("band", "id", F.coalesce("component", "id").alias("class")), "placed")
    divided = placed.groupBy("band").agg(F.count("id").alias("n"), F.min("class").alias("least"), F.max("class").alias("most"))
    return staged(placed.join(staged(divided.where("least < most").select("band", "n"), "divided"), "band"), "apart")


def across_classes(apart: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes in different classes that share a small bucket."""
    small = apart.where(F.col("n") <= SMALL_BUCKET).select("band", "id", "class")
    others = small.select("band", F.col("id").alias("b"), F.col("class").alias("other"))
    return small.join(others, "band").where("class < other").select(F.col("id").alias("a"), "b")


def with_one(apart: DataFrame) -> DataFrame:
    """The pairs (a, b) of one node in each large bucket and those there in other classes."""
    large = apart.where(F.col("n") > SMALL_BUCKET)
    first = large.groupBy("band").agg(F.min(F.struct(F.xxhash64("id"), "id", "class")).alias("first"))
    pairs = large.join(staged(first.select("band", "first.id", "first.class").toDF("band", "a", "other"), "drawn"), "band")
    return pairs.where("class <> other").select("a", F.col("id").alias("b"))


def may_be_alike(one: list[tuple], other: list[tuple]) -> np.ndarray:
    """Whether each text of one list can be similar enough to each of the other.  If texts have the
    parts p and q of their weights in shingles of both, their similarity is 1 / (1/p + 1/q - 1) at
    most, and just that if all weights are 1."""
    p, q = np.zeros((2, len(one), len(other)), np.float32)
    common = np.intersect1d(*[np.concatenate([h for h, _ in texts]) for texts in (one, other)])
    entries = []
    for texts in (one, other):
        hashes, shares = np.concatenate([h for h, _ in texts]), np.concatenate([w / w.sum() for _, w in texts])
        text, kept = np.repeat(np.arange(len(texts)), [len(h) for h, _ in texts]), np.isin(hashes, common)
        column = np.searchsorted(common, hashes[kept])
        order = np.argsort(column, kind="stable")
        entries.append((len(texts), text[kept][order], column[order], shares[kept][order]))
    for start in range(0, len(common), COLUMNS):
        parts = []
        for n, text, column, shares in entries:
            at = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            parts.append(np.zeros((n, min(COLUMNS, len(common) - start)), np.float32))
            parts[-1][text[at], column[at] - start] = shares[at]
        a, b = parts
        p += a @ (b > 0).T.astype(np.float32)
        q += (a > 0).astype(np.float32) @ b.T
    return (p > 0) & (p * q >= (SIMILARITY - 1e-3) * (p + q - p * q))


def links_across(cell: pa.Table) -> pa.Table:
    """A link (a, b) between any two classes that have similar texts in the two chunks of a cell."""
    cell = cell.combine_chunks()
    ids, kinds, chunk = (cell[name].to_numpy() for name in ("id", "class", "chunk"))
    texts = list(sets(cell["set"].chunk(0)))
    one, other = np.flatnonzero(chunk == cell["x"][0].as_py()), np.flatnonzero(chunk == cell["y"][0].as_py())
    wanted = may_be_alike([texts[i] for i in one], [texts[i] for i in other]) & (kinds[one][:, None] != kinds[other])
    found = {}
    for i, j in np.argwhere(wanted):
        i, j = one[i], other[j]
        classes = min(kinds[i], kinds[j]), max(kinds[i], kinds[j])
        if classes not in found and probability_jaccard(texts[i][0], texts[j][0], texts[i][1], texts[j][1]) >= SIMILARITY:
            found[classes] = max(ids[i], ids[j]), min(ids[i], ids[j])
    a, b = zip(*found.values()) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked_in_chunks(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between all classes that have similar texts in a large bucket.  Nodes are put in
    chunks with others of their largest bucket, and any two chunks that meet in a bucket are compared
    once: texts are read by chunk, and pairs are never written down.  A class larger than a chunk has
    chunks of its own, which needn't be compared with each other."""
    large = apart.where(F.col("n") > SMALL_BUCKET)
    home = large.groupBy("id", "class").agg(F.max(F.struct("n", "band"))["band"].alias("home"))
    sized = staged(home.join(texts.select("id", F.octet_length("set.hashes").alias("bytes")), "id"), "homes")
    kinds = staged(sized.groupBy("home", "class").agg(F.sum("bytes").alias("own")), "classes-of-homes")
    rest = staged(kinds.where(F.col("own") < CHUNK_BYTES).groupBy("home").agg(F.sum("own").alias("rest")), "small-classes")
    part = lambda key, size: F.pmod(F.xxhash64(key), F.ceil(F.greatest(size, F.lit(1)) / CHUNK_BYTES))
    chunk = F.when(F.col("own") < CHUNK_BYTES, F.xxhash64("home", part("class", "rest")))
    chunk = chunk.otherwise(F.xxhash64("home", "class", part("id", "own"))).alias("chunk")
    nodes = staged(sized.join(kinds, ["home", "class"]).join(rest, "home", "left").select("id", "class", chunk), "chunks")
    met = large.select("band", "id").join(nodes, "id").groupBy("band", "chunk")
    met = staged(met.agg(F.min("class").alias("least"), F.max("class").alias("most")), "chunks-of-buckets")
    cells = met.toDF("band", "x", "l", "m").join(met.toDF("band", "y", "least", "most"), "band")
    cells = staged(cells.where("x <= y and least(l, least) < greatest(m, most)").select("x", "y").distinct(), "cells")
    placed = staged(texts.join(nodes, "id").select("id", "class", "chunk", "set"), "texts-of-chunks")
    sides = cells.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("chunk"))
    return staged(sides.join(placed, "chunk").groupBy("x", "y").applyInArrow(links_across, "a long, b long"), "near-copies")


def by_rarest(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """(band, id): the shingles of these nodes that others of them have too, as far as they are among
    the text's rarest.  Two texts alike by ``SIMILARITY`` have at least that part of either's weight in
    common, so they share one of the rarest that make up just more than the rest."""
    parts = staged(texts.join(ids, "id").select("id", F.inline(weighted_shingles("set"))), "rare-parts")
    often = staged(parts.groupBy("band").agg(F.count("id").alias("n")).where("n > 1"), "rare-counts")
    own = Window.partitionBy("id")
    rarer = own.orderBy("n", "band").rowsBetween(Window.unboundedPreceding, -1)
    alone = 1 - F.sum("share").over(own)
    before = alone + F.coalesce(F.sum("share").over(rarer), F.lit(0.0))
    found = parts.join(often, "band").select("band", "id", before.alias("before"))
    return staged(found.where(F.col("before") <= 1 - SIMILARITY + 1e-9).select("band", "id"), "rarest")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) for each document; a class is named by its smallest doc_id."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketch = staged(docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*"), "sketches")
    nodes = staged(sketch.where("words is not null").groupBy("words").agg(F.min("doc_id").alias("id")), "nodes")
    own = sketch.withColumnRenamed("doc_id", "id").join(nodes, ["id", "words"], "left_semi").select("id", "bands")
    buckets = with_company(staged(own.select(F.explode("bands").alias("band"), "id").distinct(), "bands"))
    ids = staged(buckets.select("id").distinct(), "ids")
    wanted = docs.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi")
    texts = staged(wanted.select("id", shingled("text").alias("set")), "shingles")

    buckets = buckets.join(middles(buckets), "band").where("id <> a")
    classes = components(linked(buckets.select("a", F.col("id").alias("b")), texts))
    apart = still_apart(buckets, classes)
    pairs = across_classes(apart)
    large = staged(apart.where(F.col("n") > SMALL_BUCKET).select("id").distinct(), "large-buckets")
    if large.isEmpty():
        classes = merged(classes, linked(pairs, texts))
    else:
        buckets = by_rarest(large, texts)
        apart = still_apart(buckets, classes)
        classes = merged(classes, linked(pairs.union(across_classes(apart)).union(with_one(apart)), texts))
        classes = merged(classes, linked_in_chunks(still_apart(buckets, classes), texts))

    named = nodes.join(classes, "id", "left").select("words", F.coalesce("component", "id").alias("class_id"))
    out = sketch.join(staged(named, "classes"), "words", "left")
    return out.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_copy_report(docs: DataFrame) -> DataFrame:
    """One row per document: the class of near copies it is in, and whether it is the one
    that stands for the class."""
    return near_copy_classes(docs).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, with all its columns; repeated rows go too."""
    copies = near_copy_report(docs)
    again = copies.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count("class_id").alias("rows"))
    gone = staged(again.where("doc_id <> class_id or rows > 1"), "copies")
    kept = docs.join(gone.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    if gone.where("doc_id = class_id").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all rows of ``documents``."""
    return near_copy_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
