"""Jobs on documents against plain statements of what they compute."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starkeep.llm import byte_bpe, components, contamination, curve_shards, hidden_markov, near_copies, repetition, token_files

WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefghij") for _ in range(chosen.randint(3, 8))) for _ in range(n)]


def texts(docs) -> dict:
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return byte_bpe.tokenizer_file(spark)


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer.value)


def test_repetition(spark, odd_docs):
    clean, line = " ".join(prose(1, 200)), " ".join(prose(2, 12))
    made = spark.createDataFrame([(20, clean), (21, "\n".join([line] * 9)), (22, clean + " ###" * 90)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(made)
    report = {row.doc_id: row for row in repetition.repetition_report(docs).collect()}
    for doc_id, text in texts(docs).items():
        words, row = WORD.findall(text), report[doc_id]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (row.n_symbols, row.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or len(inside) > 0.5 * len(words))
    assert [report[i].kept for i in (20, 21, 22)] == [True, False, False]
    assert repetition.drop_repetitive(odd_docs).columns == odd_docs.columns


def test_contamination(spark, odd_docs, monkeypatch):
    passage = prose(3, 30)
    items = spark.createDataFrame(
        [("q1", " ".join(passage)), ("q2", "Word"), ("q2", "word"), ("q3", None), (None, " ".join(passage[:12])), ("q4", "")],
        "item_id string, text string",
    )
    around = prose(4, 40)
    hit = " ".join(around) + "; " + ", ".join(passage[8:19]).upper() + ". " + " ".join(around)
    made = spark.createDataFrame([(30, hit), (31, " ".join(around + passage[8:17]))], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(made)
    rows = {row.doc_id: row for row in contamination.contamination_report(docs, items).collect()}
    assert (rows[30].n_words, rows[30].n_hit, rows[30].n_items) == (91, 11, 1)
    assert hit[rows[30].starts[0] : rows[30].ends[0]].lower() == ", ".join(passage[8:19])
    assert not rows[31].contaminated and rows[4].items_sha256 == hashlib.sha256(b"q2").hexdigest()
    assert sorted(i for i, row in rows.items() if row.contaminated) == [4, 5, 30]
    monkeypatch.setattr(contamination, "PART_BYTES", 150)  # several scans give the same
    assert {row.doc_id: row for row in contamination.contamination_report(docs, items).collect()} == rows
    assert contamination.drop_contaminated(odd_docs, items).columns == odd_docs.columns
    assert contamination.contamination_report(docs, items.limit(0)).where("contaminated").isEmpty()


def test_bpe_round_trip(odd_docs, tokenizer, library):
    rows = {row.doc_id: row for row in byte_bpe.round_trip_report(odd_docs, tokenizer).collect()}
    for doc_id, text in texts(odd_docs).items():
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        row = rows[doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_bpe_on_mixed_characters(tokenizer, library):
    coder, chosen = byte_bpe.Coder(tokenizer.value), random.Random(5)
    for _ in range(3000):
        text = "".join(chosen.choice("ab'sS t  \n\t.,1é漢 \x1f\x85　_-<|>") for _ in range(chosen.randint(0, 40)))
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together(tokenizer, library):
    """Neighbours in a slice, known chunks, long pieces and special tokens leave each text's ids as they are."""
    chosen = random.Random(6)
    made = ["".join(chosen.choice(["a", "b", "'s", " ", " ", "\n", "\u3000", "漢", ".", "<|endoftext|>", "word" * 20]) for _ in range(n % 30))
            for n in range(2000)]
    for kind in (byte_bpe.Coder, token_files.LibraryCoder):
        coder = kind(tokenizer.value)
        for _ in range(2):
            got = coder.encode_all([text.encode() for text in made])
            assert [ids.tolist() for ids in got] == [library.encode(text, add_special_tokens=False).ids for text in made]


def test_token_files(spark, odd_docs, tokenizer, library, monkeypatch, scratch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    monkeypatch.setattr(token_files, "FILE_TOKENS", 20_000)
    token_files.write_token_files(odd_docs, f"{scratch}/tokens", tokenizer)
    found = token_files.with_starts(token_files.read_token_files(spark, f"{scratch}/tokens"))
    start = 0
    known = texts(odd_docs)
    for row in found.orderBy("start").collect():
        ids = [*library.encode(known[row.doc_id], add_special_tokens=False).ids, token_files.END_ID]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_starts_follow_file_numbers(spark):
    made = [(f"file:/x/part-{n}-c000.txt", 0, size) for n, size in (("100000", 7), ("99999", 5), ("00002", 3))]
    starts = token_files.with_starts(spark.createDataFrame(made, "file string, in_file long, n_tokens long"))
    assert {row.n_tokens: row.start for row in starts.collect()} == {3: 0, 5: 3, 7: 8}


def test_variable_length_numbers():
    chosen = np.random.default_rng(0)
    for size in (0, 1, 3, 4, 1001):
        numbers = (chosen.integers(0, 2**32, size) >> chosen.integers(0, 32, size)).astype("<u4")
        control, data = token_files.pack(numbers)
        back = token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), size)
        assert (back == numbers).all()


def test_near_copies(spark, odd_docs):
    base = prose(6, 200)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(5, 200, 5)]  # 0.95 to the base
    other, half = prose(7, 200), prose(8, 100)
    made = [(100 + i, text) for i, text in enumerate([" ".join(base), *near])]
    made += [(200, " ".join(other)), (201, " ".join(half + base[:100])), (202, " ".join(half + other[:100])), (203, " ".join(other).upper())]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    classes = {row.doc_id: row.class_id for row in near_copies.near_copy_report(docs).collect()}
    assert {classes[i] for i, _ in made[:-4]} == {100}
    assert [classes[i] for i in (200, 201, 202, 203)] == [200, 201, 202, 200]
    assert [classes[i] for i in range(1, 9)] == [1, 2, 3, 4, 4, 6, 7, 8]
    kept = near_copies.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 3, 4, 6, 7, 8]


def test_near_copies_within_a_template(spark):
    """Forms that are 0.76 alike; two each also share an entry, which makes them 0.83 alike."""
    form, made = prose(13, 300), []
    for i in range(600):
        made.append((i, " ".join(form[:90] + prose(1000 + i // 2, 9) + form[99:200] + prose(2000 + i, 23) + form[223:])))
    windows = [{tuple(words[k : k + 5]) for k in range(296)} for _, text in made for words in [text.split()]]
    alike = lambda i, j: len(windows[i] & windows[j]) / len(windows[i] | windows[j])
    pairs = {(i, j) for i in range(600) for j in range(i) if alike(i, j) >= 0.8}
    assert pairs == {(i + 1, i) for i in range(0, 600, 2)}
    rows = near_copies.near_copy_report(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.class_id) for row in rows if not row.kept} == pairs


def test_near_copies_with_common_shingles_only(spark):
    """Forms with five words changed each, 0.71 alike.  Two each are changed at the same places, so they
    are 0.84 alike, and whatever they have in common most other forms have too."""
    form, made = prose(18, 300), []
    for i in range(600):
        words, places = list(form), random.Random(3000 + i // 2).sample(range(4, 296, 6), 5)
        for place, word in zip(places, prose(4000 + i, 5)):
            words[place] = f"{word}{i}"
        made.append((i, " ".join(words)))
    windows = [{tuple(words[k : k + 5]) for k in range(296)} for _, text in made for words in [text.split()]]
    alike = lambda i, j: len(windows[i] & windows[j]) / len(windows[i] | windows[j])
    pairs = {(i, j) for i in range(600) for j in range(i) if alike(i, j) >= 0.8}
    assert pairs >= {(i + 1, i) for i in range(0, 600, 2)}
    least = list(range(600))
    for i, j in sorted(pairs) * 3:
        least[i] = least[j] = min(least[i], least[j])
    rows = near_copies.near_copy_report(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {row.doc_id: row.class_id for row in rows} == dict(enumerate(least))


def test_possible_likeness_is_never_below_the_real_one():
    chosen = np.random.default_rng(2)
    draw = lambda: (np.sort(chosen.choice(48, 40, replace=False)).astype(np.uint64), chosen.integers(1, 3, 40).astype(float))
    one, other = [draw() for _ in range(40)], [(h, np.ones(40)) for h, _ in (draw() for _ in range(30))]
    for a, b in ((one, other), (other, other), (one, one)):
        real = np.array([[near_copies.probability_jaccard(h, g, x, y) for g, y in b] for h, x in a])
        found = near_copies.may_be_alike(a, b)
        assert found[real >= near_copies.SIMILARITY].all() and not found.all()


def test_similarity_of_weighted_sets():
    chosen = np.random.default_rng(1)
    a, b = np.arange(0, 40), np.arange(10, 50)
    x, y = chosen.integers(1, 4, 40).astype(float), chosen.integers(1, 4, 40).astype(float)
    u, v = dict(zip(a, x)), dict(zip(b, y))
    total = sum(1 / sum(max(u.get(e, 0) / u[d], v.get(e, 0) / v[d]) for e in range(50)) for d in range(10, 40))
    assert near_copies.probability_jaccard(a, b, x, y) == pytest.approx(total)


def test_curve_shards(odd_docs, scratch):
    rows = curve_shards.shard_report(odd_docs).collect()
    sizes = Counter(row.shard for row in rows)
    assert len(rows) == 9 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    known = texts(odd_docs)
    assert all((r.size, r.text_crc32) == (len(t := known[r.doc_id].encode()) + 1, zlib.crc32(t)) for r in rows)
    curve_shards.write_shards(odd_docs, f"{scratch}/shards")
    assert odd_docs.sparkSession.read.parquet(f"{scratch}/shards").count() == 9


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    index = curve_shards.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_forward_recursion_is_exact():
    model = hidden_markov.Model.random()
    symbols = np.array([5, 9, 5, 4096, 7, 4096])
    whole, _, _ = model.forward(hidden_markov.Steps(symbols, np.array([4, 2])))
    for start, length, got in ((0, 4, whole[0]), (4, 2, whole[1])):
        state = model.start * model.emit[symbols[start]]
        for symbol in symbols[start + 1 : start + length]:
            state = state @ model.move * model.emit[symbol]
        assert got == pytest.approx(math.log(state.sum()))


def test_expected_counts_and_long_texts():
    """Expected counts equal sums over all paths of states; long texts neither vanish nor slow the rest down."""
    model, symbols = hidden_markov.Model.random(), np.array([5, 9, 4096, 7, 4096])
    moves, emit = np.zeros((8, 8)), np.zeros((4097, 8))
    for text in (symbols[:3], symbols[3:]):
        paths = list(itertools.product(range(8), repeat=len(text)))
        chance = np.array([model.start[p[0]] * math.prod(model.move[a, b] for a, b in zip(p, p[1:])) *
                           math.prod(model.emit[text, p]) for p in paths])
        for path, share in zip(paths, chance / chance.sum()):
            np.add.at(moves, (path[:-1], path[1:]), share)
            np.add.at(emit, (text, path), share)
    by_step = hidden_markov.Steps(symbols, np.array([3, 2]))
    found = model.expected(by_step.symbols, by_step.slices, np.empty((5, 8)))
    assert np.allclose(found[2], moves) and np.allclose(found[3], emit)

    long = hidden_markov.Steps(np.resize(symbols, 5000), np.array([3000, 2000]))
    logs, start, moves, emit = model.expected(long.symbols, long.slices, np.empty((5000, 8)))
    assert np.isfinite(logs).all() and start.sum() == pytest.approx(2)
    assert moves.sum() == pytest.approx(4998) and emit.sum() == pytest.approx(5000)


def test_training_does_not_depend_on_blocks(spark):
    """All texts count whole in every round, so it makes no difference how they are dealt out."""
    tongues, chosen = [prose(seed, 40) for seed in (14, 15, 16)], random.Random(17)
    made = [(i, " ".join(chosen.choices(tongues[i % 3], k=8000))) for i in range(56)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    one, four = (hidden_markov.train(hidden_markov.as_blocks(dealt)) for dealt in (docs.coalesce(1), docs))
    assert np.allclose(one.emit, four.emit, rtol=1e-4) and np.allclose(one.move, four.move, rtol=1e-4)


def test_blocks_are_stored_apart(spark, monkeypatch):
    """A task that reads or writes many blocks holds one at a time."""
    monkeypatch.setattr(hidden_markov, "BLOCK_BYTES", 1000)
    docs = spark.createDataFrame([(i, " ".join(prose(i, 100))) for i in range(20)], "doc_id long, text string")
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in hidden_markov.as_blocks(docs.coalesce(1)).inputFiles()]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert len(groups) >= 10 and set(groups) == {1}


def test_language_model(spark, odd_docs):
    tongues = [prose(seed, 60) for seed in (10, 11, 12)]  # texts keep to one of three vocabularies
    chosen = random.Random(9)
    made = [(100 + i, " ".join(chosen.choices(tongues[i % 3], k=120))) for i in range(210)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    rows = hidden_markov.score(docs).collect()
    words = [(row.doc_id, [*WORD.findall((row.text or "").lower()), None]) for row in docs.collect()]
    counts = Counter()
    for doc_id, tokens in words:
        counts.update(tokens if zlib.crc32(str(doc_id).encode()) % 7 != 2 else ())
    total, known = counts.total(), dict(words)
    for row in rows:
        tokens = known[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(base)
    held_out = [row for row in rows if row.held_out and row.doc_id >= 100]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 0


def test_empty_tables(spark, odd_docs, tokenizer):
    none = odd_docs.where(F.lit(False))
    for report in (
        repetition.repetition_report, near_copies.near_copy_report, curve_shards.shard_report, hidden_markov.score,
        lambda docs: byte_bpe.round_trip_report(docs, tokenizer),
    ):
        assert report(none).isEmpty()


def test_components(spark, monkeypatch):
    """A chain, a star, a ring and links that come twice or lead to their own node."""
    rounds, starred = [], components._starred
    monkeypatch.setattr(components, "_starred", lambda links: rounds.append(1) or starred(links))
    star = [(i, 100) for i in range(101, 140)]
    found = components.components(spark.createDataFrame([*star, (110, 100), (7, 7)], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(i, 100) for i in range(100, 140)]
    assert not rounds  # nothing is left to do for stars
    made = [*star, *[(i, i + 1) for i in range(1, 60)], (200, 201), (201, 202), (202, 200)]
    found = components.components(spark.createDataFrame(made, "a long, b long"))
    want = [(i, 1) for i in range(1, 61)] + [(i, 100) for i in range(100, 140)] + [(i, 200) for i in (200, 201, 202)]
    assert sorted(map(tuple, found.collect())) == want
