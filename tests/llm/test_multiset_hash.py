"""Fingerprints that add up, and the likeness read from them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starkeep.llm import multiset_hash
from starkeep.llm.multiset_hash import combined, fingerprint, fingerprints, likeness, without


def lines(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return [" ".join("".join(chosen.choices("abcdefgh", k=5)) for _ in range(chosen.randint(1, 12))) for _ in range(n)]


def test_order_of_paragraphs_does_not_count_but_number_does():
    own = lines(1, 6)
    texts = ["\n".join(x).encode() for x in (own, own[::-1], own + own[:1], own[:5], [own[0] + " " + own[1], *own[2:]])]
    first, turned, *others = fingerprints(texts)
    assert first == turned and len({first, *others}) == 4
    assert {len(x) for x in fingerprints([b"", b"\n", b"a" * 100_000])} == {multiset_hash.SIZE}
    assert fingerprints([]) == []


def test_windows_stay_within_paragraphs():
    """Each window adds to one lane or takes from it: as many as a plain count says, modulo 2."""
    for seed in range(20):
        own = lines(seed, 5)
        [found] = fingerprints(["\n".join(own).encode()])
        total = sum(int.from_bytes(found[at : at + 2], "little", signed=True) for at in range(multiset_hash.EXACT_BYTES, len(found), 2))
        assert total % 2 == sum(max(1, len(line.split()) - 4) for line in own) % 2


def test_insert_and_delete(spark):
    a, b = "\n".join(lines(2, 9)), "\n".join(lines(3, 4))
    row = spark.createDataFrame([(a, b, f"{b}\n{a}")], "a string, b string, c string").select(*[fingerprint(x).alias(x) for x in "abc"])
    both, back = row.select(combined("a", "b") == F.col("c"), without("c", "b") == F.col("a")).first()
    assert both and back


def test_likeness_follows_shared_windows(spark):
    made = []
    for seed in range(40):
        own, other = lines(100 + seed, 40), lines(200 + seed, 40)
        shared = seed % 5 * 10
        made.append((shared / 40, "\n".join(own), "\n".join(own[:shared] + other[shared:])))
    frame = spark.createDataFrame(made, "shared double, a string, b string")
    rows = frame.select("shared", likeness(fingerprint("a"), fingerprint("b")).alias("found")).collect()
    assert all(row.found == pytest.approx(row.shared, abs=0.35) for row in rows)
    assert sum(abs(row.found - row.shared) for row in rows) / len(rows) < 0.09


def test_odd_documents(odd_docs):
    rows = {row.doc_id: row.fingerprint for row in multiset_hash.with_fingerprints(odd_docs).collect()}
    assert rows[1] == rows[2] and rows[4] == rows[5] and len(set(rows.values())) == 6
    assert multiset_hash.with_fingerprints(odd_docs.where(F.lit(False))).isEmpty()
