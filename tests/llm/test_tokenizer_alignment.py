"""Aligned tokens of two tokenizers against a plain statement of groups and links."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starkeep.llm import token_alignment
from starkeep.llm.byte_bpe import byte_characters, tokenizer_file


@pytest.fixture(scope="module")
def files(spark):
    return tokenizer_file(spark), token_alignment.piece_file(spark)


def test_ids_are_those_of_the_libraries(files):
    own, chosen = token_alignment.Aligner(*(file.value for file in files)), random.Random(1)
    letters = "ab'sSt   \n\t.,1é漢\x1f\x85　_<|>▁ﬁ½"
    texts = ["".join(chosen.choices(letters, k=chosen.randint(1, 40))) for _ in range(3000)] + ["<|endoftext|> <s>"]
    library = Tokenizer.from_str(files[0].value)
    library.encode_special_tokens = True
    spaced = [" " + text for text in texts]
    assert [ids.tolist() for ids in own.b.encode(spaced)] == own.b.model.encode(texts)
    assert [ids.tolist() for ids in own.a.encode(spaced)] == [e.ids for e in library.encode_batch(spaced, add_special_tokens=False)]


def spans(strings: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, strings)]).tolist()
    return list(zip(ends, ends[1:]))


def test_alignment(spark, odd_docs, files):
    made = [(20, "The tokenizers tokenize unhappily."), (21, "the the  the"), (22, "a▁b"), (23, "tokenizers"), (23, " x ")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    library, pieces = Tokenizer.from_str(files[0].value), SentencePieceProcessor(model_proto=files[1].value)
    library.encode_special_tokens = True
    to_byte = byte_characters()
    want, held = [], Counter()
    for doc_id, text in docs.collect():
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_a = [bytes(to_byte[c] for c in library.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            want.append((doc_id, 0, 0, 0, [], ""))
            continue
        spans_a, spans_b, links, first = spans(bytes_a), spans(bytes_b), [], 0
        for (start, end), i in zip(spans_a, a):
            while spans_b[first][1] <= start:
                first += 1
            at = first
            while at < len(b) and spans_b[at][0] < end:
                links.append((i, b[at]))
                at += 1
        cuts = sorted({end for _, end in spans_a} & {end for _, end in spans_b})
        groups, x, y = [], 0, 0
        for cut in cuts:
            sides = []
            for own, ids, at in ((spans_a, a, x), (spans_b, b, y)):
                to = at
                while to < len(ids) and own[to][1] <= cut:
                    to += 1
                sides.append((",".join(map(str, ids[at:to])), to))
            (left, x), (right, y) = sides
            groups.append(f"{left}|{right}")
        held.update(set(links))
        want.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    rows = [
        (doc_id, n_a, n_b, n_groups, len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links), digest)
        for doc_id, n_a, n_b, n_groups, links, digest in want
    ]
    got = token_alignment.alignment_report(docs, *files).collect()
    assert sorted(map(tuple, got)) == sorted(rows)
    assert any(row[4] > row[3] for row in rows)


def test_no_documents(odd_docs, files):
    assert token_alignment.alignment_report(odd_docs.where(F.lit(False)), *files).isEmpty()
