"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant turns
in alternation, ending with the assistant.  Roles count by their initials.  The edits:

    K  keep a turn                                              costs 0
    R  keep it under the role user or assistant                 costs 1
    D  delete it (all that may be done to blank or repeated turns)    2
    I  insert a turn without text, user or assistant                  5

A truncated turn, one that doesn't end in ``.``, ``!`` or ``?``, costs 5 more unless deleted.
Of equally cheap repairs the one whose edits come first in the alphabet is taken.

The repair is a lightest derivation: an item says how many turns are dealt with and which
role came last, a rule is an edit, and an agenda gives out items by cost and edits.  Both
only grow with each rule, so an item is final when it comes up.  For this, two letters say
all about a turn.  Only they are gathered for each conversation, through groups of at most
1000 turn numbers, and long conversations are derived in stretches.  The texts then follow
in order past the finished edits, so no task holds more than a batch of them.

Turns go by number, those without one first; equal numbers by a digest of role and text.  A
missing role or text counts as one space.  Rows without conv_id are one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starkeep.llm.common import staged, struct_array, struct_type

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
STRETCH = 64
TURN_NUMBERS = 1000

#: The role initials that may follow one; "" stands for the beginning.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
LEGAL = {"su", "ua", "au"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}

REPAIR = struct_type(blank="long", duplicate="long", truncated="long", illegal="long", cost="long", audit="string")

_NOT_BLANK = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"


def lightest(marks: str, last: str, to_end: bool) -> dict[str, tuple[int, str]]:
    """The cheapest (cost, edits) from role initial ``last`` through some turns to each role
    initial; with ``to_end`` only to the one at which the conversation may end most cheaply."""
    agenda, final, size = [(0, "", 0, last)], {}, len(marks) // 2
    while agenda:
        cost, edits, at, last = heappop(agenda)
        if (at, last) in final:
            continue
        final[at, last] = cost, edits
        if to_end and at == size and last in ENDS:
            return {last: (cost, edits)}
        role = NEXT[last][-1]
        heappush(agenda, (cost + INSERT, edits + "I", at, role))
        if at < size:
            initial, fault = marks[2 * at : 2 * at + 2]
            heappush(agenda, (cost + DELETE, edits + "D", at + 1, last))
            if fault not in "bd":
                kept = cost + TRUNCATED * (fault == "t")
                heappush(agenda, (kept + REROLE, edits + "R", at + 1, role))
                if initial in NEXT[last]:
                    heappush(agenda, (kept, edits + "K", at + 1, initial))
    return {last: found for (at, last), found in final.items() if at == size}


@lru_cache(100_000)
def repair(marks: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair.  ``marks`` has two letters for each turn: its role's
    initial (s, u, a, or o for others) and its fault (b, d, t, or k for none)."""
    held = {"": (0, "")}
    for start in range(0, len(marks), 2 * STRETCH):
        part, best = marks[start : start + 2 * STRETCH], {}
        for last, (cost, edits) in held.items():
            for role, (more, then) in lightest(part, last, start + len(part) == len(marks)).items():
                best[role] = min(best.get(role, (cost + more, edits + then)), (cost + more, edits + then))
        held = best
    return min(held[last] for last in ENDS if last in held)


@F.arrow_udf(REPAIR)
def repairs(marks: pa.Array) -> pa.Array:
    """The faults and the repair of each conversation."""
    rows = []
    for own in marks.to_pylist():
        initials, faults = own[::2], own[1::2]
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        rows.append((*map(faults.count, "bdt"), illegal, *repair(own)))
    columns = zip(*rows) if rows else [()] * len(REPAIR.names)
    types = [pa.int64()] * 5 + [pa.string()]
    return struct_array(**{name: pa.array(list(c), kind) for name, c, kind in zip(REPAIR.names, columns, types)})


def _turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, with a digest of conversation, role and text."""
    known = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    return known.withColumn("said", F.md5(F.to_json(F.struct("conv_id", "role", "text")).cast("binary")))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers between the first and the last (``gaps``),
    turns with each fault, neighbours whose roles may not follow each other (``illegal``), and
    cost and edits (``audit``) of the repair."""
    text, initial = F.col("text"), F.left("role", F.lit(1))
    fault = F.when(~text.rlike(_NOT_BLANK), "b").when(text.rlike(_ENDED), "k").otherwise("t")
    who = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    # Equal rows become one with their number, so that no group of copies is moved whole.
    said = staged(
        _turns(turns).groupBy("conv_id", "turn", "said", who.alias("who"), fault.alias("fault")).agg(F.count(F.lit(1)).alias("n")), "said"
    )
    at = F.struct("turn")
    again = staged(said.groupBy("said").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("turns")).where("turns > 1"), "said_again")
    later = F.coalesce(at != F.col("first"), F.lit(False))
    blank = F.col("fault") == "b"
    own = F.when(later & ~blank, "d").otherwise(F.col("fault"))
    copies = F.repeat(F.concat("who", F.when(blank, "b").otherwise("d")), (F.col("n") - 1).cast("int"))
    marked = said.join(again, "said", "left").select("conv_id", "turn", "said", F.concat("who", own, copies).alias("marks"))

    def in_order(*order: str) -> Column:
        rows = F.array_sort(F.collect_list(F.struct(*order, "marks")))
        return F.array_join(F.transform(rows, lambda row: row["marks"]), "").alias("marks")

    parts = marked.groupBy("conv_id", F.expr(f"turn div {TURN_NUMBERS}").alias("part")).agg(
        in_order("turn", "said"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers")
    )
    whole = parts.groupBy("conv_id").agg(
        in_order("part"), F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps")
    )
    return whole.select("conv_id", "gaps", repairs("marks").alias("repair")).select("conv_id", "gaps", "repair.*")


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies edits to turns.  Each conversation begins with a row that holds its edits."""
    names = ["conv_id", "place", "edit", "turn", "role", "text"]
    steps, last, place, conv_id, schema = iter(""), "", 0, None, None
    out: list[tuple] = []

    def put(edit: str, turn: int | None, role: str, text: str) -> None:
        nonlocal last, place
        role = role if edit == "K" else NAMES[NEXT[last][-1]]
        last, place = role[:1], place + 1
        out.append((conv_id, place, edit, turn, role, text))

    def insertions() -> str | None:
        """Makes the insertions that come next and returns the edit after them."""
        while (edit := next(steps, None)) == "I":
            put("I", None, "", "")
        return edit

    def done() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * len(names)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], names)

    for batch in batches:
        kinds = {field.name: field.type for field in batch.schema}
        schema = [kinds["conv_id"], pa.int64(), pa.string(), kinds["turn"], pa.string(), pa.string()]
        for own, audit, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                insertions()
                steps, last, place, conv_id = iter(audit), "", 0, own
            elif (edit := insertions()) != "D":
                put(edit, turn, role, text)
        yield done()
    insertions()
    if out:
        yield done()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, ``place`` from 1, the edit that put the
    turn there, its former number, role and text.  ``plans`` comes from ``repair_plans``.
    The turns of a conversation follow each other, in order, within one partition."""
    kinds = turns.schema
    texts = _turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "said")
    edits = plans.select("conv_id", "audit").unionByName(texts, allowMissingColumns=True)
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "said")
    result = StructType([
        StructField("conv_id", kinds["conv_id"].dataType), *struct_type(place="long", edit="string"),
        StructField("turn", kinds["turn"].dataType), StructField("role", StringType()), StructField("text", StringType()),
    ])
    return ordered.select("conv_id", "audit", "turn", "role", "text").mapInArrow(_follow, result)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """For each conversation that has turns left, the SHA-256 of its ``role:text`` lines.  Takes
    turns as ``repaired_turns`` leaves them, one after the other: such a digest has no parts."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, own, kind = None, None, pa.int64()
        made = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"]
        )
        for batch in batches:
            rows, kind = [], batch.schema.field("conv_id").type
            for found, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    if own:
                        rows.append((conv_id, own.hexdigest()))
                    conv_id, own = found, hashlib.sha256()
                else:
                    own.update(b"\n")
                own.update(f"{role}:{text}".encode())
            yield made(rows)
        if own:
            yield made([(conv_id, own.hexdigest())])

    result = StructType([StructField("conv_id", repaired.schema["conv_id"].dataType), StructField("repaired_sha256", StringType())])
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, result)
