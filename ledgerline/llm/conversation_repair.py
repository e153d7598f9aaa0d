"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in turn, an assistant's last; or it
has no turns. Each turn can be kept, given another role or deleted, and empty turns can be inserted. Blank
and repeated turns must go; a turn that breaks off costs extra if it stays.

What the cheapest repair of the rest of a conversation is depends only on the roles and faults of that rest. So
conversations are reduced to one letter per turn, and equal letters at the end are
shared by all conversations: the different strings are sorted from their last letter on, and one sweep
keeps the nodes of the current ending and adds only the letters by which the next string differs. Every
node holds, per state of the grammar, the cost to go and the first edit of the best way on. Following
these edits from a conversation's first turn gives its audit, which is applied to the texts in a
second pass. A node is only worked out again where a new partition of the sorted strings begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.conversations import ORDER, batched, in_order, rows, turn_order
from ledgerline.session import stored

INVISIBLE = " \t\n\v\f\r"
NONE, TRUNCATED, BLANK, DUPLICATE = range(4)

RENAME, DELETE, INSERT, LEFT_TRUNCATED = 3, 4, 3, 3  # costs; keeping a turn costs nothing

# States of the grammar: what came last. A conversation may end in the first and the last one.
START, SYSTEM, USER, ASSISTANT = range(4)
ALLOWED = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
NEW = (USER, USER, ASSISTANT, USER)  # the only role that an inserted or renamed turn can have
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40

# A turn's letter: its role's initial, a capital if it breaks off, or GONE if it has to be deleted.
GONE = "x"


class Node(NamedTuple):
    """Cost to go and first edit of the best way on, per state of the grammar; costs are above ``base``."""

    base: int
    costs: tuple[int, ...]
    edits: str


def _with_inserts(options: list[tuple[int, str]]) -> tuple[tuple[int, ...], str]:
    for _ in NEW:  # an inserted turn can call for another
        options = [min(own, (options[after][0] + INSERT, "I")) for own, after in zip(options, NEW)]
    return tuple(cost for cost, _ in options), "".join(edit for _, edit in options)


END = Node(0, *_with_inserts([(0, "."), (NEVER, "."), (NEVER, "."), (0, ".")]))


@cache
def _before(letter: str, costs: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """Nodes with equal costs to go are one, so few different ones are ever worked out.

    Edits of one state have different initials, so the first one decides which of two equally cheap audits comes first.
    """
    options = []
    extra = LEFT_TRUNCATED if letter.isupper() else 0
    for state, allowed in enumerate(ALLOWED):
        ways = [(costs[state] + DELETE, "D")]
        if letter != GONE:
            ways.append((costs[NEW[state]] + RENAME + extra, "R"))
            if letter.lower() in allowed:
                ways.append((costs[allowed[letter.lower()]] + extra, "K"))
        options.append(min(ways))
    costs, edits = _with_inserts(options)
    least = min(costs)
    return least, tuple(cost - least for cost in costs), edits


def _audit(nodes: list[Node], endings: str) -> str:
    state, at, audit = START, len(endings), []
    while (edit := nodes[at].edits[state]) != ".":
        audit.append(edit)
        if edit != "I":
            at -= 1
        if edit != "D":
            state = ALLOWED[state][endings[at].lower()] if edit == "K" else NEW[state]
    return "".join(audit)


def cheapest_audits(sorted_endings: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """(letters, cost, audit) of strings of turn letters written from the last turn to the first, in sorted order."""
    nodes, known = [END], ""
    for endings in sorted_endings:
        del nodes[len(commonprefix([known, endings])) + 1 :]
        for letter in endings[len(nodes) - 1 :]:
            more, costs, edits = _before(letter, nodes[-1].costs)
            nodes.append(Node(nodes[-1].base + more, costs, edits))
        known = endings
        yield endings, nodes[-1].base + nodes[-1].costs[START], _audit(nodes, endings)


SIGNATURES = pa.schema(
    [("conv_id", pa.int64()), ("endings", pa.string()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal"))]
)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def one(conv_id: int, turns: Iterator[tuple]) -> tuple:
        letters, faults, illegal, last = bytearray(), [0] * 4, 0, ""
        numbers, first, newest = 0, None, None
        for _, turn, initial, fault in turns:
            illegal += bool(letters) and last + initial not in ("su", "ua", "au")
            last = initial
            faults[fault] += 1
            letter = initial if initial in ("s", "u", "a") else "o"
            letters += (GONE if fault in (BLANK, DUPLICATE) else letter.upper() if fault == TRUNCATED else letter).encode()
            if turn is not None and turn != newest:
                numbers, first, newest = numbers + 1, turn if first is None else first, turn
        gaps = newest - first + 1 - numbers if numbers else 0
        return conv_id, letters[::-1].decode(), gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal

    yield from batched((one(conv_id, turns) for conv_id, turns in groupby(rows(batches), itemgetter(0))), SIGNATURES)


def _faults(turns: DataFrame) -> DataFrame:
    """One short row per turn, in order: conv_id, turn, the role's initial and the turn's first fault."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    visible = F.rtrim(text, F.lit(INVISIBLE))
    own = F.when(visible == "", BLANK).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(NONE)
    short = turns.select("conv_id", *turn_order(), F.left(role, F.lit(1)).alias("initial"), own.alias("own"), F.unhex(F.md5(text)).alias("content"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "_role", "content").orderBy(*ORDER)) > 1
    fault = F.when((F.col("own") != BLANK) & earlier, DUPLICATE).otherwise(F.col("own")).alias("fault")
    marked = short.repartition("conv_id").select("conv_id", *ORDER, "initial", fault)
    return marked.sortWithinPartitions("conv_id", *ORDER, "fault").select("conv_id", "turn", "initial", "fault")


AUDITS = pa.schema([("endings", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from batched(cheapest_audits(endings for (endings,) in rows(batches)), AUDITS)


def repair_plans(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) per conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by number, nulls first;
    those with equal numbers by role and text. Each turn has one fault at most: blank, then a repeat of an
    earlier role and text, then without a final mark. ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    whose roles can't follow each other. ``audit`` has the initial of every edit: keep, rename,
    delete, insert; of equally cheap ones the first in the alphabet. A null role or text counts as empty, an
    empty role as an unknown one. Rows without a conv_id belong to no conversation and are left out.
    """
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    signatures = _faults(known.filter("conv_id is not null")).mapInArrow(
        _signatures, "conv_id long, endings string, gaps long, blank long, duplicate long, truncated long, illegal long"
    )
    signatures = stored(signatures)
    different = stored(signatures.select("endings").distinct())
    audits = different.repartitionByRange("endings").sortWithinPartitions("endings").mapInArrow(_audits, "endings string, cost long, audit string")
    return signatures.join(audits, "endings").drop("endings")


REPAIRED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edited() -> Iterator[tuple]:
        for conv_id, own in groupby(rows(batches), itemgetter(0)):
            audit, state = next(own)[1], START
            for edit in audit:
                turn, role, text = (None, None, "") if edit == "I" else next(own)[2:]
                if edit == "D":
                    continue
                state = ALLOWED[state][role[0]] if edit == "K" else NEW[state]
                yield conv_id, turn, role if edit == "K" else ROLES[state], text or "", edit

    yield from batched(edited(), REPAIRED)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text, edit) that remain once every conversation's plan is carried out.

    Rows of a conversation follow each other in order. Inserted turns have no number and an empty text.
    """
    named = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    nothing = {"turn": "long", "role": "string", "text": "string"}
    first = plans.select("conv_id", "audit", *(F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()))
    both = first.unionByName(named.filter("conv_id is not null").withColumn("audit", F.lit(None).cast("string")))
    # The plan travels ahead of its conversation's turns, which saves a join.
    ahead = both.select("conv_id", "audit", F.col("role"), "text", *turn_order(), F.col("audit").isNull().alias("_is_turn"))
    return in_order(ahead, "_is_turn").select("conv_id", "audit", "turn", "role", "text").mapInArrow(
        _apply, "conv_id long, turn long, role string, text string, edit string"
    )


DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(turns: Iterator[tuple]) -> str:
        whole, between = hashlib.sha256(), b""
        for _, role, text in turns:
            whole.update(between + f"{role}:{text}".encode())
            between = b"\n"
        return whole.hexdigest()

    yield from batched(((conv_id, digest(turns)) for conv_id, turns in groupby(rows(batches), itemgetter(0))), DIGESTS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conv_id of ``conversations`` and the SHA-256 of its repaired ``role:text`` lines.

    A conversation without turns needs no repair: its figures are 0 and its audit and repaired text are empty.
    """
    plans = stored(repair_plans(turns))
    digests = repaired_turns(turns, plans).select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
    report = ids.join(plans, "conv_id", "left").join(digests, "conv_id", "left")
    figures = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return report.select(
        "conv_id",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in figures),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
