"""Repair and prefix trie of conversations against brute-force answers. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict

import pytest

from ledgerline.llm import conversation_repair, conversation_trie

LONG = [(20, t, ("user", "assistant")[t % 2], f"turn {t}.") for t in range(300)]

# Odd conversations: null turns, roles and texts, equal turn numbers, repeated rows, unknown roles, one long and one huge turn.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "Hello?"), (2, 4, "user", "Hello?"), (2, 5, "assistant", "breaks off"),
    (3, None, "assistant", "First."), (3, 0, None, "Who?"), (3, 1, "user", None), (3, 1, "", "  \n"),
    (4, 1, "tool", "Data."), (4, 1, "tool", "Data."), (4, 1, "assistant", "Same turn."), (4, 1, "assistant", "Other text."),
    (5, 7, "system", "a"), (5, 9, "system", "b."), (6, 0, "user", "é" * 100_000), (None, 0, "user", "Lost."),
    (7, 0, "system", "Be kind."), (7, 1, "user", "Hello?"), (7, 2, "assistant", "Hi!"), (7, 3, "user", "More?"),
    (8, 0, "system", "Be kind."), (8, 1, "user", "Hello?"), (8, 2, "assistant", "Hi!"), (9, 0, "user", "Hello?"), *LONG,
]
IDS = [*range(1, 11), 20]  # conversation 10 has no turns


@pytest.fixture(scope="module")
def turns(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    return rows.selectExpr("*", "'x' as audit", "1 as depth", "'y' as path").repartition(3)


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame([(i,) for i in [*IDS, 1, None]], "conv_id long")


def _ordered():
    found = defaultdict(list)
    for conv_id, turn, role, text in TURNS:
        found[conv_id].append((turn, role or "", text or ""))
    return {i: sorted(found[i], key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])) for i in IDS}


def _cheapest(turns):
    """Dijkstra over all edits; the queue also orders equally cheap audits."""
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append("blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.strip()[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return faults, cost, audit, out
        new = [role for role in ("user", "assistant") if role[0] in follows[last]]
        for role in new:
            heapq.heappush(queue, (cost + 3, audit + "I", at, role[0], (*out, f"{role}:")))
        if at < len(turns):
            _, own, text = turns[at]
            extra = 3 * (faults[at] == "truncated")
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                ways = [(3, "R", role) for role in new] + [(0, "K", own)] * (own[:1] != "" and own[:1] in follows[last])
                for more, edit, role in ways:
                    heapq.heappush(queue, (cost + more + extra, audit + edit, at + 1, role[0], (*out, f"{role}:{text}")))


def test_repairs_are_the_cheapest(turns, conversations):
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns, conversations).collect()}
    assert set(got) == set(IDS)
    for conv_id, own in _ordered().items():
        faults, cost, audit, out = _cheapest(own)
        row = got[conv_id]
        assert (row.cost, row.audit) == (cost, audit)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()
    assert [got[i].gaps for i in (1, 2, 3, 5, 10)] == [0, 3, 0, 1, 0] and got[2].illegal == 1 and got[5].illegal == 1


def test_repaired_turns_keep_their_texts(turns):
    plans = conversation_repair.repair_plans(turns)
    fixed = [tuple(r)[1:] for r in conversation_repair.repaired_turns(turns, plans).filter("conv_id = 9").collect()]
    assert fixed == [(0, "user", "Hello?", "K"), (None, "assistant", "", "I")]
    assert conversation_repair.repair_plans(turns.limit(0)).isEmpty()


def test_equal_endings_are_worked_out_once(monkeypatch):
    steps, real = [], conversation_repair.Node
    monkeypatch.setattr(conversation_repair, "Node", lambda *own: steps.append(1) or real(*own))
    found = list(conversation_repair.cheapest_audits(iter(["au", "aua", "auas", "auau"])))
    assert [audit for _, _, audit in found] == ["KK", "IKKK", "KIKKK", "KKKK"] and len(steps) == 5


def _trie():
    begins, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, own in _ordered().items():
        path = tuple(t[1:] for t in own)
        for depth in range(len(path) + 1):
            begins[path[:depth]].append(conv_id)
            if depth:
                below[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv_id)
    totals, rows = {}, {}
    for node in sorted(begins, key=len, reverse=True):
        leaves = sum(totals[child][0] for child in below[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        totals[node] = leaves, sum(totals[child][1] for child in below[node]) + (len(begins[node]) - 1) * size
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows[min(begins[node]), len(node)] = (min(begins[node[:-1]]) if node else None, len(begins[node]), len(below[node]), *totals[node], digest)
    return rows


@pytest.mark.parametrize("most_in_container", [1, 2, 1000])
def test_trie_has_every_node(turns, conversations, most_in_container):
    rows = conversation_trie.prefix_trie(turns, conversations, most_in_container).collect()
    assert len(rows) == len({(r.conv_id, r.depth) for r in rows})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in rows} == _trie()


def test_tries_without_turns(turns, conversations):
    assert [tuple(r)[:7] for r in conversation_trie.prefix_trie(turns.limit(0), conversations).collect()] == [(1, 0, None, len(IDS), 0, 1, 0)]
    assert conversation_trie.prefix_trie(turns.limit(0), conversations.limit(0)).isEmpty()
