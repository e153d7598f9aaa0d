"""Document operators against brute-force answers, on rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

import corpus_pipeline
from ledgerline.llm import decontamination, host_quality, near_duplicates, packing, personal_data

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"w{i * i % 97}x{i}" for i in range(60))
LONG = " ".join(f"long{i % 5000}" for i in range(20_000))
ITEM = "which of these seven invented questions has never been asked by anybody at all before today"

# Invented texts, with odd ones: null, blank, repeated rows and ids, very long, no spaces. All personal data is made up.
ROWS = [
    (1, BASE, "a"), (2, BASE, "a"), (3, BASE.replace("w9x3 ", ""), "a"), (4, BASE + " tail of this text", "b"), (5, "one two", "b"), (6, "One TWO", None),
    (7, None, "b"), (8, " \n\t", "b"), (9, LONG, "c"), (9, LONG, "c"), (None, BASE, "c"), (10, "x" * 100_000, "c"),
    (11, "same line\nsame line\n\nsame line # $ 5 < 6 and then some more words", "c"), (12, "a b c d e f a b c d e g " * 3, "c"),
    (13, "write to jo.doe@mail.example.org or 10.0.0.256 or 010.1.2.3 now", "a"), (14, "card 4111 1111 1111 1111, not 4111111111111112, call +1 (555) 010-9999.", "a"),
    (15, "é€ " + "a@b.co" + " 1.2.3.4.5.6.7.8 +123 4111-1111-1111-1111", "a"), (16, f"Before it. {ITEM.upper()} After it, more.", "a"),
    (17, f"Before it. {ITEM.replace('seven', 'sevn')} After it.", "a"), (18, ITEM[:40] + " and something else entirely follows here", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").selectExpr("*", "1 as kept", "'x' as label", "2 as `row`")


def _shingles(text):
    words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark, docs):
    rows = [(i, t) for i, t, _ in ROWS] + [(100 + k, BASE.replace("x1", f"y{k} x1", k % 4)) for k in range(30)]
    sets, smallest = {}, {i: i for i, _ in rows if i is not None}
    for i, text in rows:
        sets[i] = _shingles(text)
    changed = True
    while changed:
        changed = False
        for a, b in combinations(smallest, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and smallest[a] != smallest[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.kept and row.component_id is None
        else:
            assert (row.component_id, row.n_shingles, row.kept) == (smallest[row.doc_id], len(sets[row.doc_id]), smallest[row.doc_id] == row.doc_id)


def test_near_duplicates_with_reused_ids(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(3, one), (9, one), (9, two), (12, two), (12, two + " end"), (30, three), (30, three + " end"), (30, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {(3, 3), (9, 3), (9, 9), (12, 9), (30, 30)}
    kept = sorted((r.doc_id, r.text[0]) for r in near_duplicates.without_near_duplicates(docs).collect())
    assert kept == [(3, "a"), (9, "b"), (30, "c")]


def test_text_counts_and_hosts(spark, docs):
    def counts(text):
        text = text or ""
        words = WORDS.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    counted = host_quality.with_text_counts(docs)
    assert sorted((tuple(r[c] for c in host_quality.COUNTS)) for r in counted.collect()) == sorted(counts(t) for _, t, _ in ROWS)
    hosts = [("bad", i % 10 != 0) for i in range(200)] + [("good", i % 50 == 0) for i in range(400)] + [("new", True)] + [(None, False)]
    judged = host_quality.judge(spark.createDataFrame(hosts, "site string, base_failed boolean"), "site")
    kept = {r["site"] for r in judged.filter("kept").collect()}
    assert kept == {"good", None}


def test_small_hosts_are_judged_by_the_others(spark):
    crowd = [(f"page{i}", i % 10 == 0) for i in range(5000)]
    hosts = crowd + [("three", i < 2) for i in range(3)] + [("thousands", i < 2000) for i in range(3000)]
    verdicts = host_quality.host_verdicts(spark.createDataFrame(hosts, "host string, base_failed boolean"), "host")
    assert [r.host for r in verdicts.filter("not host_kept").collect()] == ["thousands"]
    named = spark.createDataFrame([("a", "x", True)], "host string, kept string, base_failed boolean")
    assert host_quality.judge(named, "host").count() == 1


def _spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                yield f"{kind}:{m.start()}:{m.end()}"


def test_personal_data(spark, docs):
    # A made-up nickname that stands beside one made-up address in many different lines.
    rows = [(50 + i, f"{c * 4} zorblatt writes from zo@mail.example.org about {c * 5} again") for i, c in enumerate("pqrstuvw")]
    rows += [(90, "zorblatt was here without any address")] + [(200 + i, f"filler text number {i} about writes from again") for i in range(800)]
    more = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.with_personal_data(docs.select("doc_id", "text").unionByName(more)).collect()
    for row in found:
        if len(row.text or "") < 50_000:  # plain repeats take too long on a longer word
            assert [f"{s.kind}:{s.start}:{s.end}" for s in row.base] == list(_spans(row.text or ""))
    revealed = {row.doc_id: {s.value for s in row.revealed} for row in found}
    assert revealed[90] == {"zorblatt"} and revealed[51] == {"zorblatt"} and revealed[200] == set()
    clean = {r.doc_id: r for r in personal_data.sanitised(docs).collect()}
    assert clean[13].text == "write to <email> or 10.0.0.256 or <ip> now" and clean[7].text is None and clean[13].label == "x"


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "short"), (1, ITEM)], "item_id long, text string")
    assert sorted(map(tuple, decontamination.benchmark_leaks(docs, items).collect())) == [(16, 1, 0), (17, 1, 1)]
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 2
    assert decontamination.without_leaks(docs, items.limit(0)).count() == len(ROWS)


def test_short_benchmark_items(spark):
    items = spark.createDataFrame([(1, "Who made  it?"), (2, "is it art"), (3, "光合作用是什么"), (4, " "), (1, "who made it? nobody knows, as the invented story says")], "item_id long, text string")
    leaked = [(1, "so: who\nmade it?Nobody"), (2, "Is it art"), (3, "请问光合作用是什么呢")]
    clean = [(4, "who made them?"), (5, "this is it, article one"), (6, "his it art"), (7, "is it arts"), (8, "is it at"), (9, ""), (10, None)]
    texts = spark.createDataFrame([*leaked, *clean, (11, "xwho made it? nobody knows, as the invented story says")], "doc_id long, text string")
    assert sorted(map(tuple, decontamination.benchmark_leaks(texts, items).collect())) == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (11, 1, 0)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(texts, items).collect()) == [i for i, _ in clean]


def test_edit_distance_of_a_stretch():
    item = decontamination.Item(1, "kitten on the mat")
    assert [item.distance(w) for w in ("a kitten on the mat!", "xx sitten on he mat", "", "kitten")] == [0, 2, 17, 11]


def test_packing(spark, docs):
    rows = packing.packed_documents(docs).collect()
    assert {r.doc_id for r in rows} == {i for i, _, _ in ROWS}
    by_sequence, pieces = {}, Counter((r.doc_id, r.piece) for r in rows)
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert pieces[(9, 0)] == 2 and len(by_sequence) == -(-sum(r.length for r in rows) // packing.CAPACITY)


def test_stages_keep_columns_and_take_empty_tables(spark, docs, small_dir):
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, small_dir)
            assert out.columns == table.columns or name == "packing"
            assert out.count() >= (table is docs)
    kept = corpus_pipeline.near_duplicates(spark, docs, small_dir).collect()
    assert Counter(r.doc_id for r in kept)[9] == 1 and {1, 2, 3} & {r.doc_id for r in kept} == {1}
