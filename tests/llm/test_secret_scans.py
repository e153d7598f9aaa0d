"""The secret scanner and its ledger. All credentials are made up for the tests."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from ledgerline.llm import secret_scans
from ledgerline.llm.secret_scans import RULES

HEX = "0123456789abcdef" * 2
VERSIONS = [
    ("a.txt", f'é PASSWORD = "hunter2hunter2" and {HEX} then'), ("b.txt", f'é PASSWORD = "hunter2hunter2" and {HEX} then'),
    ("a.txt", "token: short, api_key=\"abc\", secret:=abcdef"), ("c", None), ("c", ""), (None, "AKIA" + "Q" * 16 + " AKIASHORT"),
    ("d", "paſsword=abcdefgh and toKen=abcdefgh"), ("e", "f" * 1_000_000), ("e", "f" * 1_000_000), ("g", "password" + " " * 100_000 + "x"),
    ("h", "see https://jo:pa55word@db.example.org/x"), ("i", "0" * 23 + " " + "ab" * 12), ("j", "secret='a' secret=\"bcdefg\""),
]
PLAIN = {  # rule by rule as plainly as possible; a match shorter than the number is dropped
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def _plain(text):
    for kind, (pattern, group, least) in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            if len(m[group]) >= least:
                yield f"{kind}@1", m.start(), m.end()


def test_every_path_gets_the_secrets_of_its_text(spark, scratch_dir):
    versions = spark.createDataFrame(VERSIONS, "path string, text string").selectExpr("*", "1 as blob", "2 as `row`", "3 as found")
    rows = secret_scans.scan_versions(versions, os.path.join(scratch_dir, "ledger"), RULES[:3]).collect()
    got = sorted((r.path or "", sorted(map(tuple, r.found))) for r in rows)
    assert got == sorted((path or "", sorted(_plain(text))) for path, text in VERSIONS)
    more = secret_scans.scan_versions(versions, os.path.join(scratch_dir, "ledger"), RULES)
    assert {f.rule for r in more.collect() for f in r.found if r.path == "h"} == {"url_login@1"}


def test_only_unseen_texts_and_rules_are_scanned(spark, scratch_dir):
    ledger = os.path.join(scratch_dir, "ledger")
    first, second = (spark.createDataFrame(rows, "path string, text string") for rows in (VERSIONS[:5], VERSIONS))
    scans = lambda: {tuple(sorted(r.rules)): r["count"] for r in secret_scans.read_ledger(spark, ledger).groupBy("rules").count().collect()}
    old = tuple(sorted(rule.name for rule in RULES[:3]))
    secret_scans.scan_versions(first, ledger, RULES[:3]).collect()
    assert scans() == {old: 3}
    secret_scans.scan_versions(second, ledger, RULES[:3]).collect()
    different = len({text or "" for _, text in VERSIONS})
    assert scans() == {old: different}
    changed = RULES[0]._replace(version=2, least=3)
    found = secret_scans.scan_versions(second, ledger, [changed, *RULES[1:3]])
    assert scans()[("assign@2",)] == different
    assert {f.rule for r in found.collect() for f in r.found} == {"assign@2", "access@1", "hex@1"}
    assert found.select(F.sum(F.size("found"))).first()[0] > 0


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], "path string, text string")
    assert secret_scans.scan_versions(none, os.path.join(scratch_dir, "ledger")).isEmpty()
