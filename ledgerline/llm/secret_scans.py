"""Secrets in every version of every text, each content scanned once per rule.

Texts are addressed by content: equal texts, whatever their path, are one *blob*, named by its SHA-256. A ledger,
kept as a Parquet table, records which rules have seen which blob and what they found. A scan looks up all blobs in
it and reads only those that miss a rule, and only with the missing rules. A rule is named with its version, so a
changed rule has seen nothing yet. In the end the findings of the current rules are joined back to all
paths whose text is the blob. The ledger holds places of secrets, never the secrets.

A scan first shuffles ids and digests only; a text is sent over the network if it is the one of its blob to be scanned.
Tasks that are repeated after a failure leave nothing behind: Spark adds their rows to the ledger once
the scan has ended.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_folder, stored
from ledgerline.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret. Raise ``version`` with every change, so that known texts are scanned again.

    ``hint`` is a pattern that every text with a match has; it is checked for many texts at once. Matches whose
    ``group`` (0: all of it) is shorter than ``least`` characters are dropped.
    """

    kind: str
    version: int
    pattern: str
    hint: str
    least: int = 1
    group: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"(?i)(password|passwd|secret|token|api_?key)['\x22]?\x20*[:=]",
        least=6,
        group=2,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16}", least=20),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}+", r"[0-9a-f]{24}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END (?:[A-Z]+ )?PRIVATE KEY-----)?", "PRIVATE KEY-----"),
    Rule("signed_token", 1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+", r"\.eyJ"),
    Rule("url_login", 1, r"://[^\s/:@]{1,100}+:[^\s/:@]{3,100}+@", "://[^@]*@"),
)
BASE = ("assign", "access", "hex")

FOUND = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SCANNED = pa.schema([("blob", pa.binary()), ("rules", pa.list_(pa.string())), ("found", FOUND)])
LEDGER = "blob binary, rules array<string>, found array<struct<rule:string,start:long,end:long>>"


def _scan(rules: Sequence[Rule]):
    compiled = [(rule, re.compile(rule.pattern)) for rule in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[bytes] = set()  # a path can have the same text several times
        for batch in batches:
            blobs = batch["blob"].to_pylist()
            new = [at for at, blob in enumerate(blobs) if blob not in done and not done.add(blob)]
            batch = batch.take(pa.array(new, pa.int64()))
            texts, missing = batch["text"], batch["missing"].to_pylist()
            found: list[list] = [[] for _ in missing]
            for rule, pattern in compiled:
                for at in pc.indices_nonzero(pc.match_substring_regex(texts, rule.hint)).to_pylist():
                    if rule.name in missing[at]:
                        for match in pattern.finditer(texts[at].as_py()):
                            if len(match[rule.group]) >= rule.least:
                                found[at].append({"rule": rule.name, "start": match.start(), "end": match.end()})
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["missing"], pa.array(found, FOUND)], schema=SCANNED)

    return run


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """(blob, rules, found) of all scans so far; no rows before the first one."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _blob(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256))


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(path, blob, found) for every row of ``versions`` (path, text; other columns are ignored), scanning only what is new.

    ``path`` may have any type and repeat, one row for each version. ``ledger`` is the folder of the ledger, which is
    made by the first scan and added to by each; one scan at a time may use it. ``found`` has the rule and place
    (code points, end exclusive) of every secret, by place. A null text counts as empty.
    """
    spark = versions.sparkSession
    # A row is known by a hash of its path, which also stands for a null one.
    rows = versions.select("path", F.xxhash64("path").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    named = stored(rows.select("path", "row", _blob("text").alias("blob")))
    names = F.array(*(F.lit(rule.name) for rule in rules))
    seen = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    blobs = named.groupBy("blob").agg(F.min("row").alias("row")).join(seen, "blob", "left")
    new = blobs.select("blob", "row", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("missing"))
    new = stored(new.filter(F.size("missing") > 0))
    # The list of new blobs is short next to their texts, so it is the side to hold in memory.
    texts = rows.select("row", "text", _blob("text").alias("blob")).join(new.hint("shuffle_hash"), ["blob", "row"])
    texts.select("blob", "missing", "text").mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(ledger)

    known = read_ledger(spark, ledger).select("blob", F.explode("found").alias("f")).filter(F.col("f.rule").isin([rule.name for rule in rules]))
    places = F.array_sort(F.collect_set(F.struct("f.start", "f.end", "f.rule")))
    found = known.groupBy("blob").agg(F.transform(places, lambda f: F.struct(f["rule"].alias("rule"), f["start"].alias("start"), f["end"].alias("end"))).alias("found"))
    none = F.array().cast("array<struct<rule:string,start:long,end:long>>")
    return named.join(found, "blob", "left").select("path", "blob", F.coalesce("found", none).alias("found"))


def _spans(found: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of the given kinds by start, then in the order of ``kinds``, joined by commas."""
    kind = lambda f: F.substring_index(f["rule"], "@", 1)
    place = lambda f: F.array_position(F.array(*map(F.lit, kinds)), kind(f))
    ordered = F.array_sort(F.transform(F.filter(found, lambda f: place(f) > 0), lambda f: F.struct(f["start"].alias("start"), place(f).alias("at"), f["end"].alias("end"), kind(f).alias("kind"))))
    return F.array_join(F.transform(ordered, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every row of the ``documents`` table, with a ledger of its own, so that every text is looked at."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(docs, shared_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("found", lambda f: F.startswith(f["rule"], F.lit(f"{kind}@")))).cast("long")
    return found.select(
        F.col("path").alias("doc_id"),
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(_spans(F.col("found"), BASE), 256).alias("base_sha256"),
        _spans(F.col("found"), [rule.kind for rule in RULES]).alias("spans"),
    )
