"""Host-level quality rules.

A document fails by itself when it has fewer than ten words or when over 20 % of its
words lie in five-word windows that occur twice or more in it. Hosts that mostly
publish such documents are not worth crawling, so the failures are counted per
host, and a host's rate is shrunk towards the rates of all hosts: a Beta
distribution is fitted to the hosts by the method of moments, and the host's
documents update it. A host with three documents therefore needs far more
failures to be rejected than one with a million. The verdict of a host applies to all
of its documents.

Everything is built-in Spark functions. The per-document counts come from one
pass over the texts; hosts are counted with partial aggregates, so one host with a third
of all documents costs no more than many small ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import stored
from ledgerline.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# A host is rejected when its shrunken failure rate is above this share.
MOST_FAILED_SHARE = 0.5
LEAST_PRIOR = 5.0  # documents that the prior counts for at least

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, SPACES, "") != "")
    return _with(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice.

    Windows are hashed and sorted together with their positions, so equal ones become
    neighbours. The positions of repeated windows, in text order, then cover five
    words each, less their overlap with the window before.
    """
    last = F.size(words) - WINDOW_WORDS
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = _with(
        hashes,
        lambda h: F.when(
            last >= 1, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW_WORDS))))
        ),
    )

    def covered(hashed: Column) -> Column:
        placed = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(p: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(p, i)["h"] == F.get(p, j)["h"], F.lit(False))
            return F.sort_array(
                F.transform(F.filter(F.transform(p, lambda x, i: F.struct(x["i"].alias("i"), (same(i, i - 1) | same(i, i + 1)).alias("r"))), lambda x: x["r"]), lambda x: x["i"])
            )

        start = F.struct(F.lit(-WINDOW_WORDS).alias("at"), F.lit(0).alias("n"))
        return F.aggregate(
            _with(placed, positions),
            start,
            lambda acc, i: F.struct(i.alias("at"), (acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["at"])).alias("n")),
            lambda acc: acc["n"],
        )

    repeats = lambda hashed: F.when(F.size(F.array_distinct(hashed)) < F.size(hashed), covered(hashed))
    return F.coalesce(_with(windows, repeats), F.lit(0))


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` and ``base_failed``; a null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    measured = _with(
        _words(whole),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, word: n + F.length(word)).alias("word_chars"),
            F.length(F.regexp_replace(whole, SYMBOLS, "")).cast("long").alias("n_symbols"),
            _duplicate_lines(whole).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    counted = docs.withColumn("_measured", measured)
    counted = counted.withColumns({name: F.col("_measured")[name] for name in COUNTS}).drop("_measured")
    too_repetitive = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | too_repetitive)


def host_verdicts(judged: DataFrame, host: str, failed: str = "base_failed") -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, host_kept) per host; documents without a host form none.

    The prior is Beta(m s, (1 - m) s) with the hosts' mean rate m. Its strength s follows from how alike the
    documents of one host are: the share of pairs of its documents that both fail is m^2 if hosts don't differ, and
    is free of the chance by which small hosts vary. Where hosts don't differ, or none has two documents, the prior weighs as
    much as the average host, and never less than ``LEAST_PRIOR`` documents.
    """
    hosts = judged.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col(failed)).alias("n_failed")
    )
    rate, several = F.col("n_failed") / F.col("n_docs"), F.col("n_docs") > 1
    both = F.when(several, rate * (F.col("n_failed") - 1) / (F.col("n_docs") - 1))
    prior = hosts.agg(F.avg(rate).alias("_mean"), F.avg(F.when(several, rate)).alias("_known"), F.avg(both).alias("_both"), F.avg("n_docs").alias("_size"))
    alike = F.try_divide(F.col("_both") - F.col("_known") ** 2, F.col("_known") * (1 - F.col("_known")))
    strength = F.greatest(F.coalesce(F.when(alike > 0, 1 / alike - 1), "_size"), F.lit(LEAST_PRIOR))
    shrunk = hosts.join(F.broadcast(prior)).withColumn("_strength", strength)
    shrunk = shrunk.withColumn(
        "failure_rate", (F.col("n_failed") + F.col("_mean") * F.col("_strength")) / (F.col("n_docs") + F.col("_strength"))
    )
    return shrunk.select(
        "host", "n_docs", "n_failed", "failure_rate", (F.col("failure_rate") <= MOST_FAILED_SHARE).alias("host_kept")
    )


def judge(counted: DataFrame, host: str) -> DataFrame:
    """``counted`` (see :func:`with_text_counts`) with the verdict of each row's host and ``kept``.

    A row is kept unless it failed by itself or its host is rejected. Rows without a host
    are judged by their own text only. ``counted`` is read twice, so store it first. Its own columns
    named ``failure_rate``, ``host_kept`` or ``kept`` are replaced.
    """
    verdicts = host_verdicts(counted, host).select(F.col("host").alias("_host"), "failure_rate", "host_kept")
    judged = counted.drop("failure_rate", "host_kept").join(verdicts, F.col(host) == F.col("_host"), "left").drop("_host")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts, own verdict and final verdict of every row of the ``documents`` table; hosts are its sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    judged = judge(stored(with_text_counts(docs).drop("text")), "source")
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "source", "failure_rate")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, source and any other columns) that pass, unchanged.

    Texts are neither stored nor sent to other tasks: they are looked at once to judge the hosts, and once more to
    drop documents that fail by themselves.
    """
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    counted = with_text_counts(packed, "row.text")
    rejected = stored(host_verdicts(counted.select(F.col("row.source").alias("source"), "base_failed"), "source").filter("not host_kept").select("host"))
    return counted.filter("not base_failed").join(rejected, F.col("row.source") == F.col("host"), "left_anti").select("row.*")
