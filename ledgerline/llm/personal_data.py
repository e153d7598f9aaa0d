"""Finding and removing personal data, and the words that give it away.

**Entities.** E-mail addresses, IPv4 addresses, payment card numbers (16 to 19 digits that
pass the Luhn check) and international phone numbers are found by pattern, leftmost
first and without overlap within a kind. Matches that fail their check are dropped.

**Revealing terms.** Removing an address does not help when a nickname that only ever
stands beside it stays in the text. For every entity, the words near its mentions
are counted over the whole corpus. A term t reveals an entity e when

- it stands near e in at least ``LEAST_CONTEXTS`` different contexts,
- at least ``LEAST_SHARE`` of all texts with t mention e, and
- seeing t makes e at least 2 ** ``LEAST_BITS`` times as likely as in a random text.

Such terms are treated like the entity itself wherever they occur.

Everything is built-in Spark functions. Counts cover all texts, equal texts
once. Only words near entities are paired with them, so one very long text or an address
in every footer does not multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import stored
from ledgerline.sources.tables import read_table

# Patterns by kind. Possessive repeats and the look-behinds keep the time linear in the
# text's length; they match the same as plain repeats. Shorter and longer runs of digits can't be cards,
# and a long table of numbers has many, so the pattern itself leaves them out.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
REPLACEMENTS = {kind: f"<{kind}>" for kind in (*PATTERNS, TERM)}

LEAST_CONTEXTS = 5
LEAST_SHARE = 0.5
LEAST_BITS = 6.0
CONTEXT_WORDS = 8  # words on each side of an entity that count as near

WORD = r"\p{L}{3,}"
SPAN = "array<struct<kind:string,start:int,end:int,value:string,near:array<string>>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _near(before: Column, after: Column) -> Column:
    """Words next to a match: the last ones of the text before it and the first ones after it."""
    left, right = F.regexp_extract_all(before, F.lit(WORD), 0), F.regexp_extract_all(after, F.lit(WORD), 0)
    return F.concat(F.slice(F.reverse(left), 1, CONTEXT_WORDS), F.slice(right, 1, CONTEXT_WORDS))


def _matches(text: Column, pattern: Column, kind: str, near: bool) -> Column:
    """All matches with their code-point offsets, from the lengths of the matches and of the text between them."""

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)

        def step(acc: Column, pair: Column) -> Column:
            start = acc["at"] + F.length(pair["gap"])
            end = start + F.length(pair["found"])
            words = _near(pair["gap"], pair["next"]) if near else F.array().cast("array<string>")
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["found"].alias("value"), words.alias("near"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span).cast(SPAN)).alias("spans"))

        def walk(gap: Column) -> Column:
            zipped = F.transform(found, lambda f, i: F.struct(f.alias("found"), gap[i].alias("gap"), gap[i + 1].alias("next")))
            none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
            return F.aggregate(zipped, none, step, lambda acc: acc["spans"])

        return F.transform(F.array(gaps), walk)[0]

    some = lambda found: F.when(F.size(found) > 0, place(found)).otherwise(F.array().cast(SPAN))
    return F.transform(F.array(F.regexp_extract_all(text, pattern, 0)), some)[0]


def entities(text: Column, near: bool = False) -> Column:
    """Checked matches of every kind, kinds in the order of ``PATTERNS``, each from left to right.

    ``near`` also fills in the words around each match.
    """
    checked = lambda kind: F.filter(_matches(text, F.lit(PATTERNS[kind]), kind, near), lambda span: _passes(kind, span["value"]))
    return F.concat(*map(checked, PATTERNS))


def revealing_terms(texts: DataFrame) -> DataFrame:
    """(key, terms): the revealing terms in each text of ``texts`` (text, key), for texts that have any."""
    mentions = texts.select("key", F.explode(entities(F.col("text"), near=True)).alias("e"))
    mentions = stored(mentions.select("key", F.xxhash64("e.kind", "e.value").alias("entity"), F.array_distinct("e.near").alias("near")))
    near = mentions.select("key", "entity", F.xxhash64("near").alias("context"), F.explode("near").alias("term"))
    joint = near.groupBy("entity", "term").agg(
        F.count_distinct("context").alias("contexts"), F.count_distinct("key").alias("both")
    )
    # Texts with the term near any entity are at most all texts with it, so this drops no revealing
    # term, but it drops common words before the whole corpus is searched for them.
    near_any = near.groupBy("term").agg(F.count_distinct("key").alias("near_any"))
    joint = joint.filter(F.col("contexts") >= LEAST_CONTEXTS).join(near_any, "term")
    joint = stored(joint.filter(F.col("both") >= LEAST_SHARE * F.col("near_any")).drop("near_any"))
    candidates = stored(joint.select("term").distinct())

    words = texts.select("key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), 0))).alias("term"))
    uses = stored(words.join(candidates, "term", "left_semi").distinct())
    with_term = uses.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    with_entity = mentions.groupBy("entity").agg(F.count_distinct("key").alias("with_entity"))
    total = texts.agg(F.count(F.lit(1)).alias("total"))
    share = F.col("both") / F.col("with_term")
    bits = F.log2(share * F.col("total") / F.col("with_entity"))
    revealing = joint.join(with_term, "term").join(with_entity, "entity").join(F.broadcast(total))
    revealing = revealing.filter((share >= LEAST_SHARE) & (bits >= LEAST_BITS)).select("term").distinct()
    return stored(uses.join(revealing, "term", "left_semi").groupBy("key").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` (entity spans) and ``revealed`` (spans of revealing terms); a null text has neither.

    Spans are structs with ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``value``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumn("_key", F.xxhash64(whole))
    terms = revealing_terms(docs.select(whole.alias("text"), F.xxhash64(whole).alias("key")))
    joined = keyed.join(terms.withColumnsRenamed({"key": "_key", "terms": "_terms"}), "_key", "left")
    alone = lambda term: F.concat(F.lit(r"(?<!\p{L})"), term, F.lit(r"(?!\p{L})"))
    spans = F.flatten(F.transform("_terms", lambda term: _matches(whole, alone(term), TERM, near=False)))
    ordered = F.coalesce(F.array_sort(spans), F.array().cast(SPAN))
    return joined.withColumns({"base": entities(whole), "revealed": ordered}).drop("_key", "_terms")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data and revealing terms for every row of the ``documents`` table."""
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    found = found.select("doc_id", "base", "revealed")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.concat("base", "revealed")).alias("spans"),
    )


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind; other columns stay as they are.

    Where spans overlap, the one that starts first, then the longer one, is replaced, and what it covers goes with it.
    """
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    found = with_personal_data(packed, "row.text")
    text = F.col("row.text")
    place = F.transform(F.concat("base", "revealed"), lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind")))

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        piece = F.concat(acc["out"], text.substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(acc["at"], -s["end"]).alias("at"), F.when(fresh, piece).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda acc: F.concat(acc["out"], text.substr(acc["at"] + 1, F.length(text)))
    clean = F.when(F.size("base") + F.size("revealed") > 0, F.aggregate(F.sort_array(place), start, step, rest)).otherwise(text)
    columns = [(clean if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns]
    return found.select(*columns)
