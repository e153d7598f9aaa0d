"""Exact round trips of archives and token files; held-out accuracy of the classifiers; URL rules on small graphs."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import languages, token_records, tokens, toxicity, url_rules, web_archives
from ledgerline.llm.files import read_file

# Made-up pages: equal ones, a short one, odd urls and a null id.
SHARED = "<html>" + "content " * 40 + "</html>"
PAGES = [(3, "http://a.example/1", SHARED), (1, "http://a.example/é 2\r\n", SHARED), (2, None, SHARED), (4, "x", "ab"), (5, "y", "ab"), (6, "z", None), (None, "n", "é" * 60), (7, "l", "z" * 3_000_000)]
TEXTS = [(5, "Hello  there,\n\n world"), (2, None), (9, "naïve café ,, a  b <|endoftext|>"), (None, "no id"), (7, "word " * 20_000), (7, ""), (1, " lead")]


def test_archives_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = web_archives.write_archives(pages, scratch_dir)
    got = {r.page_id: tuple(r)[1:] for r in web_archives.read_archives(index, scratch_dir).collect()}
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        kind = ("revisit", 1) if page_id in (2, 3) else ("response", None)
        assert got[page_id] == (len(data), hashlib.sha256(data).hexdigest(), *kind)
    for place in index.collect():
        fields, _, payload, _ = web_archives.parse_record(web_archives.read_record(scratch_dir, place.asDict()))
        assert fields["WARC-Record-ID"] == place.record_id
        if place.record_id == web_archives.record_id(7):
            assert payload == b"z" * 3_000_000
    assert web_archives.write_archives(pages.limit(0), scratch_dir).isEmpty()


@pytest.mark.parametrize("name", [token_records.TOKENIZER, "word_bpe_49k.json"])
def test_encoder_equals_whole_texts(name):
    encoder = tokens.Encoder(tokens.tokenizer_json(name))
    # Every Latin letter alone and in one word, line ends in a row, and letters with marks of their own.
    more = [" ".join(tokens.LATIN), "".join(tokens.LATIN), "End.\nNext.\n\nThen.\n\n\nmore.\n x", "e\u0301t\u00e9 \u0130stanbul it's"]
    texts = [t or "" for _, t in TEXTS] + more
    ids, starts = encoder.encode(pa.array([t for _, t in TEXTS] + more))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip_and_notice_damage(spark, scratch_dir):
    files = token_records.write_tokens(spark.createDataFrame(TEXTS, "doc_id long, text string"), scratch_dir)
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in token_records.read_tokens(files, scratch_dir).collect())
    assert [doc for _, doc, _ in got] == [None, 1, 2, 5, 7, 7, 9]
    assert all(a[0] + a[2] == b[0] for a, b in zip(got, got[1:])) and got[2][2] == 1
    damaged = bytearray(token_records.framed(b"12345678ids"))
    damaged[-6] ^= 1
    with open(os.path.join(scratch_dir, "damaged"), "wb") as out:
        out.write(damaged)
    with read_file(scratch_dir, "damaged") as file, pytest.raises(ValueError):
        token_records.read_record(file)


def test_languages_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).select("doc_id", "lang").dropna()
    judged = languages.document_languages(spark, medium_dir).filter("held_out").join(docs, "doc_id").toPandas()
    assert (judged.lang == judged.lang_pred).mean() > 0.93
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "wort")], "doc_id long, text string")
    assert [r.lang_pred for r in languages.identify(odd, {"de": b"wort und wort"}).orderBy("doc_id").collect()] == ["und", "und", "de"]
    assert {r.lang_pred for r in languages.identify(odd, {}).collect()} == {"und"}
    clashing = odd.selectExpr("*", "'old' lang_pred", "'old' score")
    assert {r.score for r in languages.identify(clashing, {}).collect()} == {0.0}


def test_language_sample_takes_copies_once(spark):
    texts = [f"made-up text number {i}" for i in range(languages.EXCERPTS + 20) for _ in range(3)]
    learned = languages.learn(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"))
    lines = learned["en"].decode().split("\n")
    assert len(lines) == len(set(lines)) == languages.EXCERPTS


def test_toxicity_on_held_out_texts(spark):
    # Made-up labels: a text is toxic when it holds one of two made-up insults.
    rows = [(" ".join(f"w{i * k % 401}" for k in range(1, 40)) + (" Grobnik!" if i % 7 == 0 else " plimf" if i % 11 == 0 else ""), int(i % 7 == 0 or i % 11 == 0)) for i in range(3000)]
    learned = spark.createDataFrame(rows[:2400] + [(None, 0), ("", 0), ("w1", None)], "text string, label int")
    others = spark.createDataFrame([*rows[2400:], (None, 0), ("", 0)], "text string, label int")
    judged = toxicity.score(others, toxicity.learn(learned)).collect()
    right = [(r.score >= toxicity.TOXIC_FROM) == bool(r.label) for r in judged]
    assert len(right) == 602 and sum(right) > 0.95 * len(right)
    clashing = others.limit(5).selectExpr("text", "'old' score")
    assert toxicity.score(clashing, toxicity.learn(learned.limit(0))).dtypes == [("score", "double")]


def test_url_rules_hold_for_aliases(spark):
    rules = [url_rules.Rule("net/", "block"), url_rules.Rule("ok.net/en/", "allow")]
    links = [("http://a.com/1", "http://b.com/1"), ("http://b.com/1", "http://c.net/x"), ("http://d.com/", "http://e.net/"), ("http://d.com/", "http://ok.net/en/p"), (None, "http://c.net/x")]
    urls = {"http://a.com/1": "block", "http://b.com/1": "block", "http://D.com/": "allow", "http://d.com/": "allow", "HTTP://X.Ok.NET/en/q?z": "allow", "http://ok.net": "allow", "http://ok.net/de": "block", "no scheme": "allow", None: "allow"}
    frame = spark.createDataFrame([(u, 1) for u in urls], "url string, host int")
    judged = url_rules.judge_urls(frame, spark.createDataFrame(links, "src string, dst string"), rules).collect()
    assert {r.url: r.verdict for r in judged} == urls
    assert {r.url: r.host for r in judged}["HTTP://X.Ok.NET/en/q?z"] == "x.ok.net"
    pages = spark.createDataFrame([("u", '<link href="http://c.com/" rel=canonical><meta http-equiv="Refresh" content="0; url=http://r.com/">'), ("v", None)], "url string, html string")
    assert {r.dst for r in url_rules.canonical_links(pages).collect()} == {"http://c.com/", "http://r.com/"}
