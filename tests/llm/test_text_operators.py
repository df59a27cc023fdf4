"""Text operators against brute force, exact round trips and held-out accuracy, on small and odd rows."""

from __future__ import annotations

import os
import re
from array import array
from hashlib import sha256
from itertools import product
from pathlib import Path
from zlib import crc32

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from scalework.llm import (byte_bpe, decontamination, fingerprints, main_text, near_duplicates, pseudonyms, secrets, token_counts,
                           token_files, toxicity)
from scalework.session import run_dir

# All texts, names and credentials here are made up for the tests.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog and runs far away today"), (2, "The quick brown fox jumps over the lazy dog and runs far away today"),
    (3, None), (4, ""), (5, " \n\t "), (None, "It's DÉJÀ vu, 日本語 👍🏽 <|endoftext|> ½!"), (7, "a" * 5000 + " " + "ab " * 3000),
    (8, "no  double\n \nspaces\x85here　"), (9, "x"), (9, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, 1, "s") for i, t in TEXTS], "doc_id long, text string, n_tokens int, id string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def tokenizer_text(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def test_token_counts_equal_the_library(docs):
    definition = tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    n = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    want = sorted([(i, len((t or "").encode()), n(t), n(t) > 100) for i, t in TEXTS], key=str)
    assert rows(token_counts.count_tokens(docs, definition, 100)) == want
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(docs):
    lines = tokenizer_text("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(lines), special_tokens={})
    encoded = byte_bpe.encode(docs, lines)
    ids = {i: library.encode_ordinary(t or "") for i, t in TEXTS}
    assert {r["doc_id"]: array("I", r["ids"]).tolist() for r in encoded.collect()} == ids
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_bpe.decode(encoded, lines).collect()} == {i: t or "" for i, t in TEXTS}


def test_merging_many_pieces_equals_merging_each():
    # "abc" has a lower rank than "ab", so merging "ab" can bring a pair to the front of the queue again.
    ranks = {bytes([i]): i for i in range(256)} | {t: 256 + i for i, t in enumerate([b"bc", b"abc", b"ab", b"aa", b"aaaa", b"cab", b"abcab"])}
    pieces = [bytes(p) for n in range(7) for p in product(b"abc", repeat=n)] + [b"aaaaaaaaa", b"\x00\xff"]
    assert [array("I", ids).tolist() for ids in byte_bpe.MergeTable(ranks).merge(pieces).to_bytes()] == [byte_bpe.merge(p, ranks) if p else [] for p in pieces]


def test_token_files_round_trip_and_look_up(spark, docs):
    definition, folder = tokenizer_text("word_bpe_49k.json"), run_dir(spark, "test_token_files")
    library = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, definition, folder)
    want, start = [], 0
    for i, t in sorted(TEXTS, key=lambda x: -1 if x[0] is None else x[0]):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), crc32(array("I", ids).tobytes())))
        start += len(ids)
    assert rows(token_files.read_documents(spark, folder)) == sorted(want, key=str)
    assert [(r[0], r[2]) for r in rows(token_files.look_up(spark, folder, [9, 1, 77]))] == [(1, 15), (9, 2), (9, 2)]  # 14 words and the end id


def test_minimal_perfect_hash_is_a_bijection():
    import numpy as np

    for n in (1, 2, 3, 50, 3000):
        keys = np.random.default_rng(n).choice(10**12, n, replace=False)
        seeds, slots = token_files.build_hash(keys)
        assert (slots[token_files.find_slots(keys, seeds, n)] == np.arange(n)).all()


def test_benchmark_overlaps_and_removal(spark, docs):
    items = [("b", "Brown fox, jumps OVER the lazy dog and runs far away"), ("a", "brown fox jumps over the lazy dog and runs far away today"),
             ("short", "X"), ("none", "?!"), (None, "quick brown"), ("b", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = {1: (14, 13, ["a", "b"]), 3: (0, 0, []), 9: (1, 1, ["short"])}
    for block_chars in (10**6, 40):  # in one block, and in several
        found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.find_overlaps(docs, benchmark, block_chars=block_chars).collect()}
        assert {i: found[i] for i in want} == want and len(found) == len({i for i, _ in TEXTS})
        clean = decontamination.remove_overlaps(docs, benchmark, block_chars=block_chars)
        assert clean.columns == docs.columns
        assert {r["doc_id"]: r["text"] for r in clean.collect()} | {1: "The ", 2: "The ", 9: ""} == dict(TEXTS) | {1: "The ", 2: "The ", 9: ""}
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_removal_by_blocks_equals_removal_at_once(spark):
    words = [f"w{i}" for i in range(60)]
    # Overlapping items, and a text in which a cut brings another item's words together.
    items = [(str(i), " ".join(words[i : i + 14])) for i in range(0, 45, 5)]
    texts = [(1, "start " + " ".join(words) + " end"), (2, " ".join([*words[:6], *words[20:34], *words[6:14]]) + "."), (3, None), (3, "clean"), (None, " ".join(words[:9]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("row", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    once = rows(decontamination.remove_overlaps(docs, benchmark))
    assert once == sorted([(1, f"start  {' '.join(words[54:])} end", 1), (2, ".", 1), (3, None, 1), (3, "clean", 1), (None, texts[4][1], 1)], key=str)
    assert rows(decontamination.remove_overlaps(docs, benchmark, block_chars=100)) == once
    wide = lambda size: rows(decontamination.find_overlaps(docs, benchmark, block_chars=size).select("doc_id", "n_words", "n_hit", "items"))
    assert wide(60) == wide(10**6)


def test_components_equal_brute_force(spark, docs):
    import random

    rnd = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    made = [(100 + i, " ".join(base[: 150 - rnd.randrange(45)] + [f"n{i}_{j}" for j in range(rnd.randrange(12))])) for i in range(120)]
    texts = TEXTS + made
    table = spark.createDataFrame(texts, "doc_id long, text string")
    sets = {}
    for i, t in texts:
        words = (t or "").lower().encode().split()
        n = min(4, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    root = {i: i for i in sets if i is not None}
    for _ in range(20):
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(table, 4).filter("doc_id is not null").collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in root}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_corpus_keeps_one_copy_whatever_the_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    table = spark.createDataFrame([(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (3, None)], "doc_id long, text string")
    assert rows(corpus_pipeline.keep_one_copy(spark, table, "")) == sorted([(1, a), (2, b), (None, c), (3, None)], key=str)


def test_secrets_equal_plain_search(spark, docs):
    texts = [(1, "😀 token = \"abcdefgh\" SECRET:short PassWord='x1y2z3w4'"), (2, "secret=token : abcdefg"), (None, "AKIAAKIA" + "Z" * 16 + " " + "0f" * 12),
             (4, None), (5, ""), (6, "api_key=abc " * 30)]
    assign = re.compile(secrets.RULES[0].pattern, re.I | re.A)
    want = {i: [("assign", m.start(), m.end()) for m in assign.finditer(t or "") if len(m[2]) >= 6] for i, t in texts}
    want[None] = [("access", 0, 24), ("hex", 25, 49)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found.collect()} == want
    # The long run of "a" counts as hexadecimal digits.
    spans = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs).select("doc_id", secrets.listed(F.col("secrets")).alias("spans")).collect()}
    assert spans == {i: "hex:0:5000" if i == 7 else "" for i, _ in TEXTS}


def test_thousands_of_secrets_in_one_text(spark):
    # Made-up keys, with characters of several bytes between them.
    text = "".join(f"ü{'x' * (i % 7)} api_key=abc{i:05d}, " for i in range(50_000))
    want = [(m.start(), m.end()) for m in re.finditer(r"api_key=abc\d{5}", text)]
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert [(s["start"], s["end"]) for s in found.first()["secrets"]] == want


def test_pseudonyms_keep_format_and_links(spark, docs):
    text = "mail ann.b42@mail.example.com, +1 (586) 555-8430, 10.2.3.255, 4018709761430345, 1980-02-29; not 4018709761430346 or 2001-02-30"
    table = spark.createDataFrame([(1, text), (2, text + "!"), (3, None), (4, "")], "doc_id long, text string")
    a, b, none, empty = [r["text"] for r in pseudonyms.pseudonymise(table, "key").orderBy("doc_id").collect()]
    assert b == a + "!" and none is None and empty == ""
    for value in ("ann.b42", "586", "10.2.3.255", "4018709761430345", "1980-02-29"):
        assert value not in a
    assert re.fullmatch(r"mail [a-z]{3}\.[a-z]\d\d@mail\.example\.com, \+1 \(\d{3}\) \d{3}-\d{4}, (\d+\.){3}\d+, \d{16}, \d{4}-\d\d-\d\d; not 4018709761430346 or 2001-02-30", a)
    assert rows(pseudonyms.pseudonymise(docs, "key")) == rows(docs)
    every = spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "test").alias("d"))
    assert every.distinct().count() == 1000


def test_pseudonyms_of_dates_and_phones_in_other_notations(spark):
    # All numbers and dates are made up for the test.
    values = ["31.12.1980", "12/31/1980", "1980/12/31", "31-12-1980", "31. 12. 1980", "12/31/80", "31.12.80", "1980-12-31", "2095-12-31",
              "+49 30 1234567", "+33 6 12 34 56 78", "06 12 34 56 78", "+44 (0)20 7946 0958", "020 7946 0958", "030 1234567", "0049 30 1234567", "+49301234567", "(586) 555-8430"]
    kept = ["31.02.1980", "13/13/1980", "1.2.10", "1.2.3.1980", "2001-02-30"]
    table = spark.createDataFrame([(v, f"on {v}, then") for v in values + kept], "value string, text string")
    new = {r["value"]: r["text"][3:-6] for r in pseudonyms.pseudonymise(table, "key").collect()}
    assert {v: new[v] for v in kept} == {v: v for v in kept}
    assert all(new[v] != v and re.sub(r"\d", "0", new[v]) == re.sub(r"\d", "0", v) for v in values)
    year, month, day = new["1980-12-31"].split("-")
    assert [new[v] for v in values[:7]] == [f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{year}/{month}/{day}", f"{day}-{month}-{year}",
                                            f"{day}. {month}. {year}", f"{month}/{day}/{year[2:]}", f"{day}.{month}.{year[2:]}"]
    digits = lambda v: re.sub(r"\D", "", new[v])
    assert digits("+49 30 1234567")[2:] == digits("030 1234567")[1:] == digits("0049 30 1234567")[4:] == digits("+49301234567")[2:]
    assert digits("+33 6 12 34 56 78") == "33" + digits("06 12 34 56 78")[1:]
    # Every day of some years in both orders: no two dates share a pseudonym.
    days = spark.sql("select explode(sequence(date'1979-01-01', date'1982-12-31')) as day")
    both = days.select(F.date_format("day", "dd/MM/yyyy").alias("text")).union(days.select(F.date_format("day", "MM/dd/yyyy"))).distinct()
    assert pseudonyms.pseudonymise(both, "key").distinct().count() == both.count()


def test_fingerprints_hold_after_edits(spark, data_root):
    sample = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    found = fingerprints.edit_check(sample).collect()
    texts = sorted(((r["doc_id"], r["text"] or "") for r in sample.collect()), reverse=True)
    digests = {}
    for k, (i, text) in enumerate(texts):
        n = len(text) // 3
        digests[i] = sha256((text[: len(text) - n] + texts[(k + 1) % len(texts)][1][:n]).encode()).hexdigest()
    assert {r["doc_id"]: r["edited_sha256"] for r in found} == digests
    assert sum(r["near_edited"] > r["near_next"] for r in found) > 0.95 * len(found)
    by_text = {}
    assert all(by_text.setdefault(dict(texts)[r["doc_id"]], r["fingerprint"]) == r["fingerprint"] for r in found)


def test_fingerprints_of_repeated_and_missing_ids(spark):
    texts = [(5, "five five five"), (3, "a b c"), (3, "d e f"), (3, "d e f"), (None, "last one"), (None, None), (1, "")]
    found = fingerprints.edit_check(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted([(r["doc_id"], r["n_chars"]) for r in found], key=str) == sorted([(i, len(t or "")) for i, t in texts], key=str)


def test_any_change_of_terms_changes_the_fingerprint_of_a_long_text(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words)] + [" ".join(words[:i] + words[i + 1 :]) for i in range(0, 3000, 100)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    known = fingerprints.lexicon(table, 0.0, 1.0)
    marked = fingerprints.with_fingerprint(table, known)
    assert marked.select("fingerprint").distinct().count() == len(texts)
    near = marked.filter("doc_id > 0").crossJoin(marked.filter("doc_id = 0").select(F.col("fingerprint").alias("first")))
    assert all(0.9 < r[0] < 1 for r in near.select(fingerprints.likeness(F.col("fingerprint"), F.col("first"))).collect())


def test_fingerprints_of_texts_without_lexicon_terms(spark):
    table = spark.createDataFrame([(1, "the zebra"), (2, "a quokka"), (3, "Zebra, the."), (4, ""), (5, "..."), (6, None)], "doc_id long, text string")
    found = dict(fingerprints.with_fingerprint(table, fingerprints.lexicon(table.limit(0))).select("doc_id", "fingerprint").collect())
    assert found[1] == found[3] and found[4] == found[5] == found[6] and len(set(found.values())) == 3
    pair = spark.createDataFrame([(found[1], found[2]), (found[1], found[3]), (found[1], found[4])], "a string, b string")
    assert [r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [0.0, 1.0, 0.0]


def test_toxicity_on_held_out_texts(spark, data_root, docs):
    table, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.col("doc_id"), F.lit(4)) == 0
    labelled = toxicity.training_rows(table, labels.filter(~held_out))
    scored = toxicity.score(table.filter(held_out), labelled).join(labels, "doc_id").collect()
    toxic = [r["score"] >= 0.3 for r in scored if r["toxic"]]
    clean = [r["score"] >= 0.3 for r in scored if not r["toxic"]]
    assert sum(toxic) > 0.85 * len(toxic) and sum(clean) < 0.03 * len(clean)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(docs, labelled).collect())
    assert {r["score"] for r in toxicity.score(docs, labelled.limit(0)).collect()} == {0.0}


def test_corpus_drops_all_that_counts_as_toxic(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(toxicity, "training_rows", lambda *_: None)
    monkeypatch.setattr(toxicity, "score", lambda rows, _, name: rows.select(name, F.col("text").cast("double").alias("score")))
    table = spark.createDataFrame([(1, "0.29"), (2, "0.3"), (3, "0.49"), (4, "0.5")], "doc_id long, text string")
    assert rows(corpus_pipeline.drop_toxic(spark, table, "")) == [(1, "0.29")]


def test_main_text_without_boilerplate(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp;  title</h1><p>First <b>bold</b>
    text.<br>More</p><p>x</p><div class="comments"><p>I disagree</p></div></article><aside>Also read</aside>
    <script>var a = "</p>" && 1 < 2;</script><form>Search</form><footer>2024</footer></body></html>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (None, "<p>" * 3), (5, "<article>open &lt;b&gt;")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract(pages).collect()}
    assert found == {1: "A & title\nFirst bold text. More\nx", 2: "", 3: "", None: "", 5: "open <b>"}


def test_main_text_keeps_short_blocks_after_links(spark):
    pages = {
        "<article><p><a href=a>See the first part of this story</a></p><h2>Second part</h2><p>It goes on from there for a while.</p></article>":
            "See the first part of this story\nSecond part\nIt goes on from there for a while.",
        "<article><ul><li><a href=a>One source</a></li><li>No source</li><li><a href=b>Other source</a></li></ul></article>": "One source\nNo source\nOther source",
        "<article><p>Before it.</p><button>Play<p>After a button without an end.</p></article>": "Before it.\nPlay\nAfter a button without an end.",
        "<article><p>Before it.</p><button>Play</button><p>After it.</p></article>": "Before it.\nAfter it.",
    }
    table = spark.createDataFrame([(h,) for h in pages], "html string").withColumn("page_id", F.col("html"))
    assert {r["page_id"]: r["text"] for r in main_text.extract(table).collect()} == pages


def test_main_text_on_common_layouts(spark):
    text = "A long enough first paragraph of the main text, which any reader of this page has come for."
    more = "Its second paragraph tells a little more about the same thing and then comes to an end."
    body, aside = f"<p>{text}</p><p>{more}</p>", '<div class="sidebar"><p>Also read our other pages</p></div>'
    pages = [
        f'<div class="content-sidebar-wrap"><main>{body}</main>{aside}</div>',
        f'<div class="page has-sidebar"><article>{body}</article>{aside}</div>',
        f'<div class="page has-sidebar"><div>{body}</div>{aside}</div>',
        f'<div class="social"><article class="post category-social">{body}</article></div>',
        f'<form id="page"><nav><a href="/">Home</a></nav><div class="content">{body}</div>{aside}</form>',
        f'<form><article>{body}</article><form>Search</form></form>',
        f'<article><p>{text}</p><section id="related-work"><p>{more}</p></section><section id="related-posts"><p>Other posts</p></section></article>',
        f'<article>{body}</article><section id="comments"><article><p>I disagree</p></article></section><form>Your name</form>',
        f'<aside><article><p>Also read</p></article></aside><main>{body}</main>',
    ]
    found = main_text.extract(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"{text}\n{more}" for i in range(len(pages))}


def test_cards_stay_valid_and_linked_in_every_layout(spark):
    def card(i):
        body = f"{4 + i % 2}{i * 7919 % 10**14:014}"
        digits = [int(c) for c in reversed(body)]
        total = sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits))
        return body + str(-total % 10)

    cards = [card(i) for i in range(1, 301)]
    grouped = lambda c, sep: sep.join(c[i : i + 4] for i in range(0, 16, 4))
    texts = [(i, f"{c} and {grouped(c, ' ')} or {grouped(c, '-')}.") for i, c in enumerate(cards)]
    for row in pseudonyms.pseudonymise(spark.createDataFrame(texts, "doc_id long, text string"), "k").collect():
        plain, spaced, dashed = re.fullmatch("(\\d{16}) and ([\\d ]{19}) or ([\\d-]{19})[.]", row["text"]).groups()
        digits = [int(c) for c in reversed(plain)]
        assert plain == spaced.replace(" ", "") == dashed.replace("-", "") != cards[row["doc_id"]]
        assert sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(digits)) % 10 == 0


def test_addresses_with_very_many_host_parts(spark):
    host = ".".join(["ab"] * 100_000)
    row = pseudonyms.pseudonymise(spark.createDataFrame([(1, f"write to me@{host} now")], "doc_id long, text string"), "k").first()
    assert row["text"].endswith(f"@{host} now") and not row["text"].startswith("write to me@")
