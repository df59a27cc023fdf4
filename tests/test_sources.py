"""Readers and writers: exact round trips through files built here, odd lines included."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from scalework.sources.tables import from_rows, write_delimited
from scalework.sources.text import (TextSource, lines_to_columns, load_text_files, read_documents, read_lines, read_ngrams, read_node_index,
                                    read_numeric_csv)
from scalework.sources.xml import read_xml, write_xml


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_lines_keeps_every_line(spark):
    path = _write(os.path.join(_folder(), "book.txt"), "first line\n\n  indented\tand tabbed\nlast\n")
    rows = [r.value for r in read_lines(spark, path).collect()]
    assert rows == ["first line", "", "  indented\tand tabbed", "last"]


def test_read_documents_empty_subject_quotes_and_bad_label(spark):
    # Made-up messages for the test: an empty subject, a stray quote, a label that is not a number.
    text = ("0001.2001-01-01.box\t1\t\tcheap \"pills now\n"
            "0002.2001-01-02.box\t0\tmeeting\tsee you at ten\n"
            "0003.2001-01-03.box\tx\tbroken\tlabel field\n")
    path = _write(os.path.join(_folder(), "docs.tsv"), text)
    got = {r.doc_id: r for r in read_documents(spark, path).collect()}
    assert got["0001.2001-01-01.box"].subject is None
    assert got["0001.2001-01-01.box"].body == 'cheap "pills now'
    assert got["0002.2001-01-02.box"].label == 0
    assert got["0003.2001-01-03.box"].label is None and got["0003.2001-01-03.box"].subject == "broken"


def test_read_unlabelled_documents(spark):
    path = _write(os.path.join(_folder(), "docs.tsv"), "a\tsome words here\nb\t\n")
    got = {r.doc_id: r.text for r in read_documents(spark, path, labelled=False).collect()}
    assert got == {"a": "some words here", "b": None}


def test_ngrams_round_trip_through_delimited_text(spark):
    rows = [("the cat sat on it", 12, 10, 3), ("a , b . c", 5_000_000_000, 7, 7), ("x 's y ; z", 1, 1, 1)]
    df = from_rows(spark, rows, "ngram string, count bigint, pages_count bigint, books_count bigint")
    out = os.path.join(_folder(), "ngrams")
    write_delimited(df, out, order_by=["ngram"])
    back = sorted(tuple(r) for r in read_ngrams(spark, out).collect())
    assert back == sorted(rows)


def test_single_sorted_file(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("v"))
    out = os.path.join(_folder(), "sorted")
    write_delimited(df, out, single_file=True, order_by=[F.col("v").desc(), F.col("k")])
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines()
    expected = sorted(((str(i), i % 7) for i in range(1000)), key=lambda t: (-t[1], t[0]))
    assert lines == [f"{k}\t{v}" for k, v in expected]


def test_read_numeric_csv_header_skipped_and_blank_is_null(spark):
    text = '"fixed acidity";"ph";"quality"\n7.4;3.51;5\n7.8;;6\n'
    path = _write(os.path.join(_folder(), "wine.csv"), text)
    rows = read_numeric_csv(spark, path, ["fixed_acidity", "ph", "quality"]).collect()
    assert [tuple(r) for r in rows] == [(7.4, 3.51, 5.0), (7.8, None, 6.0)]


def test_read_node_index_keeps_id_and_title(spark):
    path = _write(os.path.join(_folder(), "index.tsv"), "Alpha Page\t10\t3\t1\n Spaced \t11\t0\t0\n")
    got = sorted(tuple(r) for r in read_node_index(spark, path).collect())
    assert got == [(10, "Alpha Page"), (11, " Spaced ")]


def test_lines_to_columns_pads_short_lines(spark):
    lines = from_rows(spark, [("a\tb\tc",), ("only",)], "value string")
    got = [tuple(r) for r in lines_to_columns(lines, ["x", "y", "z"]).collect()]
    assert got == [("a", "b", "c"), ("only", None, None)]


def test_xml_round_trip_nested_records(spark):
    users = from_rows(
        spark,
        [(1, "ann", [(1, "q", "Hello & welcome"), (2, "a", "<b>bold</b> reply")]), (2, "bob", [(1, "q", "one post")])],
        "_Id long, DisplayName string, Post array<struct<_turn: long, Role: string, Body: string>>",
    ).select("_Id", "DisplayName", F.struct("Post").alias("Posts"))
    out = os.path.join(_folder(), "users")
    write_xml(users, out, row_tag="user", root_tag="users")
    back = {r["_Id"]: r for r in read_xml(spark, out, "user").collect()}
    assert back[1]["DisplayName"] == "ann"
    bodies = [p["Body"] for p in back[1]["Posts"]["Post"]]
    assert bodies == ["Hello & welcome", "<b>bold</b> reply"]
    second = back[2]["Posts"]["Post"]
    assert [p["Body"] for p in second] == ["one post"]


def test_loading_sets_aside_lines_that_do_not_parse(spark, tmp_path):
    # Lines made up for the test, some malformed.
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.txt").write_bytes('"odd id" ;"n"\n " x\\ ";1\n;-2\nzwei;2.5\nonly one\n\na;b;3\nlang;99999999999999999999\nü;\n ü ;7\n ü ;7\n'.encode())
    source = TextSource(f"file://{folder}", "odd_id_ string, n bigint", ";", header=True)
    report = load_text_files(spark, {"things": source}, f"file://{tmp_path}/out")
    table = spark.read.parquet(f"file://{tmp_path}/out/things.parquet")
    assert sorted(map(tuple, table.collect()), key=str) == sorted([(' " x\\ "', 1), (None, -2), ("ü", None), (" ü ", 7), (" ü ", 7)], key=str)
    reasons = {r["value"]: r["reason"] for r in spark.read.parquet(f"file://{tmp_path}/out/rejected/things").collect()}
    assert reasons == {"zwei;2.5": "n is not a bigint", "only one": "not 2 fields", "": "not 2 fields", "a;b;3": "not 2 fields",
                       "lang;99999999999999999999": "n is not a bigint"}
    assert {tuple(r) for r in report.collect()} == {("things", "odd_id_", 5, 1, 3, 14.0), ("things", "n", 5, 1, 3, 13.0)}
