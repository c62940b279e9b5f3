"""Entity decoding, HTML to text, and line-wise XML parsing of row lines."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from quarry import schemas
from quarry.functions.tags import WELL_FORMED_PATTERN
from quarry.functions.text import decode_entities, link_hosts, plain_text, word_count
from quarry.sources import xml_lines as X


def test_entities_are_decoded_once(spark):
    df = spark.createDataFrame([("a &amp;lt; b &#60; &#x41;&#X42; &bogus; &#0; &#00000000000000000065; &#x1F600;",)],
                               "t string")
    assert df.select(decode_entities(F.col("t"))).first()[0] == "a &lt; b < AB &bogus; &#0; A \U0001F600"


def test_numeric_references_at_the_edges(spark):
    df = spark.createDataFrame([("&#x1FFFFFFFFFFFFFFFFF;a&#xFEFF;b",)], "t string")
    assert df.select(decode_entities(F.col("t"))).first()[0] == "&#x1FFFFFFFFFFFFFFFFF;a\ufeffb"


def test_patterns_refuse_a_final_line_break(spark):
    row = spark.createDataFrame([("<a>\n", "5\n")], "tags string, id string").select(
        F.col("tags").rlike(WELL_FORMED_PATTERN), F.col("id").rlike(X.INTEGER_PATTERN)).first()
    assert tuple(row) == (False, False)


def test_plain_text(spark):
    rows = [("<p>Hi &amp; <b>bye</b></p>\n\t<x  a>b<", ), ("", ), ("<p>\u00a0 </p>", ), ("a\u200bb  c", )]
    df = spark.createDataFrame(rows, "b string").select(plain_text(F.col("b")).alias("p"))
    got = [(r["p"], r["w"]) for r in df.select("p", word_count(F.col("p")).alias("w")).collect()]
    assert got == [("Hi & bye b<", 4), ("", 0), ("", 0), ("a\u200bb c", 2)]


def test_link_hosts(spark):
    body = '<a href="https://Ex.COM:80/x">a</a><a href="http://b.org?q">b</a><a href="/rel">c</a><a href="x://">d</a>'
    df = spark.createDataFrame([(body,)], "b string")
    assert df.select(link_hosts(F.col("b"))).first()[0] == ["ex.com", "b.org"]


def _lines(spark, texts, file="posts-2025-01-01-s000.xml"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], "file string, line_no bigint, text string")


# Row lines below are made up for the test; line 2 of each set is deliberately broken.
GOOD = ['<row Id="1" Score="3" Title=" t " Body="&lt;p&gt;x&#xA;" CreationDate="2025-01-01T00:00:00.000" />',
        '<row Id="3" Score="-1" />']
BAD = ['<row Id="2" Body="a & b" />', '<row Id="x" />', '<row Id="2" Score="1.5e3" />', '<row Id="2" Body="cut',
       '<row Id="2 Score="1" />', '<row Score="1" />', '<row Id="2" CreationDate="2025-02-30T00:00:00.000" />',
       '<row Id="7" />  <row Id="8" />']


def test_permissive_and_dropmalformed(spark):
    for bad in BAD:
        lines = _lines(spark, ['<?xml version="1.0"?>', "<posts>", GOOD[0], bad, GOOD[1], "</posts>"])
        rows = X.parse_row_lines(lines).orderBy("line_no").collect()
        assert [r["line_no"] for r in rows] == [3, 4, 5]
        assert rows[1][X.CORRUPT] == bad and rows[1]["Id"] is None, bad
        assert rows[0]["Title"] == " t " and rows[0]["Body"] == "<p>x\n"
        kept = X.well_formed_rows(lines).orderBy("line_no").collect()
        assert [r["Id"] for r in kept] == [1, 3]
        verdict = X.file_verdicts(lines).first()
        assert (verdict["row_lines"], verdict["malformed_lines"], verdict["status"]) == (3, 1, "rejected")


def test_parse_agrees_with_an_xml_parser(spark, odd):
    lines = spark.read.parquet(f"{odd}/post_xml.parquet")
    got = {(r["file"], r["line_no"]): r for r in X.parse_row_lines(lines).collect()}
    for r in lines.dropDuplicates(["file", "line_no"]).collect():
        if not r["text"].lstrip().startswith("<row"):
            continue
        try:
            attrs = ET.fromstring(r["text"].strip()).attrib
            ok = "Id" in attrs and all(
                re.fullmatch(r"[+-]?[0-9]+", attrs[n]) for n, t in schemas.POSTS_COLUMNS
                if t == schemas.BIGINT and n in attrs)
        except ET.ParseError:
            ok, attrs = False, {}
        g = got[(r["file"], r["line_no"])]
        if ok and g[X.CORRUPT] is None:
            for n, t in schemas.POSTS_COLUMNS:
                if t == schemas.STRING:
                    assert g[n] == attrs.get(n), (n, r["text"][:80])
        elif ok:
            assert not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}", attrs.get("CreationDate", "2025-01-01T00:00:00.000"))
        else:
            assert g[X.CORRUPT] == r["text"]


def test_inference_widens_and_unknown_attributes(spark):
    lines = _lines(spark, ['<row Id="1" A="5" B="1.5" C="2025-01-01T00:00:00.000" D="x" X="q" />',
                           '<row Id="y" A="-7" B="2e3" C="2025-01-02T00:00:00.000" D="1" />',
                           '<row Id="3" A="9223372036854775808" />', '<row Id="4" broken'])
    got = {r["attribute"]: (r["inferred_type"], r["present_lines"]) for r in X.infer_attribute_types(lines).collect()}
    assert got == {"Id": ("string", 3), "A": ("double", 3), "B": ("double", 2), "C": ("timestamp", 2),
                   "D": ("string", 2), "X": ("string", 1)}
    unknown = X.unknown_attributes(lines, ["Id"]).where(F.col("attribute") == "X").first()
    assert (unknown["lines"], unknown["sample_value"]) == (1, "q")


def test_attribute_names_match_case_sensitively(spark):
    # Made-up lines whose attribute names differ from the columns only in case.
    lines = _lines(spark, ['<row id="5" />', '<row id="5" Id="6" Body="&amp;x" />', '<row Id="7" body="x" />'])
    rows = {r["line_no"]: r for r in X.parse_row_lines(lines).collect()}
    assert rows[1][X.CORRUPT] is not None
    assert (rows[2]["Id"], rows[2]["Body"]) == (6, "&x")
    assert (rows[3]["Id"], rows[3]["Body"]) == (7, None)
