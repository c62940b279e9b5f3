"""Removal of multi-line passages that occur elsewhere in the corpus, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often later expressions use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_lines(texts: DataFrame) -> DataFrame:
    return _with(texts, "lines", F.split("text", "\n", -1))


def line_pairs(texts: DataFrame) -> DataFrame:
    """Add ``lines`` and ``pairs``: the places ``at`` and ``to`` of each line with words and the next such line.

    Every line but the last begins a pair, so pairs cover a passage of two or more lines to its ends,
    wherever it stands.
    """
    written = F.filter(F.transform("lines", lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    texts = _with(with_lines(texts), "written", written)
    n = F.greatest(F.size("written") - 1, F.lit(0))
    pair = lambda at, to: F.struct(at.alias("at"), to.alias("to"))
    return _with(texts, "pairs", F.zip_with(F.slice("written", 1, n), F.slice("written", 2, n), pair)).drop("written")


def _passage(pair: Column) -> Column:
    """The text from the first line of a pair to its second; NULL where the text has no such lines."""
    return F.when(pair["to"] < F.size("lines"), F.array_join(F.slice("lines", pair["at"] + 1, pair["to"] - pair["at"] + 1), "\n"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove every passage of two or more lines that also occurs earlier in the corpus.

    ``docs`` has ``doc_id``, ``text`` and any other columns. The occurrence with the least ``doc_id``, and
    there the first, stays, and so does the first occurrence of every line. Lines that are repeated alone stay
    too; blank lines go only from between two lines that go. Passages are found as overlapping pairs of lines,
    first matched by hash; their bytes are compared before anything is removed. Returns per row ``doc_id``,
    ``text`` (what is left), ``n_lines``, ``n_removed`` (lines) and ``others``, a struct of the other columns.
    NULL texts stay NULL with no lines; a row without ``doc_id`` stays whole; rows that share a ``doc_id`` lose
    the same lines.
    """
    others = [F.lit(None).cast("boolean").alias("none"), *(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text"))]
    texts = docs.select("doc_id", "text", F.struct(*others).alias("others"))
    # The lists of documents grow with the corpus, so texts are spread by id and the lists never sent to every task.
    named = texts.where("text is not null and doc_id is not null").select("doc_id", "text")
    hashes = stored(line_pairs(named).select("doc_id", F.inline(F.transform("pairs", lambda pair: F.struct(
        pair.alias("pair"), F.xxhash64(_passage(pair)).alias("hash"))))), "pairs")
    repeated = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    places = stored(hashes.join(repeated, "hash").groupBy("doc_id").agg(F.collect_set("pair").alias("places")), "places")
    found = stored(with_lines(named.join(places.hint("merge"), "doc_id")).select("doc_id", F.inline(F.transform("places", lambda pair: F.struct(
        pair.alias("pair"), _passage(pair).alias("passage"))))), "repeated")
    first = found.groupBy("passage").agg(F.min(F.struct("doc_id", "pair")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    removed = stored(found.join(first, "passage").where(F.struct("doc_id", "pair") != F.col("first"))
                     .groupBy("doc_id").agg(F.collect_set("pair").alias("removed")), "removed")
    cut = with_lines(texts.join(removed.hint("merge"), "doc_id", "left"))
    gone = F.flatten(F.transform("removed", lambda pair: F.sequence(pair["at"], pair["to"])))
    cut = _with(cut, "left", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone))
    left = F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")
    count = lambda lines: F.coalesce(F.when(F.col("text").isNotNull(), lines), F.lit(0)).cast("bigint")
    return cut.select("doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(left).alias("text"),
                      count(F.size("lines")).alias("n_lines"), count(F.size("lines") - F.size("left")).alias("n_removed"), "others")
