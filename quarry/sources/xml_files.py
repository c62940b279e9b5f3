"""Reading and writing XML dump files.

Four scans, chosen by the file layout:

* :func:`load_dump` reads whole dumps with one ``<row .../>`` per line, in parallel
  parts, and fails on anything malformed.

* :func:`read_row_lines` reads daily arrival shards with one ``<row .../>`` per line as text, one
  task per file, keeps each line's file and number,
  and parses it with :mod:`quarry.sources.xml_lines`. Malformed lines are
  handled per ``mode``: ``FAILFAST`` raises, ``PERMISSIVE`` keeps them as
  corrupt records, ``DROPMALFORMED`` drops them; valid lines are never lost.
* :func:`read_row_elements` reads dumps of any size whose row elements stand anywhere: several on a line,
  over several lines, between comments. All three modes lose no valid row.

* :func:`read_xml` uses Spark's built-in XML reader where a schema is to be inferred. It only fails fast
  reliably, so it is used with ``FAILFAST``; its lenient modes can drop valid rows after a syntax error.

Attribute names come without a prefix (``Id``, not ``_Id``), values keep their
surrounding white space, and numbers and timestamps are read as text and then
cast, so a bad value marks its record malformed instead of failing the read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.sources import xml_lines as X
from quarry.sources.tables import conform

MODES = ("FAILFAST", "PERMISSIVE", "DROPMALFORMED")

#: Lines that begin and end a dump's root element.
ROOT_START = r"^(\s*<\?xml [^<>]*\?>)?\s*<(?!row[\s/>])[A-Za-z_][\w.-]*(\s[^<>]*)?(?<!/)>\s*\z"
ROOT_END = r"^\s*</[A-Za-z_][\w.-]*\s*>\s*\z"


class MalformedRecords(ValueError):
    """A fail-fast scan met malformed records; ``lines`` holds them as ``(file, line_no, text)``."""

    def __init__(self, message: str, lines: DataFrame):
        super().__init__(message)
        self.lines = lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line_no, text)`` for every line of the text files at ``path``.

    Each file is read whole and split into numbered lines, which suits daily
    arrival shards; a large dump is read by :func:`load_dump`.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file"), "value")
    return files.select("file", F.posexplode(F.split(F.col("value"), r"\r?\n", -1)).alias("pos", "text")).where(
        ~((F.col("text") == "") & (F.col("pos") == F.size(F.split(F.col("value"), r"\r?\n", -1)) - 1))).select(
        "file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "text")


def scan_row_lines(lines: DataFrame, mode: str = "FAILFAST",
                   columns: list[tuple[str, T.DataType]] = schemas.POSTS_COLUMNS, dedupe: bool = True) -> DataFrame:
    """Typed rows of the row lines of ``(file, line_no, text)`` lines under a malformed-record ``mode``."""
    mode = mode.upper()
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    parsed = X.parse_row_lines(lines, columns, dedupe)
    if mode == "PERMISSIVE":
        return parsed
    if mode == "FAILFAST":
        bad = parsed.where(F.col(X.CORRUPT).isNotNull())
        if not bad.isEmpty():
            raise MalformedRecords("malformed row lines found", bad.select("file", "line_no", F.col(X.CORRUPT)
                                                                            .alias("text")))
    return parsed.where(F.col(X.CORRUPT).isNull()).drop(X.CORRUPT)


def read_row_lines(spark: SparkSession, path: str, mode: str = "FAILFAST",
                   columns: list[tuple[str, T.DataType]] = schemas.POSTS_COLUMNS) -> DataFrame:
    """Read row-per-line XML files and parse them under ``mode``."""
    return scan_row_lines(read_lines(spark, path), mode, columns)


def _follow_comments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each piece of a part whether the last comment mark before it in the part opened a comment (NULL: there is
    none), and whether the piece begins its file. A task reads the pieces of a part in their order."""
    place, inside = None, None
    for batch in batches:
        insides, headers = [], []
        for file, part, opens in zip(*(batch.column(name).to_pylist() for name in ("file", "part", "opens"))):
            begins = place != (file, part)
            if begins:
                place, inside = (file, part), None
            insides.append(inside)
            headers.append(begins and part == 0)
            inside = inside if opens is None else opens
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("file", "part", "value")), pa.array(insides, pa.bool_()),
                                          pa.array(headers, pa.bool_())], ["file", "part", "value", "inside", "header"])


def row_elements(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line_no, text)`` for every row element outside comments, wherever it stands; ``line_no`` is NULL.

    The files are split where row elements begin instead of at line ends, so one large file is read by many tasks.
    Whether a piece lies in a comment depends on the last comment mark before it, perhaps in an earlier part of the
    file: a first pass finds the last mark of each part, and the tasks that read the parts again do the rest, without
    a shuffle of the texts.
    """
    value = F.col("value")
    after_open, after_close = (F.length(F.substring_index(value, mark, -1)) for mark in ("<!--", "-->"))
    pieces = spark.read.text(path, lineSep="<row").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value",
        F.when(value.contains("<!--") | value.contains("-->"), after_open < after_close).alias("opens"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.select("file", "part", "opens", F.monotonically_increasing_id().alias("at")).groupBy("file", "part")
              .agg(F.max_by("opens", F.when(F.col("opens").isNotNull(), F.col("at"))).alias("opens"))
              .select("file", "part", F.last("opens", True).over(earlier).alias("begins_inside")))
    placed = pieces.mapInArrow(_follow_comments, "file string, part bigint, value string, inside boolean, header boolean").join(
        F.broadcast(before), ["file", "part"])  # one row for each part
    # What follows the name "row" and is no longer name belongs to an element of another name.
    rows = placed.where(~F.coalesce("inside", "begins_inside", F.lit(False)) & ~F.col("header") & ~value.rlike(r"^[\w.:-]"))
    no_comments = F.when(value.contains("<!--"), F.regexp_replace(value, r"(?s)<!--.*?(-->|\z)", "")).otherwise(value)
    element = F.split(no_comments, r"</(?!row\s*>)|<\?", 2)[0]
    return rows.select("file", F.lit(None).cast("bigint").alias("line_no"),
                       F.concat(F.lit("<row"), F.regexp_replace(element, r"\s++\z", "")).alias("text"))


def read_row_elements(spark: SparkSession, path: str, mode: str = "FAILFAST",
                      columns: list[tuple[str, T.DataType]] = schemas.POSTS_COLUMNS) -> DataFrame:
    """Typed rows of XML files of any size and layout, under a malformed-record ``mode``.

    A malformed element, with whatever follows it up to the next markup, is one malformed record and never costs
    another. ``PERMISSIVE`` keeps it in ``corrupt_record``, with all columns NULL. Comments give no row. A file that
    ends between two elements without closing its root is read as far as it goes.
    """
    return scan_row_lines(row_elements(spark, path), mode, columns, dedupe=False).drop("file", "line_no")


def read_xml(spark: SparkSession, path: str, row_tag: str = "row", schema: T.StructType | None = None,
             mode: str = "FAILFAST") -> DataFrame:
    """Spark's built-in XML reader: one row per ``row_tag`` element, attributes without prefix.

    With ``schema`` every field is read as text and then cast. A value that does not
    fit its type fails the job under ``FAILFAST`` and becomes NULL in the other modes.
    Without a schema the reader infers one (an extra pass over the data).
    """
    reader = (spark.read.format("xml").option("rowTag", row_tag).option("mode", mode)
              .option("attributePrefix", "").option("ignoreSurroundingSpaces", "false"))
    if schema is None:
        return reader.load(path)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = reader.schema(as_text).load(path)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    if mode.upper() == "FAILFAST":
        for f in schema.fields:
            wrong = F.raise_error(F.concat(F.lit(f"{f.name} cannot be "), F.col(f.name))).cast(f.dataType)
            typed[f.name] = F.when(F.col(f.name).isNull() | typed[f.name].isNotNull(), typed[f.name]).otherwise(wrong)
    return raw.select(*[c.alias(name) for name, c in typed.items()])


def load_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a posts or tags dump of any size, with its declared schema.

    A dump has one ``<row .../>`` per line inside a root element whose tags stand on lines of their own.
    The file is split like any text file, so a single large dump is read by many tasks. A malformed row,
    a value that does not fit its column or any other line fails the job that reads the rows, without
    an extra pass. A dump whose root element is not closed (a file cut short) is refused at once.
    """
    lines = spark.read.text(path)
    text = F.col("value")
    opened, closed = lines.agg(F.count_if(text.rlike(ROOT_START)), F.count_if(text.rlike(ROOT_END))).first()
    if opened != closed or not opened:
        raise ValueError(f"{path}: {opened} root elements begin and {closed} end")
    around = text.rlike(ROOT_START) | text.rlike(ROOT_END) | text.rlike(r"^\s*(<\?xml [^<>]*\?>)?\s*\z")
    rows = lines.where(_required(X.is_row_line(text), around, text)).select(
        F.lit(path).alias("file"), F.lit(None).cast("bigint").alias("line_no"), text.alias("text"))
    parsed = X.parse_row_lines(rows, [(f.name, f.dataType) for f in schema.fields], dedupe=False)
    return conform(parsed.where(_required(F.col(X.CORRUPT).isNull(), F.lit(False), F.col(X.CORRUPT))), schema)


def _required(kept: Column, skipped: Column, text: Column) -> Column:
    """A filter that keeps and skips rows as told and fails on all others, naming their text."""
    problem = F.raise_error(F.concat(F.lit("malformed line in the dump: "), F.substring(text, 1, 200)))
    return F.when(kept, True).when(skipped, False).otherwise(problem.cast("boolean"))


def row_lines(df: DataFrame, root_tag: str = "posts") -> DataFrame:
    """The lines of a dump of ``df``, one escaped ``<row .../>`` each, with a root element around those of each partition.

    Attributes appear in column order, NULL columns are left out, timestamps are
    written as ``yyyy-MM-ddTHH:mm:ss.SSS`` and text is escaped (``& < > "`` and
    line breaks), so :func:`load_dump` reads the rows back unchanged.
    """
    def escaped(c: str, t: T.DataType) -> F.Column:
        v = F.col(c)
        if isinstance(t, T.TimestampNTZType) or isinstance(t, T.TimestampType):
            text = F.date_format(v, "yyyy-MM-dd'T'HH:mm:ss.SSS")
        else:
            text = v.cast("string")
        for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\n", "&#xA;"),
                         ("\r", "&#xD;"), ("\t", "&#x9;")):
            text = F.replace(text, F.lit(raw), F.lit(ent))
        return F.when(v.isNotNull(), F.concat(F.lit(f' {c}="'), text, F.lit('"')))

    attrs = F.concat_ws("", *[escaped(f.name, f.dataType) for f in df.schema.fields])
    rows = df.select(F.concat(F.lit("  <row"), attrs, F.lit(" />")).alias("value"))
    header = ['<?xml version="1.0" encoding="utf-8"?>', f"<{root_tag}>"]
    footer = [f"</{root_tag}>"]

    def wrap(batches):
        import pandas as pd
        yield pd.DataFrame({"value": header})
        for batch in batches:
            yield batch
        yield pd.DataFrame({"value": footer})

    return rows.mapInPandas(wrap, "value string")


def write_row_lines(df: DataFrame, path: str, root_tag: str = "posts") -> None:
    """Write the :func:`row_lines` of ``df`` as one XML file per partition."""
    row_lines(df, root_tag).write.mode("overwrite").text(path, lineSep="\n")
