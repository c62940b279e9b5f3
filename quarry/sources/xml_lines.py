"""Parsing attribute-style XML row lines, such as ``<row Id="1" Score="3" />``.

Dumps and arrival files hold one record per line, so they are read line-wise
(``spark.read.text`` or a table of ``(file, line_no, text)``) and every line is
parsed independently with Spark's ``from_xml``. That splits a large file across
tasks, and a bad line can never hide the valid lines after it.

A **row line** is a line that, after leading white space, starts with ``<row``.
It is **malformed** when it is not one well-formed empty XML element, lacks
``Id``, carries an integer column whose value is not a decimal 64-bit integer,
or a timestamp column whose value does not read as ``yyyy-MM-ddTHH:mm:ss.SSS``.
Attributes outside the declared schema are ignored by the typed scan and
reported by :func:`attribute_values`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.functions.text import decode_entities

CORRUPT = "corrupt_record"

#: Formats accepted for typed attribute values.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

#: One ``name="value"`` (or single-quoted) attribute of a start tag.
ATTRIBUTE_PATTERN = r"""[^\s=<>/"']+\s*=\s*(?:"[^"]*"|'[^']*')"""

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "attributePrefix": "",
    "ignoreSurroundingSpaces": "false",
}


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file, line_no)``; repeats of a line are identical copies."""
    return lines.dropDuplicates(["file", "line_no"])


def is_row_line(text: Column) -> Column:
    return text.rlike(r"^\s*<row")


def _single_element(text: Column) -> Column:
    """The trimmed line is exactly one element: ``<x .../>`` or ``<x ...></x>``, with nothing but white space in it.

    In well-formed XML, '<' cannot occur inside an attribute value, so counting
    it tells whether anything but the one element is on the line.
    """
    t = F.trim(text)
    lt = F.length(t) - F.length(F.regexp_replace(t, "<", ""))
    return ((lt == 1) & t.endswith("/>")) | ((lt == 2) & t.rlike(r"^<([^\s/>]+)[^<]*>\s*</\1\s*>\z"))


def _valid_integer(v: Column) -> Column:
    return v.isNull() | (v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull())


def _valid_timestamp(v: Column) -> Column:
    return v.isNull() | (v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp_ntz").isNotNull())


def _string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names]
                        + [T.StructField("_corrupt", T.StringType())])


def _attribute_pairs(text: Column) -> Column:
    """``array<struct<name, value>>`` of a line's attributes, names exact, values unescaped.

    Values are unescaped as an XML parser does: literal tabs and line breaks
    become spaces, then entity and character references are decoded once.
    """
    raw_pairs = F.regexp_extract_all(text, F.lit(ATTRIBUTE_PATTERN), 0)

    def pair(p: Column) -> Column:
        raw = F.regexp_replace(F.regexp_extract(p, r"""=\s*["']([\s\S]*)["']$""", 1), r"[\t\n\r]", " ")
        value = F.when(F.instr(raw, "&") > 0, decode_entities(raw)).otherwise(raw)
        return F.struct(F.regexp_extract(p, r"^([^\s=]+)", 1).alias("name"), value.alias("value"))

    return F.transform(raw_pairs, pair)


#: Names of a start tag's attributes (group 1).
ATTRIBUTE_NAME_PATTERN = r"""([^\s=<>/"']+)\s*=\s*(?:"[^"]*"|'[^']*')"""


def _well_formed(text: Column) -> Column:
    """One well-formed XML element on the line (Spark's XML parser decides well-formedness)."""
    probe = F.from_xml(text, _string_schema([]), _XML_OPTIONS)
    return probe["_corrupt"].isNull() & _single_element(text)


def parse_row_lines(lines: DataFrame, columns: list[tuple[str, T.DataType]] = schemas.POSTS_COLUMNS,
                    dedupe: bool = True) -> DataFrame:
    """Typed rows of every row line, malformed ones kept as corrupt records.

    ``lines`` has ``file, line_no, text``. The result has ``file, line_no``, the
    declared columns and ``corrupt_record``: NULL for a good line; for a bad one
    the line as stored, with every declared column NULL. ``dedupe=False`` leaves
    repeated lines for the caller to remove (a stream dedupes within its watermark).

    Attribute names match columns case-sensitively. Spark's XML parser matches
    names regardless of case, so its (natively unescaped) value is used only
    when the line has exactly one attribute of that name in any case and it is
    spelled exactly; lines with names differing only in case take the exact
    attribute's value by pattern.
    """
    names = [n for n, _ in columns]
    rows = (unique_lines(lines) if dedupe else lines).where(is_row_line(F.col("text")))
    parsed = rows.select("file", "line_no", "text",
                         F.from_xml(F.col("text"), _string_schema(names), _XML_OPTIONS).alias("x"),
                         F.regexp_extract_all(F.col("text"), F.lit(ATTRIBUTE_NAME_PATTERN), 1).alias("_names"))
    clash = F.size(F.array_distinct(F.transform("_names", F.lower))) < F.size("_names")
    distinct_exact = F.size(F.array_distinct("_names")) == F.size("_names")
    # Only well-formed lines whose names differ just in case build the exact name-to-value map
    # (once per line); a name repeated exactly makes a line malformed, so map keys are unique.
    parsed = parsed.withColumn("_exact", F.when(
        clash & distinct_exact & F.col("x._corrupt").isNull() & _single_element(F.col("text")),
        F.map_from_entries(_attribute_pairs(F.col("text")))))

    def value(name: str) -> Column:
        exact = F.array_contains(F.col("_names"), F.lit(name))
        return (F.when(~exact, F.lit(None).cast("string"))
                .when(F.col("_exact").isNull(), F.col(f"x.{name}"))
                .otherwise(F.try_element_at(F.col("_exact"), F.lit(name))))

    values = {n: value(n) for n in names}
    checks = [F.col("x._corrupt").isNull(), _single_element(F.col("text")), values["Id"].isNotNull()]
    for n, t in columns:
        if t == schemas.BIGINT:
            checks.append(_valid_integer(values[n]))
        elif t == schemas.TIMESTAMP:
            checks.append(_valid_timestamp(values[n]))
    good = checks[0]
    for c in checks[1:]:
        good = good & F.coalesce(c, F.lit(False))
    flagged = parsed.withColumns({f"_a_{n}": v for n, v in values.items()}).withColumn("_good", good)
    typed = [F.when(F.col("_good"), F.col(f"_a_{n}").try_cast(t)).cast(t).alias(n) for n, t in columns]
    record = F.struct(F.col("file"), F.col("line_no"), *typed, F.when(~F.col("_good"), F.col("text")).alias(CORRUPT))
    # The record comes out of a generator: a later filter on its fields (say, corrupt_record
    # IS NULL) cannot be pushed below it, which would copy the parse into every reference.
    return flagged.select(F.inline(F.array(record)))


def well_formed_rows(lines: DataFrame) -> DataFrame:
    """The good rows of :func:`parse_row_lines`, without ``corrupt_record``."""
    return parse_row_lines(lines).where(F.col(CORRUPT).isNull()).drop(CORRUPT)


def malformed_rows(lines: DataFrame) -> DataFrame:
    """``(file, line_no, text)`` of every malformed row line, for quarantine."""
    bad = parse_row_lines(lines).where(F.col(CORRUPT).isNotNull())
    return bad.select("file", "line_no", F.col(CORRUPT).alias("text"))


def syntactic_row_lines(lines: DataFrame) -> DataFrame:
    """Row lines that are well-formed XML elements, whatever their values (``file, line_no, text``)."""
    rows = unique_lines(lines).where(is_row_line(F.col("text")))
    return rows.where(_well_formed(F.col("text"))).select("file", "line_no", "text")


def attribute_values(lines: DataFrame) -> DataFrame:
    """``(file, line_no, attribute, value)`` for every attribute of every well-formed row line."""
    pairs = syntactic_row_lines(lines).select("file", "line_no", F.explode(_attribute_pairs(F.col("text"))).alias("p"))
    return pairs.select("file", "line_no", F.col("p.name").alias("attribute"), F.col("p.value").alias("value"))


def infer_attribute_types(lines: DataFrame) -> DataFrame:
    """``(attribute, inferred_type, present_lines)``: the narrowest type every value fits.

    ``bigint`` (signed decimal within 64 bits), else ``double`` (decimal with
    optional fraction and exponent), else ``timestamp``, else ``string``.
    """
    vals = attribute_values(lines)
    v = F.col("value")
    agg = vals.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("present_lines"),
        F.bool_and(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias("_int"),
        F.bool_and(v.rlike(DECIMAL_PATTERN)).alias("_dec"),
        F.bool_and(v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp_ntz").isNotNull()).alias("_ts"))
    kind = (F.when(F.col("_int"), "bigint").when(F.col("_dec"), "double")
            .when(F.col("_ts"), "timestamp").otherwise("string"))
    return agg.select("attribute", kind.alias("inferred_type"), "present_lines")


def unknown_attributes(lines: DataFrame, declared: list[str] = schemas.POSTS_NAMES) -> DataFrame:
    """``(file, attribute, lines, sample_value)`` for attributes outside ``declared``."""
    vals = attribute_values(lines).where(~F.col("attribute").isin(*declared))
    return vals.groupBy("file", "attribute").agg(F.count(F.lit(1)).alias("lines"),
                                                 F.min("value").alias("sample_value"))


def file_verdicts(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per file: row lines, malformed lines, ``accepted``/``rejected`` and rows loaded.

    A file with any malformed row line is rejected whole. ``parsed`` is what :func:`parse_row_lines`
    gives for ``lines``, if the caller has it already.
    """
    parsed = parse_row_lines(lines) if parsed is None else parsed
    per_file = parsed.groupBy("file").agg(F.count(F.lit(1)).alias("row_lines"),
                                          F.count(CORRUPT).alias("malformed_lines"))
    files = lines.select("file").distinct()
    out = files.join(per_file, "file", "left").select(
        "file", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("row_lines", "malformed_lines")])
    accepted = F.col("malformed_lines") == 0
    return out.select("file", "row_lines", "malformed_lines",
                      F.when(accepted, "accepted").otherwise("rejected").alias("status"),
                      F.when(accepted, F.col("row_lines")).otherwise(F.lit(0).cast("bigint")).alias("rows_loaded"))
