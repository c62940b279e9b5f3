"""Text expressions: XML/HTML entity decoding, tag stripping, words, link hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The entities decoded: the five named XML entities and numeric references.
ENTITY_PATTERN = r"&(amp|lt|gt|quot|apos|#[0-9]+|#[xX][0-9a-fA-F]+);"

#: Characters of the named entities, in the order amp, lt, gt, quot, apos.
NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}

#: White space collapsed by :func:`plain_text`: Unicode white space (line breaks,
#: tabs, no-break spaces) and the ASCII separator controls; zero-width characters are kept.
SPACE_RUN_PATTERN = r"(?U)[\s\x{1c}-\x{1f}]+"

#: Maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

#: ``href="..."`` values.
HREF_PATTERN = r'href="([^"]*)"'


def _entity_char(entity: Column) -> Column:
    """The character an entity body (``amp``, ``#60``, ``#x3C``) stands for."""
    digits = F.regexp_replace(F.substr(entity, F.lit(2)), "^[xX]?0*", "")
    # Eight digits hold every code point; longer numbers are none and would overflow.
    numeric = F.when(entity.startswith("#x") | entity.startswith("#X"), F.when(F.length(digits) <= 8, F.conv(F.coalesce(
        F.nullif(digits, F.lit("")), F.lit("0")), 16, 10))).when(
        entity.startswith("#"), F.coalesce(F.nullif(digits, F.lit("")), F.lit("0")))
    code = numeric.try_cast("bigint")
    valid = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    decoded = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    named = F.create_map(*[x for k, v in NAMED_ENTITIES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(
        named[entity],
        F.when(code == 0xFEFF, F.lit("\ufeff")),  # which decoding would take for a byte-order mark
        F.when(valid, decoded),
        F.concat(F.lit("&"), entity, F.lit(";")),
    )


def decode_entities(text: Column) -> Column:
    """Decode ``&amp; &lt; &gt; &quot; &apos; &#N; &#xN;`` exactly once.

    The text is split around every entity in one pass and re-joined with each
    entity's character, so ``&amp;lt;`` becomes ``&lt;`` and not ``<``.
    References to invalid code points are left as written.
    """
    pieces = F.split(text, ENTITY_PATTERN, -1)
    entities = F.regexp_extract_all(text, F.lit(ENTITY_PATTERN), 1)
    chars = F.transform(entities, _entity_char)
    tail = F.zip_with(chars, F.slice(pieces, 2, 1 << 30), lambda c, p: F.concat(c, p))
    return F.when(text.isNull(), None).otherwise(
        F.concat(F.element_at(pieces, 1), F.array_join(tail, "")))


def strip_markup(text: Column) -> Column:
    """Remove every '<' up to and including the next '>'; a lone '<' stays."""
    return F.regexp_replace(text, r"<[^>]*>", "")


def plain_text(html: Column) -> Column:
    """HTML body to plain text: strip tags, decode entities, collapse white space, trim."""
    decoded = decode_entities(strip_markup(html))
    collapsed = F.regexp_replace(decoded, SPACE_RUN_PATTERN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def word_count(plain: Column) -> Column:
    """Number of space-separated pieces; 0 for the empty string."""
    return F.when(plain == "", F.lit(0).cast("bigint")).otherwise(
        F.size(F.split(plain, " ")).cast("bigint"))


def word_set(text: Column) -> Column:
    """Distinct maximal runs of letters and digits, each lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return F.array_distinct(F.transform(runs, F.lower))


def link_hosts(html: Column) -> Column:
    """Hosts of the ``href="..."`` links of a body, lower-cased, empty ones dropped.

    The host is the text after the first ``://`` up to the next ``/ : ? #`` or the end.
    """
    values = F.regexp_extract_all(html, F.lit(HREF_PATTERN), 1)
    with_scheme = F.filter(values, lambda v: F.instr(v, "://") > 0)
    hosts = F.transform(
        with_scheme,
        lambda v: F.lower(F.regexp_extract(F.substr(v, F.instr(v, "://") + 3), r"^[^/:?#]*", 0)),
    )
    return F.filter(hosts, lambda h: h != "")
