"""Expressions over packed tag lists such as ``<abc><x-y.js>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A tag token: a '<', then text holding neither '<' nor '>', then '>'.
TOKEN_PATTERN = r"<([^<>]*)>"

#: A well-formed packed list: one or more tokens with a non-empty name, nothing else.
WELL_FORMED_PATTERN = r"^(<[^<>]+>)+\z"


def tag_token(name: Column) -> Column:
    """``'<' || name || '>'``; NULL when ``name`` is NULL (unlike ``concat_ws``)."""
    return F.concat(F.lit("<"), name, F.lit(">"))


def has_tag(tags: Column, name: Column) -> Column:
    """Literal, case-sensitive test that ``tags`` holds ``<name>``."""
    return tags.contains(tag_token(name))


def token_list(tags: Column) -> Column:
    """Every token name in order, repeats kept; NULL for NULL ``tags``."""
    return F.regexp_extract_all(tags, F.lit(TOKEN_PATTERN), 1)


def token_names(tags: Column) -> Column:
    """The distinct token names of a packed list, in first-seen order."""
    return F.array_distinct(token_list(tags))


def match_key(name: Column) -> Column:
    """The token any literal match of ``<name>`` must contain.

    In ``'<' || name || '>'``, the text between the first '>' and the last '<'
    before it holds neither bracket, so wherever the whole string occurs inside a
    packed list that piece is one of the list's tokens. For a plain name the key is
    the name itself. Joining tokens to tags on this key and then checking
    :func:`has_tag` reproduces the substring join exactly, as a hash join.
    """
    wrapped = tag_token(name)
    return F.substring_index(F.substring_index(wrapped, ">", 1), "<", -1)


def is_plain(name: Column) -> Column:
    """True when the name holds neither '<' nor '>' (its own match key)."""
    return ~name.rlike("[<>]")
