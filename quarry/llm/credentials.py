"""Finding secrets in texts: known patterns, and strings that a tokenizer's vocabulary compresses badly."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The words that announce a value; a text without any of them is not searched for assignments.
KEYS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings of letters, digits and the signs of base64 that are long enough to judge.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: What looks random but identifies public things: UUIDs, digests in hex or with the name of their kind, points in time
#: and plain numbers.
KNOWN = re.compile(r"(?:md5|sha(?:1|224|256|384|512))[-_/].*|[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-][0-9_-]*Z?|[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}"
                   r"|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|[0-9+/_=-]+")
#: A part of a path or a name: letters of one case, perhaps with a capital first, and a short number.
PART = re.compile(r"([A-Z]?[a-z]*|[A-Z]+)[0-9]{0,4}")
#: Words and names take more characters a token than this, random strings fewer.
CHARS_PER_TOKEN = 2.0
#: The split of a text before the merges of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KINDS = ("assign", "access", "hex", "random")


def default_vocabulary() -> str:
    """The byte-level rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def looks_random(word: str, vocabulary: str) -> bool:
    """Whether ``word`` has too few characters per token; paths and names of several parts are judged by their letters."""
    parts = [PART.fullmatch(part) for part in re.split("[/_-]+", word.rstrip("="))]
    if len(parts) > 1 and all(parts):
        letters = [part[1] for part in parts if part[1]]
        return sum(map(len, letters)) < CHARS_PER_TOKEN * len(_encoding(vocabulary).encode_ordinary(" " + " ".join(letters)))
    return len(word) < CHARS_PER_TOKEN * len(_encoding(vocabulary).encode_ordinary(word))


def find_secrets(text: str, vocabulary: str) -> list[tuple[int, int, int]]:
    """All ``(start, kind, end)`` of ``text`` in order, in code points, with kinds as numbered in ``KINDS``."""
    spans = []
    if ":" in text or "=" in text:
        low = text.lower()
        if any(key in low for key in KEYS):
            spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, reached = sorted(spans, reverse=True), 0
    for m in CANDIDATE.finditer(text):
        while known and known[-1][0] <= m.start():
            reached = max(reached, known.pop()[2])
        if m.end() > reached + 2 and not KNOWN.fullmatch(m[0]) and looks_random(m[0], vocabulary):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def secret_spans(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Find passwords, access keys, long hex strings and other random strings in each text of ``docs``.

    Known patterns give the kinds ``assign`` (a key word, a sign and a value of six or more characters),
    ``access`` and ``hex``. The kind ``random`` is any other string of 16 characters or more whose characters per
    token under a tiktoken vocabulary are too few for language, unless it is a UUID, a digest, a point in time,
    a number or part of a span of another kind.
    Returns per row ``doc_id`` and ``spans``, an array of ``(start, end, kind)`` in code points, by start.
    NULL and empty texts have none; repeated rows are returned each.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            found = [[(a, b, KINDS[k]) for a, k, b in find_secrets(text.as_py() or "", vocabulary)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, spans array<struct<start:int,end:int,kind:string>>")


def secret_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of spans of each known kind, a digest of these spans, and all spans as text."""
    found = secret_spans(docs, vocabulary)
    spell = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spell(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        spell("spans").alias("spans"))
