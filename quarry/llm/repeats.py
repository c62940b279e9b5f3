"""Removal of long byte strings that occur more than once in a corpus, by a sparse suffix index.

A full suffix array would send 200 bytes for every byte of text. Instead, every window of 200 bytes
names an anchor, the place of its least 32-byte hash, so equal windows have equal anchors. The
suffixes at anchors, about one in 85 bytes, stand for all windows around them. Those whose leading 32
bytes are unique end there; the others are range-partitioned by these bytes over sampled splitters, sorted
in their bucket, and compared byte by byte with their neighbours. Suffixes with equal leading bytes
always share a bucket, so no match crosses a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import SpanHash, constants, text_blocks
from quarry.llm.tables import stored

LENGTH = 200
LEAD = 32
_INDEX = np.uint64(31)
_OTHER = constants(256, 9)
#: Suffixes of a bucket are compared in groups of about so many at once.
GROUP_ROWS = 20_000


def windows_by_anchor(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of a block's texts, in runs that share an anchor.

    Returns for each run its text, first window (from the text's start), number of windows, the hash of
    the anchor's leading bytes, and a hash of all bytes that the run covers.
    """
    n = len(data) - LENGTH + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = SpanHash(data)
    at = np.arange(len(data) - LEAD + 1)
    lead = hashes.of(at, at + LEAD)
    least = (lead >> _INDEX << _INDEX) | at.astype(np.uint64)
    width, reach = LENGTH - LEAD + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchor = (least & ((np.uint64(1) << _INDEX) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    valid = at[:n] + LENGTH <= offsets[text + 1]
    start = valid.copy()
    start[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
    end = valid.copy()
    end[:-1] &= ~valid[1:] | (anchor[1:] != anchor[:-1])
    first, last = np.flatnonzero(start), np.flatnonzero(end)
    return text[first], first - offsets[text[first]], last - first + 1, lead[anchor[first]], hashes.of(first, last + LENGTH)



def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows of ``(row, text)``; of runs repeated inside a block one stands for all, with ``n`` of 2.

    The repeated ones themselves are also returned without a ``lead``, as windows known to be repeated.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, offsets, data in text_blocks(batch.column(1)):
            text, start, windows, lead, seg = windows_by_anchor(offsets, data)
            _, one, which, n = np.unique(lead * np.uint64(3) + seg, return_index=True, return_inverse=True, return_counts=True)
            known = np.flatnonzero(n[which] > 1)
            rows = np.concatenate([one, known])
            mask = np.arange(len(rows)) >= len(one)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row + text[rows]]), pa.array(start[rows]), pa.array(windows[rows].astype(np.int32)),
                 pa.array(lead[rows].view(np.int64), mask=mask), pa.array(seg[rows].view(np.int64), mask=mask),
                 pa.array(np.minimum(n[which[rows]], 2).astype(np.int32))], ["row", "start", "windows", "lead", "seg", "n"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes under the listed runs of windows of ``(row, text, runs)``."""
    for batch in batches:
        out: list[tuple] = []
        for row, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = text.as_py().encode()
            out += [(row, r["start"], r["lead"], r["n"], data[r["start"]:r["start"] + r["windows"] + LENGTH - 1]) for r in runs.as_py()]
        columns = list(zip(*out)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["row", "start", "lead", "n", "bytes"])


def repeated_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of ``texts`` occur more than once, as the text and the place of each.

    Windows are put in the order of a hash, and neighbours with the same one are compared byte by byte.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    n = sizes - LENGTH + 1
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = begins[text] + place
    key = SpanHash(data, _OTHER).of(at, at + LENGTH)
    order = np.argsort(key)
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    repeated = np.zeros(len(at), bool)
    view = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    for part in np.array_split(same, len(same) // 50_000 + 1):
        a, b = order[part], order[part + 1]
        equal = (view[at[a]] == view[at[b]]).all(axis=1)
        repeated[a[equal]] = repeated[b[equal]] = True
    return text[repeated], place[repeated]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the suffixes of a sorted bucket, in groups that end where the leading bytes change."""
    waiting = None

    def found(rows: pa.Table) -> pa.RecordBatch:
        text, place = repeated_windows(rows["bytes"].to_pylist())
        start = np.concatenate([[True], (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1)])[:len(text)]
        first = np.flatnonzero(start)
        count = np.diff(np.append(first, len(text)))
        once = rows["n"].to_numpy()[text[first]] == 1
        first, count = first[once], count[once]
        return pa.RecordBatch.from_arrays([pa.array(rows["row"].to_numpy()[text[first]]), pa.array(rows["start"].to_numpy()[text[first]] + place[first]),
                                           pa.array(count.astype(np.int32))], ["row", "start", "windows"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        while len(waiting) > GROUP_ROWS:
            lead = waiting["lead"].to_numpy()
            bounds = np.flatnonzero(lead[1:] != lead[:-1]) + 1
            if not len(bounds):
                break
            end = int(bounds[max(0, np.searchsorted(bounds, GROUP_ROWS, "right") - 1)])
            yield found(waiting.slice(0, end))
            waiting = waiting.slice(end)
    if waiting is not None and len(waiting):
        yield found(waiting)


def covered(size: int, starts: np.ndarray, windows: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs of bytes covered by windows of ``LENGTH`` bytes beginning at the listed places."""
    order = np.argsort(starts)
    spans: list[list[int]] = []
    for a, b in zip(starts[order].tolist(), (starts + windows + LENGTH - 1)[order].tolist()):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    return [(a, b) for a, b in spans]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also begins anywhere else in the corpus.

    Texts are taken as UTF-8; matches never cross documents but may lie in one, and may overlap. All strings
    are judged on the input. Returns per row ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed runs as
    ``(start, end)``) and ``kept``, the remaining bytes. NULL and short texts lose nothing. Repeated rows
    are copies of each other, so they lose everything that is long enough.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    by_row = texts.select("row", "text")
    runs = stored(by_row.mapInArrow(_index, "row bigint, start bigint, windows int, lead bigint, seg bigint, n int"), "windows")
    shared = (runs.where("lead is not null").groupBy("lead").agg(F.sum("n").alias("total"), (F.min("seg") == F.max("seg")).alias("alike"))
              .where("total > 1").select("lead", "alike"))
    active = stored(runs.join(shared, "lead"), "suffixes")
    mixed = active.where("not alike")
    strings = mixed.groupBy("lead", "seg").agg(F.sum("n").alias("total"), F.min(F.struct("row", "start", "windows")).alias("at"))
    listed = strings.groupBy("at.row").agg(F.collect_list(F.struct(
        "at.start", "at.windows", "lead", F.least("total", F.lit(2)).cast("int").alias("n"))).alias("runs"))
    partly = (by_row.join(listed, "row").select("row", "text", "runs")
              .mapInArrow(_cut, "row bigint, start bigint, lead bigint, n int, bytes binary")
              .repartitionByRange("lead").sortWithinPartitions("lead")
              .mapInArrow(_compare, "row bigint, start bigint, windows int"))
    spot = ["row", "start", "windows"]
    repeated = (runs.where("lead is null").select(spot)
                .unionByName(active.where("alike and n = 1").select(spot))
                .unionByName(mixed.where("n = 1").join(strings.where("total > 1").select("lead", "seg"), ["lead", "seg"], "left_semi").select(spot))
                .unionByName(partly))
    places = repeated.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, starts, windows in zip(*(batch.column(i) for i in (1, 2, 3))):
                data = text.as_py().encode()
                runs = covered(len(data), starts.values.to_numpy(), windows.values.to_numpy()) if starts.is_valid else []
                sizes.append(len(data))
                spans.append(runs)
                kept.append(b"".join(data[b:a] for (_, b), (a, _) in zip([(0, 0), *runs], [*runs, (len(data), 0)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "spans", "kept"])

    return texts.join(places, "row", "left").select("doc_id", "text", "starts", "windows").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document its bytes, how many are removed, in how many runs, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs).select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                                       F.sha2("kept", 256).alias("kept_sha256"))
