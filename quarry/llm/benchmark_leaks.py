"""Finding benchmark passages in training texts by spaced seeds, which tolerate replaced words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import PUNCTUATION, constants, mix, text_blocks, words

#: Which of the words from a position on a seed looks at; the words at zeros may differ.
MASKS = ("111111", "11011011", "11100111", "1110010011", "1010011011")
SPAN = max(map(len, MASKS))
#: A leak has so many words in common with the item, or three quarters of an item with fewer.
LEAST_WORDS = 13
#: Items with fewer words occur in ordinary text by chance; they count only as whole sequences, and only if asked for.
SHORTEST_ITEM = 8
#: Items are matched in blocks of about so many words, which bounds what is broadcast at once.
BLOCK_WORDS = 2_000_000
#: What a differing word takes from the score of an overlap to which every common word adds one.
MISMATCH = 2

SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, n_equal bigint"


def seeds(hashes: np.ndarray, mask: str, whole: bool = False) -> np.ndarray:
    """A hash of the words that ``mask`` selects from every position of a sequence padded to its end.

    ``whole`` sets the hashes of whole short items apart from those of passages.
    """
    padded = np.concatenate([hashes, np.zeros(SPAN, np.uint64)])
    factor = constants(SPAN, 20 + len(mask) if whole else 5 + MASKS.index(mask))
    total = np.zeros(len(hashes), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total += padded[k:k + len(hashes)] * factor[k]
    return mix(total)


class SeedIndex:
    """The seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], short_items: bool = False):
        column = pa.array([text for _, text in items], pa.string())
        parts = [words(offsets, data, PUNCTUATION) for _, offsets, data in text_blocks(column)]
        self.ids = [i for i, _ in items]
        self.hash = np.concatenate([p.hash for p in parts] or [np.zeros(0, np.uint64)])
        self.first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.first) for p in parts] or [[]]))]).astype(np.int64)
        size = np.diff(self.first)
        item = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(self.hash))
        keys, places = [], []
        for mask in MASKS:
            fits = (size[item] >= SHORTEST_ITEM) & (at + len(mask) <= self.first[item + 1])
            keys.append(seeds(self.hash, mask)[fits])
            places.append(at[fits])
        self.size = size
        self.short = [int(n) for n in np.unique(size) if short_items and 0 < n < SHORTEST_ITEM]
        for n in self.short:
            first = self.first[:-1][size == n]
            keys.append(seeds(self.hash, "1" * n, whole=True)[first])
            places.append(first)
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places, self.item = keys[order], places[order], item
        self.bits = np.uint64(64 - max(20, int(len(keys)).bit_length() + 5))
        self.seen = np.zeros(1 << (64 - int(self.bits)), bool)
        self.seen[keys >> self.bits] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a position in ``hashes`` and one in the items with a seed in common."""
        here, there = [], []
        for own in [*(seeds(hashes, mask) for mask in MASKS), *(seeds(hashes, "1" * n, whole=True) for n in self.short)]:
            at = np.flatnonzero(self.seen[own >> self.bits])
            low, high = (np.searchsorted(self.keys, own[at], side) for side in ("left", "right"))
            n = high - low
            here.append(np.repeat(at, n))
            there.append(self.places[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return np.concatenate(here), np.concatenate(there)


def best_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """The run with the best score of equal words against others, the longest of such: its start, end and equal words."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
    least = np.minimum.accumulate(score)
    end = len(equal) - int(np.argmax((score - least)[::-1]))
    start = int(np.argmin(score[:end + 1]))
    return start, end, int(equal[start:end].sum())


def _find(index: SeedIndex, batch: pa.RecordBatch) -> dict[tuple[int, int], tuple]:
    """The best overlap of each row of a batch with each item, as ``(equal words, first word, words)``."""
    best: dict[tuple[int, int], tuple] = {}
    for row, offsets, data in text_blocks(batch.column(1)):
        found = words(offsets, data, PUNCTUATION)
        here, there = index.hits(found.hash)
        doc = np.searchsorted(found.first, here, "right") - 1
        item = index.item[there]
        whole = index.size[item] < SHORTEST_ITEM
        # Of a short item only the first place in a text is of interest, however often it occurs.
        inside = np.flatnonzero(whole & (here + index.size[item] <= found.first[doc + 1]))
        inside = inside[np.argsort(here[inside], kind="stable")]
        _, first = np.unique(np.stack([doc[inside], item[inside]]), axis=1, return_index=True)
        for at in inside[first]:
            size = int(index.size[item[at]])
            best[row + int(doc[at]), int(item[at])] = (size, int(here[at] - found.first[doc[at]]), size)
        passages = np.stack([doc, here - there, item])[:, ~whole]
        for d, shift, item in np.unique(passages, axis=1).T.tolist():
            low = max(index.first[item], found.first[d] - shift)
            high = min(index.first[item + 1], found.first[d + 1] - shift)
            start, end, equal = best_overlap(index.hash[low:high] == found.hash[low + shift:high + shift])
            if equal >= min(LEAST_WORDS, 0.75 * (index.first[item + 1] - index.first[item])):
                place = (equal, int(low + shift + start - found.first[d]), end - start)
                best[row + d, item] = max(best.get((row + d, item), place), place, key=lambda p: (p[0], -p[1]))
    return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, short_items: bool = False) -> DataFrame:
    """Find the documents that hold a passage of ``benchmark(item_id, text)``, also with some words replaced.

    Words are runs of letters and digits, compared without the case of A-Z. Seeds of six words, with gaps
    where words may differ, are looked up in an index of the items; each hit is then verified by comparing
    the texts around it word by word. Returns a row per document and item: ``doc_id``, ``item_id``,
    ``first_word`` (its place in the document), ``n_words`` and ``n_equal``.

    Items come to the tasks in blocks of bounded size, each of which is matched with every document. Of
    items with equal texts the one with the least id stands for all. Items of eight words or more are
    found with any one word replaced. Shorter ones match only with ``short_items``, and then as whole sequences, at
    their first place in a text; ordinary text holds many of them by chance. NULL and empty texts match nothing. Rows that repeat a document are reported each.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (5 * BLOCK_WORDS)))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(SeedIndex([tuple(r) for r in rows], short_items))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                hits = [(ids[row], shared.value.ids[item], at, n, equal)
                        for (row, item), (equal, at, n) in sorted(_find(shared.value, batch).items())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*hits)) or [[]] * 5],
                                                 ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        part = docs.select("doc_id", "text").mapInArrow(match, SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found
