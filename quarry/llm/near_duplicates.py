"""Near-duplicate documents by one-permutation MinHash, with every link confirmed on the full word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import constants, mix, shingles, text_blocks, words
from quarry.llm.tables import stored
from quarry.operators.graph import connected_components

WIDTH = 5
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: In buckets of up to so many texts, all that the stars leave unconnected are compared with each other; in larger ones,
#: those that share a rare shingle.
CROWD = 64

_EDGES = (np.arange(BINS, dtype=np.uint64) * np.uint64((1 << 64) // BINS))
#: For each bin, the order in which it looks at the others for a value when it is empty.
_TURN = mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS)
_FACTOR = constants(ROWS, 3)
_BAND = constants(BANDS, 4)


def band_hashes(shingle_set: np.ndarray) -> np.ndarray:
    """The band hashes of a sorted array of distinct shingle hashes.

    One permutation: the hash range is cut into bins and each bin keeps its least hash. Optimal
    densification: an empty bin takes the value of the first non-empty bin in an order of its own,
    so that two sets agree in any bin with a probability equal to their similarity.
    """
    at = np.searchsorted(shingle_set, _EDGES)
    full = np.diff(at, append=len(shingle_set)) > 0
    values = shingle_set[np.minimum(at, len(shingle_set) - 1)]
    if not full.all():
        filled = np.flatnonzero(full)
        values[~full] = values[filled[_TURN[~full][:, filled].argmin(axis=1)]]
    return mix((values.reshape(BANDS, ROWS) * _FACTOR).sum(axis=1, dtype=np.uint64) + _BAND)


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch of ``(doc_id, text)``."""
    for _, offsets, data in text_blocks(batch.column(1)):
        values, first = shingles(words(offsets, data), WIDTH)
        for i, j in zip(first[:-1], first[1:]):
            yield np.unique(values[i:j])


def _signed(values: np.ndarray | list) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, a, b, bands = [], [], [], []
        for s in _sets(batch):
            sizes.append(len(s))
            a.append(s.sum(dtype=np.uint64))
            b.append(mix(s).sum(dtype=np.uint64))
            bands.append(band_hashes(s) if len(s) else np.zeros(0, np.uint64))
        at = np.cumsum([0] + [len(x) for x in bands], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(_signed(a)), pa.array(_signed(b)),
             pa.ListArray.from_arrays(at, _signed(np.concatenate(bands) if bands else []))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_sets(batch))
        at = np.cumsum([0] + [len(x) for x in sets], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(at, _signed(np.concatenate(sets) if sets else []))],
            ["doc_id", "shingles"])


def _confirmed(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets have a Jaccard similarity of ``similarity`` or more."""
    # The list of documents grows with the corpus, so it is spread by id and never sent to every task.
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    sets = docs.select("doc_id", "text").join(needed, "doc_id", "left_semi").mapInArrow(
        _spell_out, "doc_id bigint, shingles array<bigint>")
    both = F.size(F.array_intersect("sa", "sb"))
    either = F.size("sa") + F.size("sb") - both
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
            .where(both * 100 >= either * round(similarity * 100)).select("a", "b"))


def _sharing_rare_shingles(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs of ``texts`` of different groups that can be similar enough, whatever buckets they share.

    Two sets that share most of their shingles share one of the first few in any common order. Here, shingles that
    occur in one group only come first, since they cannot lead to another group, and then the rarest. So texts made from
    one template meet only if they share more than the template. Where in the two sets a shared shingle stands bounds
    how much they have in common.
    """
    share = round(similarity * 100)
    sets = docs.select("doc_id", "text").join(texts.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi").mapInArrow(
        _spell_out, "doc_id bigint, shingles array<bigint>").withColumnRenamed("doc_id", "node").join(texts.hint("merge"), "node")
    # Rows that share an id are told apart by their sets.
    rows = stored(sets.select("node", "component", F.xxhash64("shingles").alias("set"), F.size("shingles").cast("bigint").alias("size"),
                              F.explode("shingles").alias("shingle")), "shingles")
    across = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low <> high").select("shingle", "n")
    # The smaller set of a pair has a larger part of it in common than the larger one, so fewer of its shingles are looked up.
    size = F.col("size")
    of_smaller, of_larger = (size - F.ceil(size * part / F.lit(whole)) + 1 - F.col("own") for part, whole in ((2 * share, 100 + share), (share, 100)))
    first = stored(
        rows.join(across, "shingle").groupBy("node", "component", "set", "size").agg(
            F.count(F.lit(1)).alias("others"), F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ordered"))
        .withColumn("own", size - F.col("others")).where(of_larger > 0)
        .select("node", "component", "size", "own", F.slice("ordered", F.lit(1), of_larger.cast("int"))["shingle"].alias("shingles")), "rare")
    first = first.select("node", "component", "size", "own", F.posexplode("shingles").alias("at", "shingle"))
    smaller, larger = (some.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "size", "own", "at")])
                       for some, side in ((first.where(F.col("at") < of_smaller), "a"), (first, "b")))
    rest = F.least(F.expr("size_a - own_a - at_a"), F.expr("size_b - own_b - at_b"))
    return (smaller.join(larger, "shingle").where("component_a <> component_b and size_a <= size_b")
            .where((F.col("size_a") * 100 >= F.col("size_b") * share) & (rest * (100 + share) >= F.expr("size_a + size_b") * share))
            .select(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")).distinct())


def _unconnected(docs: DataFrame, shared: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """The pairs of texts that share a bucket, lie in different groups and may be similar enough."""
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    texts = shared.join(groups, "node", "left").select(
        "bucket", "n", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    few = texts.where(F.col("n") <= CROWD)
    one, other = (few.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n_shingles", "component")]) for side in "ab")
    size_a, size_b = F.col("n_shingles_a"), F.col("n_shingles_b")
    pairs = (one.join(other, "bucket").where("node_a > node_b and component_a <> component_b")
             .where(F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * round(similarity * 100))
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    many = texts.where(F.col("n") > CROWD)
    divided = many.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    crowded = stored(many.join(divided, "bucket", "left_semi").select("node", "component").distinct(), "crowded")
    if not crowded.isEmpty():
        pairs = pairs.unionByName(_sharing_rare_shingles(docs, crowded, similarity))
    return pairs.distinct()


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of their word shingles of ``similarity`` or more.

    ``docs`` has ``doc_id bigint`` and ``text string``; other columns are ignored. Words are separated
    by ASCII white space and compared without the case of A-Z. Returns per row ``doc_id``, ``n_shingles``,
    ``component_id`` (the least ``doc_id`` that links lead to) and ``kept`` (whether that is its own).

    Rows with equal sets count as one text from the start, so thousands of copies cost no more than one.
    In each band's bucket, texts are first compared with two centres only: the text that shares most buckets
    with others, which is what near copies were copied from, and the one with the least id. This joins most
    groups. Texts of a bucket that are still in different groups, such as pairs of copies of one template, are then
    compared with each other. If the bucket holds more than ``CROWD`` texts, only those that share one of their rarest
    shingles are: others cannot be similar enough, so no link between texts of a bucket is missed.

    NULL and empty texts, and rows without ``doc_id``, link with nothing and are kept. Rows that share
    a ``doc_id`` are one document of the graph.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    texts = signed.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("node"))
    members = (signed.join(texts.withColumnRenamed("node", "doc_id"), ["doc_id", *same], "left_semi")
               .select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("bucket")))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least")).where("n > 1")
    shared = stored(members.join(sizes, "bucket"), "buckets")
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = shared.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    stars = stored(shared.join(centres, "bucket")
                   .select(F.col("node").alias("a"), F.explode(F.array("centre", "least")).alias("b")).where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    # Copies of a text under other ids are linked with its least id as they are.
    copies = signed.join(texts, same).where("doc_id <> node").select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    links = stored(_confirmed(docs, stars, similarity).toDF("src", "dst"), "links")
    apart = stored(_unconnected(docs, shared, links, similarity), "pairs")
    links = links.unionByName(stored(_confirmed(docs, apart, similarity).toDF("src", "dst").unionByName(copies), "links"))
    found = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))
