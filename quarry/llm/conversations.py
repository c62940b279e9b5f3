"""The trie of all conversations: which openings they share, and how many words a cache of these would save.

Conversations are sorted by their turns and dealt to shards in that order, so that those with a common opening lie
side by side. Each shard finds the nodes of its part; nodes at its ends may go on in the next shard and are put
together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

#: A shard's turns take about 100 bytes each in memory.
SHARD_TURNS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"

SHARD_SCHEMA = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
                "saved_tokens bigint, ends_sha256 string, key binary, parent_key binary, shard int, first boolean, "
                "last boolean, words bigint, length bigint, ends string")


@dataclass
class Paths:
    """Conversations as rows of a matrix of turn ids, padded behind their last turn. The padding is never stored."""

    ids: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    turns: np.ndarray  # two hashes of each turn
    words: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Paths | None:
        found = [b for b in batches if len(b)]
        if not found:
            return None
        flat = [b.column(1).flatten() for b in found]
        lengths = np.concatenate([b.column(1).value_lengths().to_numpy() for b in found]).astype(np.int64)
        a, b, words = (np.concatenate([f.field(i).to_numpy(zero_copy_only=False) for f in flat]) for i in range(3))
        return cls(np.concatenate([b.column(0).to_numpy() for b in found]), lengths, np.cumsum(lengths) - lengths, np.stack([a, b]), words)

    def column(self, rows: np.ndarray, depth: int) -> np.ndarray:
        return self.turns[:, self.starts[rows] + depth - 1]

    def sort(self) -> None:
        """Order the rows by their turns and then by id, from the last column to the first.

        A column needs only the rows that reach it: shorter ones hold padding there, which comes first.
        """
        order = np.lexsort([self.ids, self.lengths])
        ends = np.searchsorted(self.lengths[order], np.arange(self.lengths.max() + 2))
        rows = order[:0]
        for depth in range(self.lengths.max(), 0, -1):
            rows = np.concatenate([order[ends[depth]:ends[depth + 1]], rows])
            a, b = self.column(rows, depth)
            rows = rows[np.lexsort([b, a])]
        rows = np.concatenate([order[:ends[1]], rows])
        self.ids, self.lengths, self.starts = self.ids[rows], self.lengths[rows], self.starts[rows]

    def keys(self, row: int) -> list[bytes]:
        """A name for each node on a conversation's path, from the root on."""
        digest = hashlib.blake2b(digest_size=16)
        found = [digest.digest()]
        for turn in self.turns[:, self.starts[row]:self.starts[row] + self.lengths[row]].T:
            digest.update(turn.tobytes())
            found.append(digest.digest())
        return found


def _id_list(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def shard_nodes(paths: Paths) -> dict[str, np.ndarray | list]:
    """All nodes of one shard's conversations, parents before children, as columns of ``SHARD_SCHEMA`` but ``shard``."""
    paths.sort()
    n = len(paths.ids)
    changed, node = np.zeros(n, bool), np.zeros(n, np.int64)
    levels = [{"conv_id": paths.ids.min(keepdims=True), "n_convs": np.array([n]), "parent": np.array([-1]), "words": np.array([0])}]
    total, rows = 1, np.arange(n)
    for depth in range(1, paths.lengths.max() + 1):
        rows = rows[paths.lengths[rows] >= depth]
        turns = paths.column(rows, depth)
        # Once two neighbours differ they belong to different nodes at every later turn.
        changed[rows[1:]] |= (turns[:, 1:] != turns[:, :-1]).any(axis=0) | (np.diff(rows) > 1)
        changed[rows[0]] = True
        starts = np.flatnonzero(changed[rows])
        levels.append({"conv_id": np.minimum.reduceat(paths.ids[rows], starts), "n_convs": np.diff(starts, append=len(rows)),
                       "parent": node[rows[starts]], "words": paths.words[paths.starts[rows[starts]] + depth - 1]})
        node[rows] = total + np.cumsum(changed[rows]) - 1
        total += len(starts)
    out = {c: np.concatenate([level[c] for level in levels]) for c in levels[0]}
    parent = out.pop("parent")
    children = np.bincount(parent[1:], minlength=total)
    leaves, saved = (children == 0).astype(np.int64), (out["n_convs"] - 1) * out["words"]
    first = np.cumsum([0] + [len(level["words"]) for level in levels])
    for at, end in zip(first[-2:0:-1], first[:1:-1]):  # from the deepest level up
        np.add.at(leaves, parent[at:end], leaves[at:end])
        np.add.at(saved, parent[at:end], saved[at:end])

    def along(row: int) -> list[int]:
        up = [int(node[row])]
        while up[-1]:
            up.append(int(parent[up[-1]]))
        return up[::-1]

    keys = {}
    ends_of_shard = [dict(zip(along(row), paths.keys(row))) for row in (0, n - 1)]
    for path in ends_of_shard:
        keys |= path
    texts, hashes = [None] * total, [hashlib.sha256(b"").hexdigest()] * total
    bounds = np.flatnonzero(np.diff(node, prepend=-1, append=-1))
    for start, end in zip(bounds[:-1], bounds[1:]):
        at, listed = int(node[start]), _id_list(paths.ids[start:end])
        if at in keys:
            texts[at] = listed
        else:
            hashes[at] = hashlib.sha256(listed.encode()).hexdigest()
    return out | {
        "depth": np.repeat(np.arange(len(levels)), np.diff(first)), "parent_conv_id": pa.array(out["conv_id"][parent], mask=parent < 0),
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": hashes, "ends": texts,
        "key": [keys.get(i) for i in range(total)], "parent_key": [keys.get(i) for i in parent.tolist()],
        "first": [i in ends_of_shard[0] for i in range(total)], "last": [i in ends_of_shard[1] for i in range(total)],
        "length": np.full(total, paths.lengths[-1])}


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = Paths.read(batches)
    if paths:
        columns = shard_nodes(paths)
        columns["shard"] = np.full(len(columns["depth"]), TaskContext.get().partitionId(), np.int32)
        names = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
        kinds = {"key": pa.binary(), "parent_key": pa.binary(), "ends": pa.string()}
        yield from pa.table({c: pa.array(columns[c], kinds.get(c)) for c in names}).to_batches(10_000)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's lists, which arrive in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for new, listed in zip(batch.column(0).to_pylist(), batch.column(1)):
            if new != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = new, hashlib.sha256(listed.as_py().encode())
            else:
                digest.update(b"," + listed.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["key", "hash"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "hash"])


def _rejoined(ends: DataFrame) -> DataFrame:
    """The nodes at the ends of shards, each put together from its parts.

    What two shards both counted is taken off once for every bound that a node crosses: a shared child, and a last
    conversation that only looked like a leaf. Words of shared turns are saved once more.
    """
    shards = ends.select("shard").distinct()
    after = shards.select(F.col("shard").alias("before"), F.lead("shard").over(Window.orderBy("shard")).alias("shard")).where("shard is not null")
    left = ends.where("last").select(F.col("shard").alias("before"), "key", "length")
    shared = ends.where("first").drop("length").join(after, "shard").join(left, ["before", "key"])
    bound = Window.partitionBy("shard")
    deepest = F.max("depth").over(bound)
    below = F.sum("words").over(bound.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0))
    twice = shared.select("key", "depth", "conv_id", "parent_key", F.lit(0).alias("n_convs"), (-(F.col("depth") < deepest).cast("int")).alias("n_children"),
                          (-(F.col("length") == deepest).cast("int")).alias("n_leaves"), below.alias("saved_tokens"))
    hashes = (ends.where("ends is not null").select("key", "ends", "shard").repartition("key").sortWithinPartitions("key", "shard")
              .select("key", "ends").mapInArrow(_hash_lists, "key binary, hash string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return (ends.select(twice.columns).unionByName(twice).groupBy("key", "depth", "parent_key").agg(F.min("conv_id").alias("conv_id"), *sums)
            .join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("hash", F.sha2(F.lit("").cast("binary"), 256))))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) to whole conversations.

    ``turns`` has ``conv_id bigint``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    ``turn``, NULL first; equal numbers are ordered by a hash of their content. NULL roles and texts count as empty.
    ``members`` lists the ``conv_id`` of all conversations, for those without turns. Rows without ``conv_id`` are ignored.

    Returns per node ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (over its subtree,
    the words of each node's last turn times its members but one) and ``ends_sha256`` (of the comma-joined ids, in
    ascending order, of the members that end there). Without conversations there are no rows.

    Texts are hashed where they are read. A task holds the turn hashes of one shard, and those of one conversation,
    never a node's members: a conversation that occurs a million times is spread over shards by id.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    rows = turns.select("conv_id", turn.alias("item"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    path = F.transform(F.sort_array(F.collect_list("item")), lambda x: F.struct(x["a"], x["b"], x["words"]))
    paths = stored(rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path")), "paths")
    size = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_TURNS))
    nodes = stored(paths.repartitionByRange(shards, "path", "conv_id").mapInArrow(_shard, SHARD_SCHEMA), "trie")
    ends = stored(_rejoined(nodes.where("key is not null")), "trie-ends")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = ends.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key is null")
    return (inner.where("parent_key is null").select(columns)
            .unionByName(inner.where("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key").select(columns))
            .unionByName(ends.join(parents, "parent_key", "left").select(columns)))
