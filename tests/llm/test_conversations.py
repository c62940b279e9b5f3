import hashlib
import random

import pytest

from quarry.llm.conversations import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, key string, words int"


def plain_trie(conversations):
    """Every prefix of every conversation, one after another."""
    nodes = {}
    for i, path in conversations.items():
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append(i)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(members) if len(conversations[i]) == len(path))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                    sum(len(p) == len(path) + 1 for p in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(conversations):
    return [(i, n, r, t, "k", 1) for i, path in conversations.items() for n, (r, t) in enumerate(path)]


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_plain_trie_over_many_shards(spark, seed):
    draw = random.Random(seed)
    vocabulary = [("user", "a b c"), ("user", ""), ("", "a b c"), ("assistant", "d\te f g"), ("system", "x")]
    conversations = {i: tuple(draw.choice(vocabulary) for _ in range(draw.choice([0, 1, 2, 3, 5]))) for i in range(60)}
    common = tuple(vocabulary[:3])
    conversations |= {i: common for i in range(1000, 1040)}  # one conversation many times over
    conversations |= {2000: common * 30, 2001: common * 30 + common[:1]}
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
    members = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for shards in ("1", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", shards)
            assert found(prefix_trie(turns, members)) == plain_trie(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_nulls_order_and_no_conversations(spark):
    rows = [(1, 2, "user", "late", "k", 1), (1, None, None, None, "k", 1), (2, 5, "", "", "k", 1), (None, 1, "user", "lost", "k", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_trie(turns)) == plain_trie({1: (("", ""), ("user", "late")), 2: (("", ""),)})
    assert prefix_trie(turns.where("false")).count() == 0
    nobody = prefix_trie(turns.where("false"), turns.select("conv_id")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in nobody] == [(1, 0, 2, 1)]
