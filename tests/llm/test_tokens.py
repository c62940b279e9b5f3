"""Encoding, token files and packing: every id must come back, in order and once."""

import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm.packing import best_cuts, pack
from quarry.llm.token_files import document_starts, token_file_index, write_token_files
from quarry.llm.tokens import default_tokenizer, word_encoder
from tests.llm.made_up import documents, sentences

TEXTS = {3: "Hello, World! Don't stop.", 1: "", 2: None, 9: sentences(1, 9000), 7: "Ünḯcode ΣΑΣ 中文 🙂 <|endoftext|>\r\n\tx", 8: sentences(2, 700)}


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("aZé'.,!-_ \n\t0ΣİſK<|>", max_size=40) | st.text("JHTWYAaj \u030c\u0331\u0308\u030a\u0301", max_size=12))
@example("J\u030c").via("a small letter with this mark is one character, a capital is two")
@example("H\u0331 T\u0308 W\u030a Y\u030a")
def test_word_encoder_gives_the_ids_of_whole_texts(text):
    encoder = word_encoder(default_tokenizer())
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == struct.pack(f"<{len(whole)}I", *whole)


def test_token_files_read_back(spark, encode):
    rows = token_file_index(documents(spark, TEXTS), default_tokenizer()).orderBy("doc_id").collect()
    start = 0
    assert [r.doc_id for r in rows] == sorted(TEXTS)
    for r in rows:
        ids = [*encode(TEXTS[r.doc_id]), 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert token_file_index(documents(spark, []), default_tokenizer()).count() == 0


def test_ids_are_not_shuffled_to_find_where_documents_start(spark, tmp_path, capsys):
    write_token_files(documents(spark, TEXTS), str(tmp_path / "ids"), default_tokenizer())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        document_starts(spark, str(tmp_path / "ids")).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("size", [64, 4096])
def test_packing_keeps_every_id_once(spark, encode, size):
    rows = pack(documents(spark, [*TEXTS.items(), (None, "no id")]).coalesce(2), default_tokenizer(), size).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    for doc_id, text in [*TEXTS.items(), (None, "no id")]:
        ids = [*encode(text), 2]
        assert b"".join(p for _, p in sorted(pieces[doc_id])) == struct.pack(f"<{len(ids)}I", *ids)
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= size
        padding += size - at if at & (at - 1) else 0
    assert padding <= 0.2 * sum(len(r.ids) // 4 for r in rows)


def test_packing_of_an_empty_table(spark):
    assert pack(documents(spark, []), default_tokenizer()).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=30))
def test_cuts_cost_least(steps):
    at = np.cumsum([0] + [s for s, _ in steps])
    penalty, size = np.array([0] + [p for _, p in steps]), 20
    cost = [0]
    for j in range(1, len(at)):
        cost.append(min(cost[i] + size - int(at[j] - at[i]) + int(penalty[j]) for i in range(j) if at[j] - at[i] <= size))
    cuts = [0, *best_cuts(at, penalty, size)]
    where = {int(a): int(p) for a, p in zip(at, penalty)}
    assert all(0 < b - a <= size for a, b in zip(cuts, cuts[1:])) and cuts[-1] == at[-1]
    assert sum(size - (b - a) + where[b] for a, b in zip(cuts, cuts[1:])) == cost[-1]
