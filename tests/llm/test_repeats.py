from collections import Counter

from quarry.llm.repeats import LENGTH, remove_repeats, repeat_report
from tests.llm.made_up import documents, sentences


def expected(texts: list[bytes]) -> list[tuple[list[tuple[int, int]], bytes]]:
    """The removed runs and the rest of each text, by counting every window."""
    seen = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        cut = bytearray(len(t) + 2)
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i:i + LENGTH]] > 1:
                cut[i + 1:i + LENGTH + 1] = b"\1" * LENGTH
        edges = [i for i in range(len(t) + 1) if cut[i] != cut[i + 1]]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, c in zip(t, cut[1:]) if not c)))
    return out


def test_equals_counting_every_window(spark):
    shared, other = sentences(1, 90), sentences(2, 60)
    texts = [
        sentences(3, 50) + shared + sentences(4, 40), shared[7:] + sentences(5, 30), sentences(6, 80), "a" * 450,
        sentences(7, 10) + other + "é" + other, "", None, "short", "ü" * 99 + sentences(8, 40), "ü" * 101 + "x", "ü" * 100 + "yé",
        shared[:LENGTH], sentences(9, 5) + shared[:LENGTH - 1] + "?", sentences(6, 80),
    ]
    found = {r.doc_id: r for r in remove_repeats(documents(spark, dict(enumerate(texts)))).collect()}
    assert len(found) == len(texts)
    for i, (spans, kept) in enumerate(expected([(t or "").encode() for t in texts])):
        assert ([tuple(s) for s in found[i].spans], bytes(found[i].kept)) == (spans, kept), i


def test_repeated_rows_and_missing_ids_are_documents_of_their_own(spark):
    text = sentences(1, 60)
    rows = repeat_report(documents(spark, [(1, text), (1, text), (None, sentences(2, 60))])).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in rows) == [(0, 0, 0), (1, len(text), 1), (1, len(text), 1)]


def test_empty_table(spark):
    assert repeat_report(documents(spark, [])).count() == 0
