import random
import re
from itertools import combinations

import pytest

from quarry.llm.near_duplicates import near_duplicates
from tests.llm.made_up import documents, sentences


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text: str, seed: int, changes: int) -> str:
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_equals_comparing_all_pairs(spark):
    texts = [sentences(i, 150) for i in range(30)]
    texts += [edited(texts[i % 6], i, 1 + i % 5) for i in range(60)]
    texts += [texts[0], texts[0].upper().replace(" ", "\n\t"), None, "", "  \n", "two words", "Two  Words", "two words more", " "]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, dict(enumerate(texts)))).collect()}
    for i, (words, least) in enumerate(zip(sets, component)):
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (len(words), least, least == i), i


def test_odd_rows(spark):
    text = sentences(1, 40)
    rows = near_duplicates(documents(spark, [(5, text), (5, text), (None, text), (7, text), (9, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False), (9, 9, True)]
    assert near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("crowd", [64, 4])
def test_pairs_made_from_one_template(spark, monkeypatch, crowd):
    """All texts share their buckets, but only the two of a pair, and some others by chance, are alike."""
    monkeypatch.setattr("quarry.llm.near_duplicates.CROWD", crowd)
    draw = random.Random(2)
    template = [f"w{draw.randrange(5000)}" for _ in range(1200)]

    def changed(words, times):
        words = list(words)
        for at in draw.sample(range(len(words)), times):
            words[at] = f"x{draw.randrange(10 ** 9)}"
        return words

    texts = {}
    for i in range(150):
        base = changed(template, 22)
        texts[2 * i], texts[2 * i + 1] = (" ".join(changed(base, 15)) for _ in range(2))
    sets = {i: {tuple(w[j:j + 5]) for j in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    assert 100 < len(links) < 1000 and len(set(group.values())) > 20
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()} == group
