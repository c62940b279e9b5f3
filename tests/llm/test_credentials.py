import base64
import hashlib
import random
import re
import string

from quarry.llm.credentials import ASSIGN, default_vocabulary, find_secrets, secret_report
from tests.llm.made_up import documents, sentences

# All credentials here are made up for the tests.
ACCESS = "AKIA" + "Q7" * 8
RANDOM = "xK9fQ2vLz7Rt4WmB8nYc3HsJ"


def test_known_patterns_and_random_strings(spark):
    digest = hashlib.sha256(b"x").hexdigest()
    texts = {
        1: f'é PASSWORD = "hunter22", then token:abc and {ACCESS}.', 2: f"id {digest} done", 3: f"see {RANDOM} here",
        4: "uuid 123E4567-E89B-12D3-A456-426614174000 internationalization", 5: None, 6: "", 7: "api_key=api_key=secret1", 8: sentences(1, 2000),
    }
    rows = {r.doc_id: r for r in secret_report(documents(spark, texts), default_vocabulary()).collect()}
    start = texts[1].index("AKIA")
    assert rows[1].spans == f"assign:2:{texts[1].index('22') + 2},access:{start}:{start + 20}"
    assert rows[1].base_sha256 == hashlib.sha256(rows[1].spans.encode()).hexdigest()
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 1, 0)
    assert rows[2].spans == "hex:3:67" and rows[2].n_hex == 1
    assert rows[3].spans == f"random:4:{4 + len(RANDOM)}" and rows[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[7].spans == "assign:0:23"
    assert all(rows[i].spans == "" for i in (4, 5, 6, 8))


def test_random_letters_of_one_case():
    draw = random.Random(5)
    found = {"lower": 0, "upper": 0, "capitalize": 0}
    for _ in range(200):
        key = "".join(draw.choices(string.ascii_lowercase, k=16))
        for case in found:
            found[case] += find_secrets(f"use {getattr(key, case)()} here", default_vocabulary()) == [(4, 3, 20)]
    assert min(found.values()) >= 160, found
    words = "internationalization characteristically Wissenschaftsgeschichte responsabilidades institutionnellement"
    assert find_secrets(words, default_vocabulary()) == []


def test_repeated_rows_and_empty_table(spark):
    assert secret_report(documents(spark, [(1, ACCESS), (1, ACCESS), (None, ACCESS)]), default_vocabulary()).where("n_access = 1").count() == 3
    assert secret_report(documents(spark, []), default_vocabulary()).count() == 0


def test_public_identifiers_and_random_strings_of_several_parts():
    digest = base64.b64encode(hashlib.sha256(b"x").digest()).decode()
    public = [f"sha256-{digest}", "2027-01-10T13-58-38Z", "20270110T135838Z", "docs/v1_2/api_ref-3", "src/main/resources/config2", "MAX_RETRY_COUNT_LIMIT"]
    assert {text: find_secrets(text, default_vocabulary()) for text in public} == {text: [] for text in public}
    for text in ("kqzx-vbnw-jfpt-wqzk", "xK9f-Q2vLz7_Rt4WmB8nYc3H", digest):
        assert find_secrets(text, default_vocabulary()) == [(0, 3, len(text))], text


def by_definition(text: str) -> list[tuple[int, int, int]]:
    """The known patterns, one position after the other, without shortcuts."""
    found = []
    for kind, pattern, least in ((0, ASSIGN, 6), (1, re.compile("AKIA([A-Z0-9]+)"), 16), (2, re.compile("([0-9a-f]+)"), 24)):
        at = 0
        while at < len(text):
            m = pattern.match(text, at)
            if m and len(m[m.re.groups]) >= least:
                found.append((m.start(), kind, m.end()))
            at = m.end() if m else at + 1
    return sorted(found)


def test_known_patterns_equal_a_plain_search():
    draw = random.Random(3)
    pieces = ["password", "Token", "api_key", "apikey", "=", ":", " ", "'", '"', "AKIA", "Q7", "0af3" * 3, "b1" * 5, "x", ".", "é", "secret", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 25)))
        assert [s for s in find_secrets(text, default_vocabulary()) if s[1] < 3] == by_definition(text), text


def test_a_long_text_with_many_keys():
    text = " ".join(f"token={i:06d} {RANDOM}" for i in range(20_000))
    assert len(find_secrets(text, default_vocabulary())) == 40_000
