from quarry.llm.lines import drop_repeated_chunks
from tests.llm.made_up import documents, sentences


def lines(seed: int, n: int) -> list[str]:
    return [sentences(1000 * seed + i, 8) for i in range(n)]


def test_repeated_passages_go_but_for_the_first(spark):
    shared = lines(1, 40)
    texts = {i: "\n".join(lines(i + 10, 5 + i) + shared + lines(i + 50, 7)) for i in range(1, 6)}
    texts |= {20: "\n".join(lines(99, 30)), 21: None, 22: "", 23: "\n\n\n\n", 24: "\n\n\n\n", 25: "one line", 26: "one line"}
    found = {r.doc_id: r for r in drop_repeated_chunks(documents(spark, texts)).collect()}
    for i, text in texts.items():
        if i in (2, 3, 4, 5):
            left = found[i].text.split("\n")
            own = lines(i + 10, 5 + i) + lines(i + 50, 7)
            assert found[i].n_removed == 40 and len(left) == found[i].n_lines - found[i].n_removed
            assert left == own
        else:
            assert found[i].text == text and found[i].n_removed == 0
    assert found[21].n_lines == 0 and found[1].others.source == "s"


def test_every_removed_chunk_stays_once_within_a_text(spark):
    passage = lines(3, 30)
    row = drop_repeated_chunks(documents(spark, {1: "\n".join(passage + passage)})).first()
    assert row.text.split("\n") == passage and row.n_removed == 30


def test_short_passages_and_copies_go_whole(spark):
    texts, left = {}, {}
    for n in range(1, 8):
        passage, own = lines(n, n), [lines(100 + 10 * n + i, 6) for i in range(2)]
        texts |= {10 * n + i: "\n".join(own[i][:3] + passage + own[i][3:]) for i in range(2)}
        left |= {10 * n: texts[10 * n], 10 * n + 1: "\n".join(own[1]) if n > 1 else texts[10 * n + 1]}
    texts |= {100: texts[30], 101: "a b\n\nc d\n", 102: "e\n\na b\n\nc d\n\nf", 103: "g\n\na b\n\nh"}
    left |= {100: "", 101: texts[101], 102: "e\n\n\nf", 103: texts[103]}
    found = {r.doc_id: r for r in drop_repeated_chunks(documents(spark, texts)).collect()}
    assert {i: r.text for i, r in found.items()} == left
    assert found[71].n_removed == 7 and found[100].n_removed == found[100].n_lines == 9


def test_odd_rows(spark):
    text = "\n".join(lines(4, 20))
    rows = drop_repeated_chunks(documents(spark, [(None, text), (2, text)])).collect()
    assert [r.text for r in rows] == [text, text]
    assert drop_repeated_chunks(documents(spark, [])).count() == 0


def test_no_python_runs_on_the_data(spark):
    plan = drop_repeated_chunks(documents(spark, {1: "a\nb"}))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
