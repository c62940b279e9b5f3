from quarry.llm.benchmark_leaks import benchmark_leaks
from tests.llm.made_up import documents, sentences


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string, source string")


def test_finds_passages_with_replaced_words_and_leaves_others_alone(spark):
    item = sentences(100, 40)
    words = item.split(" ")
    words[7::9] = ["changed"] * len(words[7::9])
    texts = {i: sentences(i, 300) for i in range(20)}
    texts |= {50: sentences(50, 200) + "\n" + item.upper() + "! " + sentences(51, 200), 51: sentences(52, 30) + " " + " ".join(words),
              52: None, 53: "", 54: " ".join(item.split(" ")[:9]), None: item}
    found = benchmark_leaks(documents(spark, texts), items(spark, [
        (1, item, "x"), (2, item, "x"), (3, sentences(101, 40), "x"), (4, None, "x"), (5, "too short", "x"), (None, None, None)]))
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {50, 51, None} and {r.item_id for r in rows.values()} == {1}
    assert (rows[50].first_word, rows[50].n_words, rows[50].n_equal) == (200, 40, 40)
    assert rows[51].n_equal >= 30


def test_empty_tables(spark):
    some = documents(spark, {1: sentences(1, 30)})
    assert benchmark_leaks(some, items(spark, [])).count() == 0
    assert benchmark_leaks(documents(spark, []), items(spark, [(1, sentences(1, 30), "x")])).count() == 0


def test_short_items_and_single_replaced_words(spark):
    eight, nine = "one two three four five six seven eight", "red blue green grey pink brown black white gold"
    texts, expected = {}, set()
    for number, item in ((1, eight), (2, nine)):
        for at in range(len(item.split())):
            words = item.split()
            words[at] = "changed"
            texts[100 * number + at] = f"{sentences(at, 30)} {' '.join(words)} {sentences(at + 50, 30)}"
            expected.add((100 * number + at, number))
    texts |= {1: "Well, To be OR not; to be or not!", 2: "to be or", 3: "not", 4: "x to be or"}
    table = items(spark, [(1, eight, "x"), (2, nine, "x"), (3, "to be or not", "x"), (4, "", "x")])
    found = benchmark_leaks(documents(spark, texts), table, short_items=True).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(1, 3)}
    assert [(r.first_word, r.n_words, r.n_equal) for r in found if r.doc_id == 1] == [(1, 4, 4)]
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(documents(spark, texts), table).collect()} == expected
