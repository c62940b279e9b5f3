import time

from quarry.llm.pages import extract, main_texts
from tests.llm.made_up import sentences

PAGE = """<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>{title}</h1><p>{first}<p>A &amp; B&nbsp;<b>bold</b>
 &#8364;5<script>var x = "<p>no</p>";</script></p><div class="ad">Buy</div><form>Name <input></form></article>
<div id="comments"><p>{first} says a reader</p></div><aside>More</aside><footer>(c)</footer></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, rule int")


def test_main_text_without_what_surrounds_it(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(title=f"Title {i}", first=sentences(i, 40)), "x", 1) for i in range(15)]
    rows.append((99, None, PAGE.format(title="Alone", first="Only  this\n one"), "x", 1))
    found = {r.page_id: r for r in main_texts(pages(spark, rows)).collect()}
    for i in range(15):
        assert found[i].text == f"Title {i}\n\n{sentences(i, 40)}\n\nA & B bold €5"
        assert found[i].n_chars == len(found[i].text) and found[i].url.endswith(f"/{i}")
    assert found[99].text == "Alone\n\nOnly this one\n\nA & B bold €5"


def test_elements_around_the_article_are_no_asides(spark):
    rows, text = [], {}
    for host, (before, after) in enumerate([('<body class="no-sidebar">', ""), ('<body><div class="content with-sidebar">', "</div>"),
                                            ("<body><form>", "</form>"), ('<body><div id="banner-page"><form>', "</form></div>")]):
        for i in range(12):
            page, text[100 * host + i] = 100 * host + i, f"Title {i}\n\n{sentences(i, 40)}"
            html = (f'{before}<nav>Menu</nav><div class="sidebar">Side</div><div><h1>Title {i}</h1><p>{sentences(i, 40)}</p>'
                    f'<form>Name <input></form></div>{after}<div class="comments"><p>Well said, reader {i}</p></div><footer>(c)</footer>')
            rows.append((page, f"https://h{host}.example/{i}", html, "x", 1))
    found = {r.page_id: r.text for r in main_texts(pages(spark, rows)).collect()}
    assert found == text


def test_no_part_of_an_article_is_lost_without_its_element(spark):
    layouts = ["<div><p>{a}</p><table><tr><td>{b}</td></tr></table></div>", "<div><div class=intro>{a}</div><div class=text>{b}</div></div>",
               "<div><div><div>{b}</div></div></div><section>{a}</section>"]
    rows = [(100 * host + i, f"https://l{host}.example/{i}", "<body><div><a href=/>Home</a></div>" + layout.format(
        a=sentences(i, 20), b=sentences(i + 50, 80)), "x", 1) for host, layout in enumerate(layouts) for i in range(12)]
    for row in main_texts(pages(spark, rows)).collect():
        i = row.page_id % 100
        assert sentences(i, 20) in row.text and sentences(i + 50, 80) in row.text, row


def test_odd_pages(spark):
    rows = [(1, "u", None, None, None), (2, None, "", None, None), (3, "http://b", "plain text", None, None),
            (3, "http://b", "plain text", None, None), (None, "http://b", "<p>cut off <b", None, None)]
    found = sorted((r.page_id or 0, r.text) for r in main_texts(pages(spark, rows)).collect())
    assert found[1:] == [(1, ""), (2, ""), (3, "plain text"), (3, "plain text")] and found[0][1].startswith("cut off")
    assert main_texts(pages(spark, [])).count() == 0


def test_headings_on_every_page_and_names_that_only_resemble_asides_stay(spark):
    rows, text = [], {}
    for host, (start, end) in enumerate([("<article>", "</article>"), ("<div class=entry>", "</div>")]):
        for i in range(12):
            blocks = [f"Dish {i}", "Ingredients", sentences(i, 30), "Method", sentences(i + 50, 30), f"Past {i}", f"Works {i}", f"Awards {i}"]
            html = ("<body><div><a href=/>Home</a></div>{}<h1>{}</h1><h2>Ingredients</h2><p>{}</p><h3>Method</h3><p>{}</p><section class=social-history>{}"
                    "</section><div class='related-work'>{}</div><div class=notice-of-award>{}</div><div class=related-posts>More</div>{}")
            rows.append((100 * host + i, f"https://r{host}.example/{i}", html.format(start, *(blocks[j] for j in (0, 2, 4, 5, 6, 7)), end), "x", 1))
            text[100 * host + i] = "\n\n".join(blocks)
    assert {r.page_id: r.text for r in main_texts(pages(spark, rows)).collect()} == text


def test_deep_pages_take_no_longer():
    deep = "".join(f"<div class=ad{i}x>w{i} " for i in range(10_000)) + "</div>" * 10_000
    start = time.perf_counter()
    assert extract(deep, None).split() == [f"w{i}" for i in range(10_000)]
    assert time.perf_counter() - start < 5
