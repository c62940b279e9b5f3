"""Main text of web pages by wrappers: one template per host, inferred from all of its pages."""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.I | re.S)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)

#: Elements that never have content of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on in a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements that end without a tag when the next of their kind begins.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements that can hold the main text of a page.
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
#: Elements and names of classes, ids and roles that surround the main text or interrupt it.
ASIDE_TAGS = frozenset("head nav header footer aside form button menu dialog".split())
ASIDE_NAMES = frozenset("ad ads adv advert adverts advertisement sponsored promo banner cookie cookies consent notice notices alert "
                        "menu nav navbar navigation breadcrumb breadcrumbs sidebar header masthead footer comment comments disqus "
                        "share sharing social related newsletter subscribe popup modal".split())
#: Words that only say where or how such an element stands. A name with any other word, as "social-history", is none.
PLACES = frozenset("site page global main top bottom left right box bar wrap wrapper container block list section widget inner outer "
                   "area panel text link links button buttons post posts item items sticky fixed".split())
#: Names that tell of an aside elsewhere on the page, as in "no-sidebar".
ELSEWHERE = re.compile(r"\b(?:no|with|without|has)-[a-z-]+")
#: Elements whose text is the main text of a page where they are.
MARKED = frozenset(("article", "main"))
#: A text that never changes is part of the template once so many pages of a host agree on it.
LEAST_PAGES = 10
SLOT = None
#: What is nested deeper counts as part of its ancestor at this depth.
DEEPEST = 64


def text_runs(page: str) -> Iterator[tuple[tuple[str, ...], int, str]]:
    """The texts of a page in order: the path of elements around each, the number of its block, and the text."""
    path: list[str] = []
    tags: list[str] = []
    within: Counter = Counter()
    block, last = 0, 0

    def close(depth: int) -> None:
        within.subtract(tags[depth:])
        del path[depth:], tags[depth:]

    for m in TOKEN.finditer(page):
        if m.start() > last:
            yield tuple(path[:DEEPEST]), block, page[last:m.start()]
        last = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        block += tag not in INLINE
        if m[2]:
            if within[tag] > 0:
                close(next(depth for depth in range(len(tags) - 1, -1, -1) if tags[depth] == tag))
        elif tag not in VOID:
            ended = CLOSES.get(tag, {"p"} if tag not in INLINE else ())
            for depth in range(len(tags) - 1, -1, -1):
                if tags[depth] in ended:
                    close(depth)
                    break
                if tags[depth] in CONTAINERS or tags[depth] in ("ul", "ol", "dl"):
                    break
            names = " ".join(x for x in CLASS.findall(m[4]) if x) if m[4] else ""
            tags.append(tag)
            within[tag] += 1
            path.append(f"{tag}.{re.sub(r'[0-9]+', '', names).lower()}" if names else tag)
    if last < len(page):
        yield tuple(path[:DEEPEST]), block, page[last:]


def tag_of(element: str) -> str:
    return element.partition(".")[0]


@lru_cache(maxsize=10_000)
def is_aside(element: str) -> bool:
    tag, _, names = element.partition(".")
    if tag in ("html", "body"):
        return False
    words = [{w for w in re.split(r"[^a-z]+", name) if w} for name in ELSEWHERE.sub("", names).split()]
    return tag in ASIDE_TAGS or any(w & ASIDE_NAMES and w <= ASIDE_NAMES | PLACES for w in words)


def content_runs(page: str) -> list[tuple[tuple[str, ...], int, str]]:
    """The texts of a page as in ``text_runs``, without those in asides.

    A form, or an element with the name of an aside, is none if it surrounds nearly all text of the page that is
    in no other aside, unless an article stands outside.
    """
    runs = list(text_runs(page))
    asides = {path: [path[:i + 1] for i, x in enumerate(path) if is_aside(x)] for path in {path for path, _, _ in runs}}
    sizes: Counter = Counter()
    for path, _, text in runs:
        if "a" not in map(tag_of, path):
            sizes[path] += len(text.strip())
    held: Counter = Counter()
    for path, size in sizes.items():
        for element in asides[path]:
            held[element] += size
    around: set[tuple[str, ...]] = set()
    marked = lambda paths: any(not MARKED.isdisjoint(map(tag_of, path)) for path in paths)
    for element, size in sorted(held.items(), key=lambda x: (-x[1], len(x[0]))):
        if tag_of(element[-1]) in ASIDE_TAGS - {"form"} or any(is_aside(x) and element[:i + 1] not in around for i, x in enumerate(element[:-1])):
            continue
        inside = [path for path in sizes if sizes[path] and path[:len(element)] == element]
        outside = [path for path in sizes if sizes[path] and path[:len(element)] != element and around.issuperset(asides[path])]
        if size > 4 * sum(sizes[path] for path in outside) and (marked(inside) or not marked(outside)):
            around.add(element)
    return [run for run in runs if around.issuperset(asides[run[0]])]


def page_template(page: str) -> dict[str, list]:
    """The slots of one page: for each path of elements the pages with it, its only text or ``SLOT``, and its characters.

    Texts that repeat a path within a page form a repeated group, whose text is a slot.
    """
    slots: dict[str, list] = {}
    for path, _, text in content_runs(page):
        if not (text := text.strip()):
            continue
        key = " ".join(x.replace(" ", "_") for x in path)
        if key in slots:
            slots[key][1:] = [SLOT, slots[key][2] + len(text)]
        else:
            slots[key] = [1, text if len(text) <= 200 else SLOT, len(text)]
    return slots


def align(wrapper: dict[str, list], other: dict[str, list]) -> dict[str, list]:
    """Align two templates: a path in one only is optional, and texts that differ become a slot."""
    for key, (pages, text, size) in other.items():
        if key in wrapper:
            have = wrapper[key]
            wrapper[key] = [have[0] + pages, have[1] if have[1] == text else SLOT, have[2] + size]
        else:
            wrapper[key] = [pages, text, size]
    return wrapper


def main_element(wrapper: dict[str, list], fixed: set[str]) -> str:
    """The path of the article that holds most of the text, or else of the innermost container that holds all of it.

    Links and the template's ``fixed`` texts do not count.
    """
    sizes: Counter = Counter()
    for key, (_, _, size) in wrapper.items():
        path = tuple(key.split(" ")) if key else ()
        if key not in fixed and "a" not in map(tag_of, path):
            for depth in range(len(path) + 1):
                sizes[path[:depth]] += size
    whole = sizes[()]
    articles = [(size, -len(path), path) for path, size in sizes.items() if path and tag_of(path[-1]) in MARKED and size >= 0.6 * whole]
    if articles:
        return " ".join(max(articles)[2])
    around = [path for path, size in sizes.items() if size == whole > 0 and all(tag_of(x) in CONTAINERS for x in path)]
    return " ".join(max(around, key=len, default=()))


def rules(wrapper: dict[str, list], pages: int) -> dict:
    """What extraction needs of a wrapper: its main element, and the texts inside that belong to the template.

    An article keeps all of its texts. Elsewhere a text that never changes stays, such as a heading on all pages, if
    it stands beside texts that do change and is no link.
    """
    fixed = [key for key, (n, text, _) in wrapper.items() if text is not SLOT and n == pages >= LEAST_PAGES]
    if len(fixed) == len(wrapper):
        fixed = []
    main = main_element(wrapper, set(fixed))
    beside = {key.rpartition(" ")[0] for key, (_, text, _) in wrapper.items() if text is SLOT and key.startswith(main)}
    if not beside or tag_of(main.rpartition(" ")[2]) in MARKED:
        return {"main": main, "fixed": []}
    return {"main": main, "fixed": [key for key in fixed if key.rpartition(" ")[0] not in beside or "a" in map(tag_of, key.split(" "))]}


def extract(page: str, rule: dict | None) -> str:
    """The blocks of the main element, without what surrounds or interrupts them, joined by an empty line.

    A page that lacks its host's main element is read by a wrapper of its own.
    """
    if rule is None:
        rule = rules(page_template(page), 1)
        own = True
    else:
        own = False
    main, fixed = tuple(rule["main"].split(" ")) if rule["main"] else (), set(rule["fixed"])
    blocks: dict[int, list[str]] = {}
    changing: set[int] = set()  # a block goes only if all of it belongs to the template
    for path, block, text in content_runs(page):
        names = tuple(x.replace(" ", "_") for x in path)
        if names[:len(main)] == main:
            blocks.setdefault(block, []).append(text)
            if not fixed or text.strip() and " ".join(names) not in fixed:
                changing.add(block)
    joined = (" ".join(html.unescape("".join(parts)).split()) for block, parts in blocks.items() if block in changing)
    text = "\n\n".join(b for b in joined if b)
    return text if text or own else extract(page, None)


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page of ``pages(page_id, url, html)``.

    The pages of a host are aligned one after the other into a wrapper: elements that only some pages
    have become optional, elements that recur become repeated groups, and texts that differ become
    slots. Each task merges the pages it reads, so a host with a third of all pages sends one small
    wrapper per task. The main text is the article or, without one, all that the slots hold;
    menus, headers, footers, notices, adverts, forms and comments are left out by their elements and names,
    unless they surround the main text.

    Returns per row ``page_id``, ``url``, ``text`` (blocks joined by an empty line) and ``n_chars``.
    NULL and empty pages have an empty text; pages without a URL share one wrapper; repeated rows
    are returned each.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z]*:?//([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                have = found.setdefault(name, [0, {}])
                have[0] += 1
                align(have[1], page_template(page.as_py() or ""))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([json.dumps(v) for v in found.values()], pa.string())], ["host", "wrapper"])

    def merge(table: pa.Table) -> pa.Table:
        pages, wrapper = 0, {}
        for text in table["wrapper"]:
            n, part = json.loads(text.as_py())
            pages, wrapper = pages + n, align(wrapper, part)
        return pa.table({"host": table["host"][:1], "rule": [json.dumps(rules(wrapper, pages))]})

    wrappers = stored(hosted.select("host", "html").mapInArrow(infer, "host string, wrapper string")
                      .groupBy("host").applyInArrow(merge, "host string, rule string"), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py() or "", json.loads(rule.as_py())) for page, rule in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return hosted.join(wrappers, "host").select("page_id", "url", "html", "rule").mapInArrow(
        read, "page_id bigint, url string, text string, n_chars bigint")
