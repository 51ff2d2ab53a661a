"""Main text of pages in common layouts, of long pages, and of a whole table."""

from __future__ import annotations

import html
import re
import time

import pytest

from lendlens.llm import wrappers


def pages(spark, rows):
    table = spark.createDataFrame(rows, "page_id string, url string, html string").repartition(3)
    return {r.page_id: r.main_text for r in wrappers.extract_main_text(table).collect()}


def layouts(i):
    """Made-up pages of hosts with different layouts, and their articles."""
    body = f"<p>Long text {i} of many words.<p>And more of {i * i}."
    text = f"Long text {i} of many words.\nAnd more of {i * i}."
    return {
        "with-sidebar": (f'<div class="content with-sidebar"><h1>Title {i}</h1>{body}</div><div class="sidebar">Latest {i}</div>', f"Title {i}\n{text}"),
        "no-comments": (f'<div class="post no-comments">{body}</div><div class="comments"><article>Nice {i}</article></div>', text),
        "entry-header": (f'<article><div class="entry-header"><h1>Title {i}</h1></div><div class="entry">{body}</div></article>', f"Title {i}\n{text}"),
        "own-header": (f"<header>Site</header><article><header><h1>Title {i}</h1></header>{body}<footer>By {i}</footer></article>", f"Title {i}\n{text}"),
        "odd-name": (f'<div id="banner"><article>{body}</article></div><div class="banner">Buy {i}!</div>', text),
        "many-links": (f"<div><div>{body}</div><div>{'<div><a href=x>Link</a></div>' * (9 + i % 3)}</div></div>", text),
        "rows": (f"<div>{''.join(f'<div>Part {i} {j}</div>' for j in range(5 + 3 * i))}</div>", "\n".join(f"Part {i} {j}" for j in range(5 + 3 * i))),
    }


@pytest.mark.parametrize("small", [8 << 20, -1])
def test_articles_of_common_layouts(spark, monkeypatch, small):
    monkeypatch.setattr(wrappers, "SMALL_TABLE", small)
    rows, want = [], {}
    for i in range(6):
        for name, (content, text) in layouts(i).items():
            page = f'<html><body class="no-sidebar"><nav><a>Home {i}</a></nav>{content}<footer>{i}</footer></body></html>'
            rows.append((f"{name} {i}", f"https://{name}.test/{i}", page))
            want[f"{name} {i}"] = text
    assert pages(spark, rows) == want


def test_pages_alone_on_their_host(spark):
    rows, want = [], {}
    for name, (content, text) in layouts(3).items():
        if name != "many-links":  # a single page can't tell which of its texts are constant
            rows.append((name, f"https://{name}.test/", f"<body>{content}</body>"))
            want[name] = text
    assert pages(spark, rows) == want


@pytest.mark.parametrize("part", ["<p>Text {}</p>", "<div>Text {}</div>", "<h2>Text {}</h2><div><div>x</div></div>", "<div><b>Text {}</b></div><section>y</section>"])
def test_long_pages_take_little_time(part):
    one, other = ["<body><nav>Menu</nav><div>" + "".join(part.format(i * k) for i in range(5000)) + "</div></body>" for k in (1, 3)]
    wrappers.matched.cache_clear()
    wrappers.nearest_matches.cache_clear()
    start = time.process_time()
    a, b = (wrappers.outline(wrappers.parse(page)) for page in (one, other))
    letters = wrappers.varying_text(a, b)
    slot, template = wrappers.article_slot(a.tags, letters)
    text = wrappers.main_text(other, a.tags, slot, template)
    assert time.process_time() - start < 3
    assert text.startswith("Text 0\n") and "Text 14997" in text


@pytest.mark.parametrize("count", [5, 60])
def test_matching_is_the_largest_for_lists_of_any_length(count):
    """A page that lacks the first table must not lose the match of all sections before the second one."""
    sections = "".join(f"section {'div ) ' * (i % 7)}) " for i in range(count))
    reference, page = f"body table ) {sections}table ) )", f"body {sections}table ) )"
    wrappers.matched.cache_clear()
    found = wrappers.matched(reference, page)
    assert found == {0: 0} | {i + 1: i for i in range(1, page.count(")"))}


ARTICLE = re.compile("<article>(.*?)</article>", re.S)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_whole_table_against_the_marked_articles(spark, request, tables):
    path = request.getfixturevalue(tables)
    found = [(r.page_id, r.text, r.n_chars) for r in wrappers.page_texts(spark, path).collect()]
    want = []
    for row in spark.read.parquet(f"{path}/pages.parquet").collect():
        content = ARTICLE.search(row.html or "")
        blocks = re.split(r"</?(?:p|h1|ul|li|div)\b[^>]*>", content[1].replace("<br>", " ") if content else "")
        plain = [" ".join(html.unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks]
        text = "\n".join(filter(None, plain))
        want.append((row.page_id, text, len(text)))
    assert sorted(found, key=repr) == sorted(want, key=repr)
