"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page's element tree is aligned with that
of a reference page of its host by simple tree matching. Elements whose text is
the same on both belong to the template; the innermost container around all texts
that vary over the host's pages is the slot that holds the article. Its blocks
are the page's main text.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.storage import saved

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that hold other blocks, and those that are blocks of text themselves.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "thead", "tfoot", "tr", "td", "center", "#page"}
BLOCKS = CONTAINERS | {
    "address", "blockquote", "caption", "dd", "details", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
    "hgroup", "hr", "li", "ol", "p", "pre", "summary", "th", "ul",
}
#: Elements whose text belongs together, whatever they contain.
WHOLE = {"article", "main"}
#: Elements that never belong to an article, and class names, ids and roles that mark others as such; readers' comments are
#: apart even if they are marked up as articles.
APART = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "input", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea", "title",
}
COMMENT_NAMES = {"comment", "comment-list", "comment-respond", "comments", "comments-area", "disqus"}
APART_NAMES = COMMENT_NAMES | {
    "ad", "ad-slot", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
    "complementary", "contentinfo", "cookie", "cookie-banner", "cookie-notice", "cookies", "footer", "header", "main-nav",
    "masthead", "menu", "menubar", "nav", "navbar", "navigation", "newsletter", "notice", "page-footer", "pagination", "popup",
    "promo", "related", "related-posts", "search", "share", "share-buttons", "sharing", "sidebar", "site-footer", "site-header",
    "site-nav", "social", "social-share", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Open elements that a start tag ends, and the elements beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}
#: Share of a host's varying text that a container must hold for unvarying containers beside it to count as template.
MOST = 0.8
#: Longer runs of containers that are built alike count as one in an outline.
LIKE_CONTAINERS = 8
#: Lists up to this length are aligned place by place, longer ones a row at a time, with the same result.
SHORT_LIST = 30
#: Bytes of a table of hosts up to which it is sent to all pages instead of sorting the pages by host.
SMALL_TABLE = 8 << 20


class Element:
    __slots__ = ("always_apart", "apart", "inside", "tag")

    def __init__(self, tag: str, apart: bool = False, always_apart: bool = False) -> None:
        self.tag, self.apart, self.always_apart = tag, apart or always_apart, always_apart
        self.inside: list[Element | str] = []


class PageParser(HTMLParser):
    """Builds the element tree of a page, closing what its author left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#page")
        self.open = [self.root]
        self.found = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Sections such as <![if ...]> are skipped like comments.
        return self.parse_bogus_comment(i, 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends, beyond = ENDS.get(tag, ({"p"}, {"td", "th", "table", "button", "object"}) if tag in BLOCKS or tag in APART else (set(), set()))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in ends:
                del self.open[depth:]
                break
            if self.open[depth].tag in beyond:
                break
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().replace("_", "-").split()
        named = tag not in ("html", "body", "article", "main")
        element = Element(tag, named and not APART_NAMES.isdisjoint(names), tag in APART or named and not COMMENT_NAMES.isdisjoint(names))
        if tag in WHOLE and not self.found and not any(e.always_apart for e in self.open):
            # Whatever the elements around the article are called, they hold it.
            self.found = True
            for around in self.open:
                around.apart = False
        elif tag == "header" and any(e.tag == "article" for e in self.open):
            element.apart = False  # the article's own title
        self.open[-1].inside.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        self.open[-1].inside.append(data)


def parse(html: str) -> Element:
    parser = PageParser()
    parser.feed(html)
    parser.close()
    return parser.root


class Outline(NamedTuple):
    """The containers of a page from the top down.

    `tags` lists them as text, each closed by a parenthesis. A long run of
    containers that are built alike is one place, marked by a star, and holds
    several `elements`. `texts` are the texts outside of inner containers, each
    as its place, checksum and letters.
    """

    tags: str
    elements: list[list[Element]]
    texts: list[tuple[int, int, int]]


def outline(root: Element) -> Outline:
    """The outline of a tree without the parts that never hold an article."""
    order = [root]
    for element in order:
        order += [x for x in element.inside if isinstance(x, Element) and not x.apart]
    # What an element is built like: a number for its tag and inner containers, none without any container.
    kinds: dict[tuple, int] = {}
    built: dict[Element, int] = {}
    for element in reversed(order):
        inner = tuple(built[x] for x in element.inside if x in built)
        if inner or element.tag in CONTAINERS:
            built[element] = kinds.setdefault((element.tag, inner), len(kinds))
    tags, elements, texts, stack = [], [], [], [([root], "")]
    while stack:
        alike, mark = stack.pop()
        if not alike:
            tags.append(")")
            continue
        for element in alike:
            for text in _texts_between(element, built):
                texts.append((len(elements), int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True), len(text)))
        tags.append(alike[0].tag + mark)
        elements.append(alike)
        stack.append(([], ""))
        inner = [[x for x in element.inside if x in built] for element in alike]
        runs = []
        for _, run in groupby(range(len(inner[0])), lambda i: built[inner[0][i]]):
            places = list(run)
            if len(places) > LIKE_CONTAINERS:
                runs.append(([row[i] for row in inner for i in places], "*"))
            else:
                runs += [([row[i] for row in inner], mark) for i in places]
        stack += reversed(runs)
    return Outline(" ".join(tags), elements, texts)


def _texts_between(element: Element, containers: Collection[Element]) -> Iterator[str]:
    """The texts of an element's blocks outside of its inner containers."""
    loose: list[str] = []
    for item in element.inside:
        if isinstance(item, str):
            loose.append(item)
        elif item not in containers and not item.apart and (text := block_text(item)):
            yield text
    if text := " ".join(" ".join(loose).split()):
        yield text


def _read(outline_: str) -> tuple[list[str], list[list[int]]]:
    tags, inside, path = [], [], []
    for word in outline_.split(" "):
        if word == ")":
            path.pop()
            continue
        if path:
            inside[path[-1]].append(len(tags))
        path.append(len(tags))
        tags.append(word)
        inside.append([])
    return tags, inside


def aligned(ours: list[int], theirs: list[int], sizes: dict[tuple[int, int], int]) -> tuple[int, list[tuple[int, int]]]:
    """The order-preserving pairs of two lists of kinds with the largest sum of sizes, by position, and that sum."""
    start = 0
    while start < min(len(ours), len(theirs)) and ours[start] == theirs[start]:
        start += 1
    total, pairs = sum(sizes[kind, kind] for kind in ours[:start]), [(i, i) for i in range(start)]
    ours, theirs = ours[start:], theirs[start:]
    if not ours or not theirs:
        return total, pairs
    # How each place of the table got its sum: 1 from the list of ours before, 2 from that of theirs, 0 by a pair.
    ways, best = [], [0] * (len(theirs) + 1)
    if len(theirs) <= SHORT_LIST:
        for x in ours:
            row, way = [0], [1]
            for j, y in enumerate(theirs):
                row.append(max(best[j + 1], row[j], best[j] + sizes.get((x, y), 0)))
                way.append(1 if row[-1] == best[j + 1] else 2 if row[-1] == row[j] else 0)
            ways.append(way)
            best = row
    else:
        kinds, which = np.unique(theirs, return_inverse=True)
        gains = {x: np.array([sizes.get((x, y), 0) for y in kinds.tolist()])[which] for x in set(ours)}
        best = np.array(best)
        for x in ours:
            row = np.append(0, np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gains[x])))
            ways.append(np.where(row == best, 1, np.where(row == np.append(-1, row[:-1]), 2, 0)).astype(np.uint8).tobytes())
            best = row
    i, j = len(ours), len(theirs)
    while i and j:
        if ways[i - 1][j] == 1:
            i -= 1
        elif ways[i - 1][j] == 2:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((start + i, start + j))
    return total + int(best[-1]), pairs


@lru_cache(4096)
def matched(reference: str, page: str) -> dict[int, int]:
    """Simple tree matching of two outlines: the largest order-preserving mapping of equal tags from the top down."""
    trees = [_read(reference), _read(page)]
    # Elements built alike are of one kind, and kinds are compared once. Inner kinds have smaller numbers than outer ones.
    numbers: dict[tuple[str, tuple[int, ...]], int] = {}
    kinds = []
    for tags, inside in trees:
        found = [0] * len(tags)
        for i in range(len(tags) - 1, -1, -1):
            found[i] = numbers.setdefault((tags[i], tuple(found[j] for j in inside[i])), len(numbers))
        kinds.append(found)
    built = list(numbers)
    sizes: dict[tuple[int, int], int] = {}
    for kind, (_, inner) in enumerate(built):
        sizes[kind, kind] = 1 + sum(sizes[i, i] for i in inner)
    pairs: dict[tuple[int, int], list[tuple[int, int]]] = {}
    top = kinds[0][0], kinds[1][0]
    met, levels = {top}, [top]
    for a, b in levels:
        if a != b:
            below = {(x, y) for x in set(built[a][1]) for y in set(built[b][1]) if built[x][0] == built[y][0]} - met
            met |= below
            levels += below
    for a, b in sorted(levels):
        if a != b:
            size, pairs[a, b] = aligned(built[a][1], built[b][1], sizes)
            sizes[a, b] = 1 + size
    result, stack = {}, [(0, 0)]
    while stack:
        x, y = stack.pop()
        result[x] = y
        ours, theirs = trees[0][1][x], trees[1][1][y]
        both = kinds[0][x], kinds[1][y]
        stack += zip(ours, theirs) if both[0] == both[1] else [(ours[i], theirs[j]) for i, j in pairs[both]]
    return result


@lru_cache(4096)
def nearest_matches(reference: str, page: str) -> list[int]:
    """For each element of the page, the reference's element matched with it, or else with the nearest one around it."""
    inside = _read(page)[1]
    nearest = [-1] * len(inside)
    for a, b in matched(reference, page).items():
        nearest[b] = a
    for b, below in enumerate(inside):
        for i in below:
            if nearest[i] < 0:
                nearest[i] = nearest[b]
    return nearest


def varying_text(reference: Outline, page: Outline) -> dict[int, int]:
    """Letters at each place of the reference that only one of the two pages has."""
    ours, theirs = {text for _, text, _ in reference.texts}, {text for _, text, _ in page.texts}
    nearest = nearest_matches(reference.tags, page.tags)
    letters: dict[int, int] = {}
    for place, text, size in chain(reference.texts, ((nearest[place], text, size) for place, text, size in page.texts)):
        if text not in ours or text not in theirs:
            letters[place] = letters.get(place, 0) + size
    return letters


def article_slot(outline_: str, letters: dict[int, int]) -> tuple[int, list[int]]:
    """The innermost container that holds all varying text, and the containers in it that belong to the template.

    An article or main element is never taken apart. Elsewhere, containers without
    varying text are template if they lie beside the one that holds most of it.
    """
    tags, inside = _read(outline_)
    totals = [letters.get(i, 0) for i in range(len(tags))]
    for i in range(len(tags) - 1, -1, -1):
        totals[i] += sum(totals[j] for j in inside[i])

    def innermost(start: int, least: float) -> int:
        while tags[start] not in WHOLE and (below := [i for i in inside[start] if tags[i] in CONTAINERS and totals[i] >= least > 0]):
            start = below[0]
        return start

    slot = innermost(0, totals[0])
    core = innermost(slot, MOST * totals[0])
    template, around = [], [slot]
    for i in around:
        if i != core and tags[i] not in WHOLE:
            template += [j for j in inside[i] if tags[j].rstrip("*") in CONTAINERS and not totals[j]]
            around += [j for j in inside[i] if totals[j]]
    return slot, template


def block_text(root: Element, template: Collection[Element] = ()) -> str:
    """Text of all blocks under an element but those of the template, one per line, white space reduced to single blanks."""
    blocks, words, stack = [], [], [root]

    def end() -> None:
        if text := " ".join("".join(words).split()):
            blocks.append(text)
        words.clear()

    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            words.append(item)
        elif item.tag == "br":
            words.append(" ")
        elif not item.apart and item not in template:
            if item.tag in BLOCKS:
                end()
                stack.append(None)
            stack += reversed(item.inside)
    end()
    return "\n".join(blocks)


def main_text(html: str, reference: str | None = None, slot: int = 0, template: Collection[int] = ()) -> str:
    """A page's article, in the slot that its host's pages have in common; a page unlike its reference is judged by itself."""
    page = outline(parse(html))
    if reference is not None:
        pairs = matched(reference, page.tags)
        if slot in pairs:
            constant = {element for i in template if i in pairs for element in page.elements[pairs[i]]}
            return "\n".join(filter(None, [block_text(element, constant) for element in page.elements[pairs[slot]]]))
    letters: dict[int, int] = {}
    for place, _, size in page.texts:
        letters[place] = letters.get(place, 0) + size
    slot, _ = article_slot(page.tags, letters)
    return block_text(page.elements[slot][0])


def beside_host(rows: DataFrame, hosts: DataFrame, size: Column) -> DataFrame:
    """Rows with the columns of their host, if it has any; a small table of hosts is sent to the rows, whose own texts then stay put."""
    total = hosts.agg(F.sum(size)).first()[0] or 0
    return rows.join(F.broadcast(hosts) if total <= SMALL_TABLE else hosts, "_host", "left")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Adds `main_text`: the article of each page without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    All pages of a host take part in finding its article slot, by their outlines
    and the checksums of their texts. A page alone on its host, or without a URL,
    is judged by its own texts. Null pages and pages without an article give an
    empty text. An existing `main_text` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1)), F.lit(""))
    # Packed into one column, the page's own columns can't clash with those added here.
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("_page"), host.alias("_host"))
    text_type = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.int64()), ("letters", pa.int64())]))

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [outline(parse(page.as_py())) for page in batch["_html"]]
            texts = [[dict(zip(("place", "text", "letters"), t)) for t in page.texts] for page in found]
            yield pa.RecordBatch.from_arrays([batch["_host"], pa.array([p.tags for p in found]), pa.array(texts, text_type)], ["_host", "tags", "texts"])

    text_columns = "array<struct<place: int, text: bigint, letters: bigint>>"
    outlines = saved(
        pages.select(host.alias("_host"), F.col(html).alias("_html")).where("_html <> '' and _host <> ''").mapInArrow(outlined, f"_host string, tags string, texts {text_columns}")
    )
    first = F.min_by(F.struct("tags", "texts"), F.xxhash64("tags", "texts"))
    references = saved(outlines.groupBy("_host").agg(first.alias("_reference")).select("_host", F.col("_reference.tags").alias("_tags"), F.col("_reference.texts").alias("_texts")))

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, int], int] = {}
            for name, tags, texts, reference, theirs in zip(*(batch[c].to_pylist() for c in ("_host", "tags", "texts", "_tags", "_texts"))):
                one, other = (Outline(t, [], [tuple(x.values()) for x in found]) for t, found in ((reference, theirs), (tags, texts)))
                for place, letters in varying_text(one, other).items():
                    sums[name, place] = sums.get((name, place), 0) + letters
            yield pa.RecordBatch.from_pydict(
                {"_host": [k[0] for k in sums], "place": [k[1] for k in sums], "letters": list(sums.values())},
                pa.schema([("_host", pa.string()), ("place", pa.int32()), ("letters", pa.int64())]),
            )

    varying = (
        beside_host(outlines, references, F.octet_length("_tags") + 20 * F.size("_texts")).mapInArrow(vary, "_host string, place int, letters bigint")
        .groupBy("_host", "place").agg(F.sum("letters").alias("letters"))
        .groupBy("_host").agg(F.collect_list(F.struct("place", "letters")).alias("_letters"))
    )

    @F.arrow_udf("struct<slot: int, template: array<int>>")
    def slots(tags: pa.Array, letters: pa.Array) -> pa.Array:
        found = [article_slot(t, {x["place"]: x["letters"] for x in row}) for t, row in zip(tags.to_pylist(), letters.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.list_(pa.int32()))], ["slot", "template"])

    wrappers = saved(references.select("_host", "_tags").join(varying, "_host").select("_host", "_tags", slots("_tags", "_letters").alias("_slot")))

    @F.arrow_udf("string")
    def article(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, references, slots in batches:
            found = []
            for page, reference, slot in zip(pages, references.to_pylist(), slots.to_pylist()):
                known = (reference, slot["slot"], slot["template"]) if slot else ()
                found.append(main_text(page.as_py(), *known))
            yield pa.array(found, pa.string())

    kept = [F.col(f"_page.`{c}`") for c in pages.columns if c.lower() != "main_text"]
    text = article(F.coalesce(F.col(f"_page.`{html}`"), F.lit("")), "_tags", "_slot")
    return beside_host(rows, wrappers, F.octet_length("_tags") + 4 * F.size("_slot.template") + 20).select(*kept, text.alias("main_text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every stored web page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
