"""Extract the main text of web pages by wrapper induction.

Pages of one host share a wrapper. One page of the host gives its first outline, and simple
tree matching aligns the elements of all other pages with it. Texts are then counted per
aligned element over all pages: those that most different pages of the host or of a layout
have in the same place are template, places whose text varies are content. Every page is
read at its content, without template texts and without parts that are marked as menus,
adverts, forms or the like.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.batches import record_batch, slices
from keelson.operators.joins import join_small
from keelson.session import cut_lineage

# Elements that never hold article text, and elements that stand beside it.
UNSEEN = frozenset(("script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas"))
BESIDE = frozenset(("nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"))
BESIDE_ROLES = frozenset(("navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu"))
# Words in a class or id that mark a part as not belonging to the article.
BESIDE_WORDS = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "replies", "sidebar",
    "signup", "sponsor", "sponsored", "subscribe"))
# Words that also name parts of articles; they mark a part only if at least half of its text is links.
LINK_WORDS = frozenset(("recommended", "related", "search", "share", "sharing", "social", "toolbar", "widget"))
INLINE = frozenset(("a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
                    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
                    "time", "tt", "u", "var", "wbr", "br", "img"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
# A start tag that ends an open element of these kinds, as browsers do.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
CLOSES_P = frozenset(("address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer",
                      "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre",
                      "section", "table", "ul"))
BOUNDS = frozenset(("ul", "ol", "dl", "table", "select", "article", "section", "div", "body", "html"))


class Node:
    """An element. ``runs`` are its child blocks, with neighbours of the same ``shape`` together, as in lists."""

    __slots__ = ("tag", "mark", "beside", "links", "kids", "parts", "runs", "shape", "count", "size", "linked", "place")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()
        words = set(re.split(r"[^a-z]+", names)) if names != " " and tag not in ("html", "body", "article") else ()
        self.tag, self.kids, self.place = tag, [], ""
        self.mark = f"{tag}.{(attrs.get('class') or '').strip()}"
        self.links = not LINK_WORDS.isdisjoint(words)
        self.beside = (tag in UNSEEN or tag in BESIDE or attrs.get("role") in BESIDE_ROLES or "hidden" in attrs
                       or not BESIDE_WORDS.isdisjoint(words))

    def finish(self) -> None:
        """Set what follows from the children, which are finished."""
        self.size = self.linked = 0
        self.parts = []
        for kid in self.kids:
            if isinstance(kid, str):
                self.size += 0 if kid.isspace() else len(kid)
            elif kid.tag not in UNSEEN:
                self.size += kid.size
                self.linked += kid.size if kid.tag == "a" else kid.linked
                self.parts += kid.parts if kid.tag in INLINE else (kid,)
        self.runs = [list(run) for _, run in groupby(self.parts, lambda part: part.shape)]
        self.shape = hash((self.tag, *(run[0].shape for run in self.runs)))
        self.count = 1 + sum(run[0].count for run in self.runs)
        self.beside = self.beside or self.links and 2 * self.linked >= self.size


class TreeBuilder(HTMLParser):
    """The element tree of a page; character references are decoded, unclosed elements ended as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", {})
        self.open = [self.root]

    def _close(self, tags: tuple[str, ...]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in BOUNDS:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close(("p",))
        self._close(ENDS.get(tag, ()))
        node = Node(tag, dict(attrs))
        self.open[-1].kids.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in BOUNDS and tag not in BOUNDS:
                return

    def handle_data(self, data):
        self.open[-1].kids.append(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes = [builder.root]
    for node in nodes:  # grows while it is read: parents come before their children
        nodes += (kid for kid in node.kids if isinstance(kid, Node))
    for node in reversed(nodes):
        node.finish()
    return builder.root


class Place:
    """An element of a host's outline, which elements of its pages are aligned with."""

    __slots__ = ("tag", "name", "kids", "shape")

    def __init__(self, tag: str, name: str):
        self.tag, self.name, self.kids = tag, name, []


def outline(page: Node) -> str:
    """The page's elements as text, each tag followed by its children and a closing mark; one element of each run."""
    words, waiting = [], [page]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            words.append(node)
        else:
            words.append(node.tag or "#")
            waiting += (")", *(run[0] for run in reversed(node.runs)))
    return " ".join(words)


def read_outline(text: str) -> Place:
    opened = [Place("", "")]
    for at, word in enumerate(text.split()):
        if word == ")":
            place = opened.pop()
            place.shape = hash((place.tag, *(kid.shape for kid in place.kids)))
        else:
            place = Place("" if word == "#" else word, str(at))
            opened[-1].kids.append(place)
            opened.append(place)
    return opened[0].kids[0]


def best_pairs(node: Node, place: Place, weigh) -> tuple[int, dict[int, int]]:
    """The heaviest alignment of child runs with child places that keeps their order, and its weight."""
    runs, kids = [run[0] for run in node.runs], place.kids
    start, short = 0, min(len(runs), len(kids))
    while start < short and runs[start].shape == kids[start].shape:  # equal parts in front always match
        start += 1
    pairs = {i: i for i in range(start)}
    total = 1 + sum(run.count for run in runs[:start])
    table = [[0] * (len(kids) - start + 1)]
    for run in runs[start:]:
        above, row = table[-1], [0]
        for j, kid in enumerate(kids[start:]):
            row.append(max(above[j + 1], row[j], above[j] + weigh(run, kid)))
        table.append(row)
    i, j = len(runs) - start, len(kids) - start
    total += table[i][j]
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs[start + i] = start + j
    return total, pairs


def align(page: Node, wrapper: Place) -> None:
    """Name the ``place`` of every element by simple tree matching.

    Elements without a counterpart are named after their mark and the aligned element around
    them. Equal shapes are compared once, and without Python calls for each level.
    """
    known = {}

    def weigh(node: Node, place: Place) -> int:
        if node.tag != place.tag:
            return 0
        return node.count if node.shape == place.shape else known[node.shape, place.shape][0]

    waiting = [(page, wrapper)]
    while waiting:
        node, place = waiting[-1]
        key = node.shape, place.shape
        missing = [] if key in known else [
            (run[0], kid) for run in node.runs for kid in place.kids
            if run[0].tag == kid.tag and run[0].shape != kid.shape and (run[0].shape, kid.shape) not in known]
        if not missing:
            if key not in known:
                known[key] = best_pairs(node, place, weigh)
            waiting.pop()
        waiting += missing

    waiting = [(page, wrapper, "")]
    while waiting:
        node, place, around = waiting.pop()
        if place is None:
            node.place = f"{around}/{node.mark}"
            waiting += ((kid, None, around) for kid in node.parts)
            continue
        node.place = place.name
        same = node.shape == place.shape
        pairs = None if same else known[node.shape, place.shape][1]
        for i, run in enumerate(node.runs):
            j = i if same else pairs.get(i)
            waiting += ((kid, None if j is None else place.kids[j], place.name) for kid in run)


def blocks(node: Node, headers: bool = False) -> list[tuple[str, str, str]]:
    """(path, place, text) of the text blocks below ``node`` in page order, without what stands beside the article.

    Headers count in articles only, unless ``headers`` is set.
    """
    found, words = [], []

    def end_block(path: str, place: str) -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            found.append((path, place, text))

    waiting = [(node, "", node.place, headers, False)]  # a stack, since pages may nest deeper than Python calls may
    while waiting:
        item, path, place, inside, ends = waiting.pop()
        if isinstance(item, str):
            words.append(item)
        elif ends:
            end_block(path, place)
        elif item.tag == "br":
            words.append(" ")
        elif item is node or not item.beside and (inside or item.tag != "header"):
            inside = inside or item.tag == "article"
            if item.tag not in INLINE:
                end_block(path, place)
                path, place = path if item is node else f"{path}/{item.mark}", item.place
                waiting.append((item, path, place, inside, True))
            waiting += ((kid, path, place, inside, False) for kid in reversed(item.kids))
    return found


def layout(found: list[tuple[str, str, str]]) -> str:
    """Path of the innermost element around the blocks that holds more than half of their text."""
    sizes = Counter()
    for path, _, text in found:
        sizes[path.rpartition("/")[0]] += len(text)
    half, around = sum(sizes.values()) / 2, Counter()
    for path, size in sizes.items():
        while path:
            around[path] += size
            path = path.rpartition("/")[0]
    return max((path for path, size in around.items() if size > half), key=len, default="")


def fingerprint(*parts: str) -> int:
    """A signed 64-bit hash of some strings."""
    value = xxhash.xxh3_64_intdigest("\0".join(parts).encode("utf-8", "surrogatepass"))
    return value - (value >> 63 << 64)


def main_text(page: Node, template: set[tuple[str, str]] = frozenset()) -> str:
    """Blocks of the content slot, two line breaks apart.

    The slot is the ``article`` or ``main`` element with the most text that varies, else
    the element that still holds most of the page's text without its surroundings.
    """
    def weight(node: Node) -> int:
        return sum(len(text) for _, place, text in blocks(node) if (place, text) not in template)

    marked, waiting = [], [page]
    while waiting:
        node = waiting.pop()
        if node.tag in ("article", "main"):
            marked.append(node)
        if node is page or not node.beside:
            waiting += (kid for kid in reversed(node.kids) if isinstance(kid, Node))
    articles = [node for node in marked if node.tag == "article"] or marked
    slot = max(articles, key=weight) if articles else page
    while not articles:  # go down while one child element holds nearly all varying text
        kids = [kid for kid in slot.kids if isinstance(kid, Node) and not kid.beside and kid.tag not in INLINE]
        inner = max(kids, key=weight, default=None)
        if inner is None or inner.tag in ("p", "h1", "h2", "h3", "ul", "ol", "table") or weight(inner) < 0.9 * weight(slot):
            break
        slot = inner
    return "\n\n".join(text for _, place, text in blocks(slot, True) if (place, text) not in template)


def outlines(rows: DataFrame) -> DataFrame:
    """``host`` and ``outline``, from one page of each host with at least four pages.

    ``rows`` has ``host`` and ``html``. The page with the smallest hash is taken, so that only hashes move.
    """
    mark = F.xxhash64("html")
    chosen = rows.where("host != ''").groupBy("host").agg(F.min(mark).alias("mark"), F.count("*").alias("pages")).where("pages >= 4")

    def run(batches):
        for part in slices(batches, "html"):
            yield pa.RecordBatch.from_arrays([part.column("host"), pa.array([outline(parse(html)) for html in part.column("html").to_pylist()],
                                                                            pa.string())], names=["host", "outline"])

    pages = join_small(rows.withColumn("mark", mark), cut_lineage(chosen.select("host", "mark")), ["host", "mark"])
    return cut_lineage(pages.select("host", "html").dropDuplicates(["host"]).mapInArrow(run, "host string, outline string"))


class Wrappers:
    """Outlines as trees; the one used last is kept, since many pages of a host come in a row."""

    def __init__(self):
        self.text, self.wrapper = None, None

    def page(self, html: str, text: str | None) -> Node:
        """The page, aligned with its host's outline if there is one."""
        page = parse(html)
        if text is not None:
            if text != self.text:
                self.text, self.wrapper = text, read_outline(text)
            align(page, self.wrapper)
        return page


def templates(rows: DataFrame) -> DataFrame:
    """``host`` and ``template``: fingerprints of the (place, text) that most different pages of the host or of a layout share.

    ``rows`` has ``host``, ``html`` and ``outline``. It takes four different pages, so that copies of a
    page or a passage that a few pages quote don't pass for template. Counts are added up
    in each task first, so a host with a third of all pages gathers nowhere.
    """
    out = pa.schema([("host", pa.string()), ("layout", pa.int64()), ("page", pa.int64()), ("blocks", pa.list_(pa.int64()))])

    def run(batches):
        wrappers = Wrappers()
        for part in slices(batches, "html"):
            found = []
            for html, text in zip(part.column("html").to_pylist(), part.column("outline").to_pylist()):
                page = blocks(wrappers.page(html, text), True)
                marks = [fingerprint(*block[1:]) for block in page]
                found.append((fingerprint(layout(page)), fingerprint(*map(str, marks)), sorted(set(marks))))
            yield record_batch(out, (part.column("host"), *zip(*found)))

    pages = cut_lineage(rows.where("outline IS NOT NULL").select("host", "html", "outline")
                        .mapInArrow(run, "host string, layout long, page long, blocks array<long>")
                        .dropDuplicates(["host", "page"]))
    # A page counts for its host and for its layout.
    scoped = pages.select("host", "blocks", F.explode(F.array(F.xxhash64("host"), F.xxhash64("host", "layout"))).alias("scope"))
    sizes = scoped.groupBy("scope").agg(F.count("*").alias("pages"), F.min("host").alias("host")).where("pages >= 4")
    shared = (scoped.select("scope", F.explode("blocks").alias("block")).groupBy("scope", "block")
              .agg(F.count("*").alias("n")).where("n > 2"))  # more than half of four
    return (shared.join(sizes, "scope").where("2 * n > pages")
            .groupBy("host").agg(F.collect_set("block").alias("template")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` of every page.

    All pages of a host teach its template (see ``templates``). Outlines and templates go to
    the pages while they are small, so a host with very many pages is read by all tasks. Pages
    without a host or from a host with few pages are read by their own structure. Null or
    empty html gives an empty text. One row comes back per input row, repeated rows
    included; other columns are not carried.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z]+://([^/?#]+)", 1)).alias("host"))
    known = outlines(rows)
    wrappers = cut_lineage(known.join(templates(join_small(rows, known, "host")), "host"))

    def read(batches):
        pages = Wrappers()
        for part in slices(batches, "html"):
            texts = []
            for html, text, marks in zip(*(part.column(name).to_pylist() for name in ("html", "outline", "template"))):
                page, marks = pages.page(html, text), frozenset(marks or ())
                texts.append(main_text(page, {block[1:] for block in blocks(page, True) if fingerprint(*block[1:]) in marks} if marks else marks))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, url string, text string"
    return (join_small(rows, wrappers, "host", "left").select("id", "url", "html", "outline", "template").mapInArrow(read, schema)
            .withColumnsRenamed({"id": id_col, "url": url_col}))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{base}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
