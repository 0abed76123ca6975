"""Extracting the main text of web pages with wrappers learned from all pages of a host.

Pages of a host with the same grouping elements share a layout. The layout's smallest page is its
reference: every page's tree is aligned with the reference's tree by simple tree matching, so each of
its texts fills a slot of the reference, or else stands at a path of its own. Spark counts on how many
different pages of the layout a slot holds the same text, and on how many of the host's pages a text
stands at the same path. Texts that stand on most pages are the template; the others are content. A
layout's wrapper is the path to the element that holds most of the content. A page's main text is what
lies below its layout's wrapper and is not of the template, without the parts that tags and names mark:
menus, headers, footers, sidebars, notices, adverts, forms and reader comments.

If the wrapper holds less than half of a page's own text, or nothing was learned for its layout, the
page gives the text of its article or main element if that holds half, or else all its own text.

Null and empty html give an empty text. Pages without a url form one host. Copies of a page count
once for the template and give the same text each. Broken markup is read leniently: ends that are
missing are implied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.llm.stored import stored
from trialguard.llm.tree_matching import END, TEXT, matching_texts

#: A text is of the template if it stands on so many different pages and such a share of them all.
LEAST_PAGES = 3
LEAST_SHARE = 0.8
#: The share of the text in slots that an element has to hold to be the wrapper or around it.
WRAPPED = 0.7
#: Elements nested deeper are read as children of the one at this depth, so that paths stay short.
DEPTH = 100

BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without content, and elements whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
#: Elements that hold no main text, unless an article or a page's heading lies in them.
SIDE_ELEMENTS = frozenset("aside button dialog footer head menu nav object select svg".split())
#: Words in class names and ids that mark reader comments, other side text, and words that may stand beside them there.
COMMENT_NAMES = frozenset("comment commentlist comments disqus replies respond".split())
SIDE_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs cookie cookies footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
PLAIN_NAMES = frozenset("area bar block body bottom box buttons container content form group inner item items left links list main outer posts primary reader readers right secondary section site slot thread top user users wrap wrapper".split())
#: Elements whose names count, and those whose names count only for comments: their ids are often made from titles.
NAMED = frozenset("center div dl fieldset li ol p table ul".split())
NAMED_COMMENTS = NAMED | {"article", "section"}
#: On pages without an article or main element, a name marks side text only on elements with so few characters or such a share of the text.
SMALL = 200
SMALL_SHARE = 1 / 3
#: An element that a start tag ends if it is the innermost open one of these.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/A-Za-z][^>]*>", re.S)
UNFINISHED = re.compile(r"<[!?/A-Za-z][^>]*\Z")
NAMES = re.compile(r"\b(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DIGITS = re.compile(r"[0-9]+")
#: The part of a path that ends with an article or main element or else with the last grouping one.
SLOT = re.compile(r"(?:(?!/(?:article|main)\b).)*?/(?:article|main)\b[^/]*|(?:.*/(?:html|body|center|div|section|form|table)\b[^/]*)?")

SHAPE = pa.struct([("layout", pa.int64()), ("page", pa.int64()), ("outline", pa.string()), ("texts", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32()))])
PLACED = pa.list_(pa.struct([("slot", pa.int64()), ("place", pa.int64()), ("around", pa.string()), ("size", pa.int32())]))
PARSED = pa.struct([("layout", pa.int64()), ("outline", pa.string()), ("texts", pa.list_(pa.string()))])


def marked(tag: str, attributes: str, path: str) -> str:
    """What an element's tag or names say that it holds: "comments", "form", "side" or nothing."""
    if tag in NAMED_COMMENTS and attributes:
        names = [{w.lower() for w in WORDS.findall(name)} for m in NAMES.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").split()]
        if any(words & COMMENT_NAMES and words <= COMMENT_NAMES | PLAIN_NAMES for words in names):
            return "comments"
        if tag in NAMED and any(words & SIDE_NAMES and words <= SIDE_NAMES | PLAIN_NAMES for words in names):
            return "side"
    return "form" if tag == "form" else "side" if tag == "header" and "/article" not in path else ""


@dataclass(slots=True)
class Element:
    """An element of a page while it is read. `size` counts the characters of the text in it."""

    tag: str
    path: str
    parent: Element | None = None
    mark: str = ""
    size: int = 0
    holds_article: bool = False
    holds_heading: bool = False
    holds_menu: bool = False

    def around(self) -> Iterator[Element]:
        """The element and those that it lies in."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent


def without_sides(blocks: list[tuple[Element, str]]) -> list[tuple[Element, str]]:
    """The blocks outside side elements and outside elements that their names mark.

    Whatever their size, comments go, and forms but those around an article or a page's menus. If nothing
    would stay, the forms do, then what names mark.
    """
    has_article = False
    for element, text in blocks:
        around = list(element.around())
        article = heading = menu = False
        in_comments = any(e.mark == "comments" for e in around)
        for e in around:
            e.size += len(text)
            article = article or (e.tag in ("article", "main") and not in_comments)
            heading = heading or article or e.tag == "h1"
            e.holds_article = e.holds_article or article
            e.holds_heading = e.holds_heading or heading
            e.holds_menu = e.holds_menu or menu
            menu = menu or e.tag in ("nav", "header", "footer")
        has_article = has_article or article
    rest = [(e, t) for e, t in blocks if not any(x.tag in SIDE_ELEMENTS and not x.holds_heading for x in e.around())]
    small = max(SMALL, SMALL_SHARE * sum(len(t) for _, t in rest))

    def aside(e: Element) -> bool:
        if e.holds_article or e.holds_heading and e.tag != "header":
            return False
        return e.mark == "comments" or e.mark == "side" and (has_article or e.size <= small)

    named = [(e, t) for e, t in rest if not any(aside(x) for x in e.around())]
    kept = [(e, t) for e, t in named if not any(x.mark == "form" and not x.holds_heading and not x.holds_menu for x in e.around())]
    return kept or named or rest


def outlined(elements: list[Element]) -> str:
    """The outline of the tree above some texts, given the element that each of them lies in."""
    words: list[str] = []
    opened: list[Element] = []
    for element in elements:
        around = list(element.around())[-2::-1]
        same = next((n for n, (a, b) in enumerate(zip(opened, around)) if a is not b), min(len(opened), len(around)))
        words += [END] * (len(opened) - same)
        words += [e.path.rpartition("/")[2] for e in around[same:]]
        words.append(TEXT)
        opened = around
    return " ".join(words)


def text_paths(outline: str) -> list[str]:
    """The path of each text of an outline: the labels around it, each after a "/"."""
    paths, around = [], [""]
    for word in outline.split(" ") if outline else ():
        if word == TEXT:
            paths.append(around[-1])
        elif word == END:
            around.pop()
        else:
            around.append(f"{around[-1]}/{word}")
    return paths


def text_blocks(html: str) -> tuple[str, list[str]]:
    """The outline and texts of a page's blocks in page order, but for the parts marked as no main text.

    An element's label is the tag's name and its first class, with 0 for each number. Inside a block white
    space becomes one space.
    """
    open_elements = [Element("", "")]
    blocks: list[tuple[Element, str]] = []
    parts: list[str] = []
    at = 0

    def block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((open_elements[-1], text))

    while found := TAG.search(html, at):
        if found.start() > at:
            parts.append(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not found[1]:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS or tag in SIDE_ELEMENTS:
            block()
            if found[1]:
                depth = next((n for n in range(len(open_elements) - 1, 0, -1) if open_elements[n].tag == tag), None)
                if depth:
                    del open_elements[depth:]
                continue
            if open_elements[-1].tag == "p" or open_elements[-1].tag in ENDS.get(tag, ()):
                open_elements.pop()
                if tag == "tr" and open_elements[-1].tag == "tr":
                    open_elements.pop()
            if tag not in VOID:
                parent = open_elements[-1] if len(open_elements) <= DEPTH else open_elements[DEPTH]
                classes = next((c.split()[0] for m in NAMES.finditer(found[3]) if m[1].lower() == "class" and (c := (m[2] or m[3] or m[4] or "").lower()).strip()), "") if found[3] else ""
                label = tag + (classes and "." + DIGITS.sub("0", classes).replace("/", ""))
                open_elements.append(Element(tag, f"{parent.path}/{label}", parent, marked(tag, found[3], parent.path)))
    parts.append(UNFINISHED.sub("", html[at:]))
    block()
    kept = without_sides(blocks)
    return outlined([e for e, _ in kept]), [t for _, t in kept]


def number(*parts: str) -> int:
    """64 bits that stand for some strings."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def slot(path: str) -> str:
    """The path to the innermost grouping element around a block, not below an article."""
    return SLOT.match(path)[0]


def layout(outline: str) -> int:
    """Stands for the grouping elements of a page that hold text."""
    return number(*sorted({slot(p) for p in set(text_paths(outline))}))


def below(path: str, top: str) -> bool:
    return path == top or path.startswith(top + "/")


def wrapper(sizes: dict[str, int]) -> str | None:
    """The path to the element that holds most of the text; sizes has the characters at each path."""
    path = ""
    while not re.search(r"/(article|main)\b[^/]*$", path):
        inside: Counter[str] = Counter()
        for p, n in sizes.items():
            if p != path and below(p, path):
                inside["/".join(p.split("/")[: path.count("/") + 2])] += n
        child = max(inside, key=lambda p: (inside[p], p), default=None)
        if child is None or inside[child] < WRAPPED * sum(sizes.values()):
            break
        path = child
    return path or None


def places(outline: str, texts: list[int], reference: str | None) -> list[tuple[int, int]]:
    """For each text two numbers: it in its slot of the reference, and it at its path."""
    paths = text_paths(outline)
    slots = matching_texts(outline, reference) if reference else [-1] * len(paths)
    at = [number(p, str(t)) for p, t in zip(paths, texts)]
    return [(number(str(n), str(t)) if n >= 0 else place, place) for n, t, place in zip(slots, texts, at)]


def main_text(html: str | None, path: str | None = None, reference: str | None = None, template: Set[int] = frozenset()) -> str:
    """A page's main text, one block to a line.

    path is its layout's wrapper, reference the outline of the layout's reference page, and template has the
    numbers of constant texts.
    """
    outline, texts = text_blocks(html or "")
    return chosen(outline, texts, path, reference, template)


def chosen(outline: str, texts: list[str], path: str | None, reference: str | None, template: Set[int]) -> str:
    """The main text from a page's outline and texts."""
    blocks = list(zip(text_paths(outline), texts))
    found = places(outline, [number(t) for t in texts], reference) if template else [(0, 0)] * len(blocks)
    own = [b for b, numbers in zip(blocks, found) if template.isdisjoint(numbers)] or blocks
    half = sum(len(t) for _, t in own) / 2
    for kept in ([t for p, t in own if path and below(p, path)], [t for p, t in own if re.search(r"/(article|main)\b", p)]):
        if kept and sum(map(len, kept)) >= half:
            return "\n".join(kept)
    return "\n".join(t for _, t in own)


def host(url: Column) -> Column:
    """A url's host in lower case, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def shapes(pages: DataFrame) -> DataFrame:
    """Each different page of a host once: site, layout, outline, and its texts' numbers and sizes."""

    @F.arrow_udf("struct<layout:long,page:long,outline:string,texts:array<long>,sizes:array<int>>")
    def shaped(htmls: pa.Array) -> pa.Array:
        out = []
        for html in htmls:
            outline, texts = text_blocks(html.as_py() or "")
            numbers = [number(t) for t in texts]
            out.append({"layout": layout(outline), "page": number(outline, *map(str, numbers)), "outline": outline, "texts": numbers, "sizes": [len(t) for t in texts]})
        return pa.array(out, SHAPE)

    site = F.xxhash64(host(F.col("url")))
    read = pages.select(site.alias("site"), shaped(F.col("html").cast("string")).alias("shape")).select("site", "shape.*")
    read = read.where(F.size("texts") > 0).withColumn("layout", F.xxhash64("site", "layout"))
    return stored(read.dropDuplicates(["site", "page"]), "page-shapes")


def aligned(different: DataFrame) -> DataFrame:
    """The texts of each different page, placed in the slots of its layout's reference page."""

    @F.arrow_udf("array<struct<slot:long,place:long,around:string,size:int>>")
    def placed(outlines: pa.Array, texts: pa.Array, sizes: pa.Array, references: pa.Array) -> pa.Array:
        out = []
        for outline, numbers, lengths, reference in zip(*(c.to_pylist() for c in (outlines, texts, sizes, references))):
            around = map(slot, text_paths(outline))
            out.append([{"slot": s, "place": p, "around": a, "size": n} for (s, p), a, n in zip(places(outline, numbers, reference), around, lengths)])
        return pa.array(out, PLACED)

    smallest = F.min(F.struct(F.length("outline").alias("length"), "outline"))["outline"]
    references = different.groupBy("layout").agg(F.count("*").alias("pages"), smallest.alias("reference")).where(F.col("pages") >= LEAST_PAGES)
    read = different.join(references, "layout", "left")
    return stored(read.select("site", "layout", "reference", placed("outline", "texts", "sizes", "reference").alias("blocks")), "page-slots")


def templates(pages: DataFrame) -> DataFrame:
    """Per layout its reference page, the path to its pages' main text and the numbers of the template's texts."""
    different = aligned(shapes(pages))
    by_group = F.explode(F.array(F.struct(F.col("site").alias("group"), F.array_distinct("blocks.place").alias("ids")), F.struct(F.col("layout").alias("group"), F.array_union("blocks.slot", "blocks.place").alias("ids"))))
    groups = different.select(by_group.alias("g")).select("g.*")
    totals = groups.groupBy("group").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    counts = groups.select("group", F.explode("ids").alias("id")).groupBy("group", "id").agg(F.count("*").alias("n"))
    constant = counts.where(F.col("n") >= LEAST_PAGES).join(totals, "group").where(F.col("n") >= LEAST_SHARE * F.col("pages"))
    constant = stored(constant.groupBy("group").agg(F.collect_list("id").alias("ids")), "page-templates")

    none = F.array().cast("array<bigint>")
    of = lambda group: constant.select(F.col("group").alias(group), F.col("ids").alias(f"{group}_ids"))
    layouts = different.groupBy("site", "layout").agg(F.first("reference").alias("reference")).join(of("site"), "site", "left").join(of("layout"), "layout", "left")
    layouts = stored(layouts.select("layout", "reference", F.array_union(F.coalesce("site_ids", none), F.coalesce("layout_ids", none)).alias("template")), "page-layouts")

    filled = different.select("layout", "blocks").join(layouts.where("reference is not null").select("layout", "template"), "layout")
    content = F.filter("blocks", lambda b: ~F.array_contains("template", b["slot"]) & ~F.array_contains("template", b["place"]))
    filled = filled.select("layout", F.explode(content).alias("b"))
    sizes = filled.groupBy("layout", "b.around").agg(F.sum("b.size").alias("size")).groupBy("layout").agg(F.collect_list(F.struct("around", "size")).alias("sizes"))

    @F.arrow_udf("string")
    def wrapped(lists: pa.Array) -> pa.Array:
        return pa.array([wrapper({x["around"]: x["size"] for x in some.as_py()}) for some in lists], pa.string())

    paths = sizes.select("layout", wrapped("sizes").alias("path"))
    learned = layouts.join(paths, "layout", "left").where("path is not null or size(template) > 0")
    return stored(learned, "page-wrappers")  # read anew, so that Spark can split a layout with many pages in a later join


def extract(pages: DataFrame) -> DataFrame:
    """pages (with url and html) without their html, with `text`, the main text."""

    @F.arrow_udf("struct<layout:long,outline:string,texts:array<string>>")
    def parsed(htmls: pa.Array) -> pa.Array:
        read = (text_blocks(html.as_py() or "") for html in htmls)
        return pa.array([{"layout": layout(outline), "outline": outline, "texts": texts} for outline, texts in read], PARSED)

    @F.arrow_udf("string")
    def main_texts(*columns: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in columns))
        return pa.array([chosen(outline, texts, path, reference, set(template or ())) for outline, texts, path, reference, template in rows], pa.string())

    others = [c for c in pages.columns if c not in ("html", "text")]
    read = pages.select(*others, F.xxhash64(host(F.col("url"))).alias("_site"), parsed(F.col("html").cast("string")).alias("_page"))
    read = read.withColumn("_layout", F.xxhash64("_site", "_page.layout"))
    learned = templates(pages).select(*(F.col(c).alias(f"_{c}") for c in ("layout", "path", "reference", "template")))
    return read.join(learned, "_layout", "left").select(*others, main_texts("_page.outline", "_page.texts", "_path", "_reference", "_template").alias("text"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract(pages.select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
