"""Main text of web pages with the help of templates deduced per site.

Pages of a site are filled into templates.  Tokens of a template, elements with
their place and texts that never change, occur equally often on each page, so
they share an occurrence vector.  Vectors are summed up as fingerprints, which
makes the grouping one aggregation however many pages a site has.  Groups that
enough pages share are nested by how common they are; the slots between their
tokens hold what is particular to a page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextblock.llm.store import Scratch

# A quote opens a value only after an equals sign; elsewhere it is a stray character of the tag.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[A-Za-z/!?](?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+(?:>|\Z)""", re.S)
_NAME = re.compile(r"</?([A-Za-z][A-Za-z0-9:-]*)")
_ATTRIBUTE = re.compile(r"""\s(class|id|role|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?(?=[\s/>"'])""", re.I)

# Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end a block.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "ruby", "rb", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that an opening tag of the same group ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_OUTER = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body"}

# Elements beside the main text, and words in class, id or role that mark such elements.
_BESIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "fieldset"} | _RAW
_BESIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disclaimer disqus footer form header login menu modal nav navbar navigation newsletter notice"
    " notices notification popup promo promotion related replies reply respond search share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split())
# Words for parts of the layout.  A wrapper may carry them for what it holds among others; adverts and comments have no such wrappers.
_LAYOUT = {"banner", "footer", "form", "header", "login", "menu", "nav", "navbar", "navigation", "search", "sidebar", "toolbar", "widget"}
# Class names that begin so tell about the page or the text: "no-sidebar", "long-form".
_ABOUT = {"has", "is", "long", "no", "not", "short", "with", "without"}
# Headers of these hold a title.
_TEXTS = {"article", "entry", "post", "story"}


def _beside_words(names: str) -> set[str]:
    """Words for things beside the text in class names and ids."""
    parts = [re.split(r"[^a-z]+", name) for name in names.split()]
    return {w for p in parts if p[0] not in _ABOUT for w in _BESIDE_WORDS.intersection(p) if w != "header" or not _TEXTS.intersection(p)}


@dataclass
class _Element:
    name: str
    parent: int
    label: str  # name with classes and id, and a digest of the parent's label
    beside: bool  # by name
    marked: set[str]  # words for things beside the text in class, id or role
    content: str = ""  # "article" or "main"


@dataclass
class Block:
    """One block of text, and the element it stands in."""

    text: str
    element: int
    heading: bool
    linked: int  # characters inside links


def parse(html: str) -> tuple[list[_Element], list[Block]]:
    """Elements and text blocks of a page, in order.  Unclosed and stray tags do no harm."""
    elements = [_Element("", -1, "", False, set())]
    blocks: list[Block] = []
    parts: list[str] = []
    stack, links, linked, heading = [0], 0, 0, False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1], heading, linked))
        parts.clear()
        linked = 0

    at = 0
    while at < len(html):
        tag = _MARKUP.search(html, at)
        if piece := html[at:tag.start() if tag else len(html)]:
            parts.append(piece)
            linked += len(piece) if links else 0
        if not tag:
            break
        at = tag.end()
        named = _NAME.match(tag[0])
        if not named:
            continue
        name, closing = named[1].lower(), tag[0][1] == "/"
        if name in _RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html) if name in ("script", "style") else at
            end_block()
            continue
        if name in _INLINE:
            links = max(0, links + (-1 if closing else 1)) if name == "a" else links
            continue
        end_block()
        if name in _VOID:
            continue
        if name in _HEADINGS or name == "p":
            heading, links = name in _HEADINGS and not closing, 0
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].name == name:
                    del stack[depth:]
                    break
            continue
        while elements[stack[-1]].name in _ENDED_BY.get(name, ()):
            stack.pop()
        found = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(tag[0])}
        words = _beside_words(f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}")
        content = name if name in ("article", "main") else "main" if "main" == found.get("role") else ""
        unseen = "hidden" in found or "display:none" in found.get("style", "").replace(" ", "")
        parent = stack[-1]
        label = f"{xxhash.xxh3_64_hexdigest(elements[parent].label)}/{name}.{found.get('class', '')}#{found.get('id', '')}"
        elements.append(_Element(name, parent, label, name in _BESIDE or unseen, words, content))
        if content and not words:
            # What holds the article is not beside it, whatever its classes say.
            while parent > 0:
                elements[parent].marked = set()
                parent = elements[parent].parent
        stack.append(len(elements) - 1)
    end_block()
    return elements, blocks


def _unmark_text(elements: list[_Element], blocks: list[Block]) -> None:
    """Take back layout marks of elements that hold most of the page's text: what they hold can't be beside it."""
    hidden, held = [False] * len(elements), [0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        hidden[i] = hidden[e.parent] or e.beside
    for b in blocks:
        held[b.element] += 0 if hidden[b.element] else len(b.text) - b.linked
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    for i, e in enumerate(elements):
        if e.marked and e.marked <= _LAYOUT and 2 * held[i] > held[0]:
            e.marked = set()


def _token(place: str, text: str | None = None) -> int:
    """Even for an element, odd for a text in it."""
    if text is None:
        return (xxhash.xxh3_64_intdigest(place) & ~1) - (1 << 63)
    return (xxhash.xxh3_64_intdigest(f"{place}={text}") | 1) - (1 << 63)


def page_tokens(html: str) -> Counter:
    """Template token candidates of a page: its elements by place, and its texts by place."""
    elements, blocks = parse(html)
    return Counter([_token(e.label) for e in elements] + [_token(elements[b.element].label, b.text) for b in blocks])


def main_text(html: str, template: dict[int, bool]) -> str:
    """Text of the slots that make up the article, blocks joined by one space.

    ``template`` holds the tokens of the page's site, True for those whose group
    repeats.  Other tokens make up the frame: a slot is what stands inside a
    frame element, along with the repeated records nested there.  Without a
    template, the elements that occur once on the page are the frame.

    The slot with the most text of its own tells where the article is: in
    article elements, in the main element, or outside of both.  Elements beside
    the text, by their name or classes, don't count, nor do texts of the template.
    """
    elements, blocks = parse(html)
    _unmark_text(elements, blocks)
    places = [_token(e.label) for e in elements]
    if not template:
        template = {place: n > 1 for place, n in Counter(places).items()}
    beside, content, in_header = [False], [""], [False]
    slot, record, article = [0], [False], [0]
    for i, e in enumerate(elements[1:], 1):
        inside = content[e.parent]
        header = (e.name == "header" or e.marked == {"header"}) and bool(inside)  # an article's own header may hold its title
        in_header.append(in_header[e.parent] or header)
        beside.append(beside[e.parent] or (not header and (e.beside or bool(e.marked))))
        content.append("article" if "article" in (inside, e.content) else inside or e.content)
        repeats = template.get(places[i])
        slot.append(i if repeats is False else slot[e.parent])
        record.append(repeats is not False and (bool(repeats) or record[e.parent]))
        article.append(article[e.parent] or (i if e.content == "article" else 0))

    def of_template(b: Block) -> bool:
        return _token(elements[b.element].label, b.text) in template

    seen = [b for b in blocks if not beside[b.element] and (b.heading or not in_header[b.element])]
    # A page that repeats most others of its site has nothing else.
    seen = [b for b in seen if not of_template(b)] or [b for b in seen if content[b.element]]
    seen = [b for b in seen if content[b.element] or 2 * b.linked < len(b.text)]
    framed = any(article[b.element] and template.get(places[article[b.element]]) is not True for b in seen)
    sizes: Counter = Counter()
    for b in seen:
        # Records beside an article of the frame, such as replies, are not what the page is about.
        if article[b.element] or not (framed and record[b.element]):
            sizes[content[b.element], article[b.element] or slot[b.element]] += len(b.text) - min(b.linked, len(b.text) - 1)
    if not sizes:
        return ""
    (part, main), size = max(sizes.items(), key=lambda x: (x[1], x[0][0] == "article"))
    others = {a for kind, a in sizes if kind == "article" and a != main and template.get(places[a])}
    if part == "article" and template.get(places[main]):
        others = set()  # the page is a list of articles
    elif part != "article":
        others = {a for kind, a in sizes if kind == "article"}
    # Articles beside a longer text are teasers; with more text than that, they may be what the page is about.
    if sum(sizes["article", a] for a in others) > size:
        others = set()
        parts = {part, "article"}
    else:
        parts = {part}
    return " ".join(b.text for b in seen if content[b.element] in parts and article[b.element] not in others)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def deduce_templates(pages: DataFrame, min_pages: int = 3, min_share: float = 0.5) -> DataFrame:
    """One row per host: its template as groups of tokens, the most common group first.

    Tokens form a group if they occur equally often on each page; it repeats if
    it occurs more than once on some page.  A group is valid if at least ``min_pages`` pages and ``min_share`` of the host's pages
    have it.  Texts without an element that comes and goes with them may be
    quotes, so they need nine tenths of the pages.  Tasks add up their pages'
    vectors before anything is shuffled.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0, 0, 0])

        def flush() -> pa.RecordBatch:
            rows = [(h, t, *v) for (h, t), v in sums.items()]
            sums.clear()
            columns = zip(*rows) if rows else [[]] * 6
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 5))],
                ["host", "token", "pages", "vector_a", "vector_b", "times"])

        for batch in batches:
            for host, page, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for token, n in page_tokens(html or "").items():
                    place = xxhash.xxh3_64_intdigest(f"{page}:{n}")
                    v = sums[host, token]
                    v[0] += 1
                    # sums of 31-bit hashes, which the rows of no table overflow
                    v[1] += place >> 33
                    v[2] += place & 0x7FFFFFFF
                    v[3] += n
                if len(sums) > 200_000:
                    yield flush()
        yield flush()

    found = pages.select(_host(F.col("url")).alias("host"), F.coalesce(F.col("page_id").cast("string"), F.col("url"), F.lit("")).alias("page"), "html")
    tokens = found.where("html IS NOT NULL AND host <> ''").mapInArrow(
        vectors, "host string, token long, pages long, vector_a long, vector_b long, times long")
    tokens = tokens.groupBy("host", "token").agg(*[F.sum(c).alias(c) for c in ("pages", "vector_a", "vector_b", "times")]).where(F.col("pages") >= min_pages)
    tokens = Scratch(pages.sparkSession, "page-tokens").keep(tokens)
    # Every page has the root element, so the largest count is the number of pages.  Rare tokens go before
    # anything is collected: what is left of a host is no longer than a few of its pages.
    hosts = tokens.groupBy("host").agg(F.max("pages").alias("most"))
    common = tokens.join(hosts, "host").where(F.col("pages") >= F.col("most") * min_share)
    groups = common.groupBy("host", "pages", "vector_a", "vector_b", (F.col("times") > F.col("pages")).alias("repeats")).agg(
        F.collect_list("token").alias("tokens"), F.bool_or(F.pmod("token", F.lit(2)) == 0).alias("placed"), F.max("most").alias("most"))
    groups = groups.where(F.col("placed") | (F.col("pages") >= F.col("most") * 0.9))
    return groups.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("pages", "repeats", "tokens")), asc=False).alias("groups"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``.

    A page without html, or without main text, has an empty text.  Pages
    without a host, or with few others beside them, have no template and are
    read by their own elements alone.
    """
    templates = Scratch(pages.sparkSession, "page-templates").keep(deduce_templates(pages)).select(
        F.col("host").alias("of"), F.col("groups").alias("template"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[int, bool]] = {}
        for batch in batches:
            texts = []
            for host, html, template in zip(batch.column(2), batch.column(3), batch.column(4)):
                host = host.as_py()
                if host not in known:
                    if len(known) > 100:
                        known.clear()
                    known[host] = {t: g["repeats"] for g in template.as_py() or () for t in g["tokens"]}
                texts.append(main_text(html.as_py() or "", known[host]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", _host(F.col("url")).alias("host"), "html")
    joined = rows.join(templates, F.col("host") == F.col("of"), "left").select("page_id", "url", "host", "html", "template")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
