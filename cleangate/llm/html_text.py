"""Main text of web pages, without the templates of their sites.

Every element subtree is hashed.  Spark counts, per host, in how many
different surroundings each subtree stands; one that recurs in many, measured
by the number of the host's pages, is part of the site's template and is
deleted from all pages of that host.  Inside an article it must recur on most
pages of the host.  A subtree that recurs only because whole articles were
copied stands in the same surroundings each time and stays.  Paragraphs,
headings and other prose inside an article always stay.

Elements that never hold main text by their kind (navigation, forms, scripts
and so on) or by a class name or role are left out as well.  Ids are not asked,
since they often name what a section is about.  Headings, paragraphs and other
prose are never judged by name, and sections and articles only if they are
named as reader comments.  Headers, footers and asides within the main part stay
unless they recur.  A null page has an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cleangate.llm.inputs import read_table
from cleangate.session import ensure_checkpoint_dir

#: Surroundings in which a subtree must recur on a large host to count as template.
MIN_SURROUNDINGS = 20
#: On smaller hosts, this share of the pages is enough, but never fewer than LEAST_SURROUNDINGS.
TEMPLATE_SHARE = 0.25
LEAST_SURROUNDINGS = 3
#: Inside an article, a subtree is template only if it recurs on more than this share of the host's pages.
ARTICLE_SHARE = 0.5

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title noscript iframe template svg select".split())
_DROPPED = _RAW | set("head nav form button dialog menu canvas audio video".split())
_EDGES = {"header", "footer", "aside"}
_NOT_BY_NAME = set(
    "article main body section h1 h2 h3 h4 h5 h6 p blockquote pre table thead tbody tr td th dl dt dd figure figcaption".split()
)
#: Blocks that may hold reader comments.
_COMMENTED = set("article section div ol ul li aside".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr object "
    "math mi mn mo ms mtext mrow msup msub msubsup mfrac msqrt mroot mover munder munderover mfenced mstyle semantics".split()
)
_PROSE = _INLINE | set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tr td th figure figcaption".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CLOSES_P = _PROSE - _INLINE - {"li", "dt", "dd", "tr", "td", "th"} | set("div section article main aside nav header footer form hr address details fieldset".split())
_BOILERPLATE = re.compile(
    r"(?:^|\s)(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|newsletter|subscribe|"
    r"subscription|popup|modal|overlay|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|related|recommended|"
    r"share|sharing|social|comments?|disqus|replies|footer|header|masthead|copyright|login|signup|search|pagination|pager|"
    r"alert|toolbar|contentinfo|complementary|dialog)(?:$|\s)",
    re.I,
)
#: Parts of compound names such as cookie-banner that leave no doubt.
_BOILERPLATE_PART = re.compile(
    r"(?<![^\s_-])(?:advert\w*|sponsored|banner|consent|gdpr|notice|newsletter|subscribe|popup|modal|overlay|navbar|breadcrumbs?|"
    r"sidebar|disqus|pagination)(?![^\s_-])",
    re.I,
)
_COMMENTS = re.compile(r"(?<![^\s_-])(?:comments?|commentlist|disqus|replies)(?![^\s_-])", re.I)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|$)", re.S
)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_ROLES = re.compile(r"""(?<![\w-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_SPACE = re.compile(r"[\s\x1c-\x1f]+")


def _is_boilerplate(name: str, attributes: str) -> bool:
    """Whether an element's classes or role name something other than main text."""
    roles = " ".join("".join(m) for m in _ROLES.findall(attributes))
    if name in _COMMENTED and _COMMENTS.search(roles):
        return True
    if name in _NOT_BY_NAME:
        return False
    return bool(_BOILERPLATE.search(roles) or name not in _INLINE and _BOILERPLATE_PART.search(roles))


class Element:
    """An element with its children in page order, texts as strings."""

    __slots__ = ("name", "naming", "boilerplate", "hidden", "children", "digest")

    def __init__(self, name: str, attributes: str = ""):
        self.name = name
        self.naming = " ".join("".join(m) for m in _NAMING.findall(attributes)) if attributes else ""
        self.boilerplate = bool(self.naming) and _is_boilerplate(name, attributes)
        self.hidden = bool(attributes and _HIDDEN.search(attributes))
        self.children: list[Element | str] = []
        self.digest = 0


def parse(html: str | None) -> Element:
    """The element tree of a page; missing end tags are supplied as browsers do in common cases."""
    html = html or ""
    root = Element("html")
    stack, at, length = [root], 0, len(html)
    still_open: Counter[str] = Counter()

    def close(depth: int) -> None:
        still_open.subtract(element.name for element in stack[depth:])
        del stack[depth:]

    while at < length:
        tag = _MARKUP.search(html, at)
        text = html[at : tag.start() if tag else length]
        if text:
            stack[-1].children.append(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or name == "html":
            continue
        if tag[1]:
            if still_open[name] > 0:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].name == name))
            continue
        ends = {"p"} if name in _CLOSES_P else _CLOSED_BY.get(name, ())
        if any(still_open[end] > 0 for end in ends):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name in ends:
                    close(depth)
                    break
                if stack[depth].name not in _INLINE and stack[depth].name != "p":
                    break
        element = Element(name, tag[3])
        stack[-1].children.append(element)
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else length if name in ("script", "style") else at
        elif name not in _VOID and not tag[3].endswith("/"):
            stack.append(element)
            still_open[name] += 1
    return root


def _walk(root: Element) -> list[tuple[Element, Element]]:
    """Every element with its parent, parents first."""
    found, at = [(root, root)], 0
    while at < len(found):
        own = found[at][0]
        found += [(child, own) for child in own.children if not isinstance(child, str)]
        at += 1
    return found


def hash_subtrees(root: Element) -> list[tuple[Element, Element]]:
    """Set every element's digest from its name, naming attributes and contents."""
    order = _walk(root)
    for element, _ in reversed(order):
        parts = [c if isinstance(c, str) else f"<{c.digest}>" for c in element.children]
        content = f"{element.name} {element.naming}>{''.join(parts)}"
        element.digest = xxh3_64_intdigest(content.encode()) - (1 << 63)
    return order


def _never_main(element: Element) -> bool:
    return element.name in _DROPPED or element.hidden or element.boilerplate


def _region(order: list[tuple[Element, Element]]) -> str | None:
    """The kind of element that holds the page's main part, if it has one."""
    kinds = {element.name for element, _ in order if not _never_main(element)}
    return next((name for name in ("article", "main") if name in kinds), None)


def _may_be_template(element: Element, region: str | None) -> bool:
    if element.name in _INLINE or element.name in ("html", "body", region):
        return False
    return not (region and element.name in _PROSE) and not _never_main(element)


def _candidates(order: list[tuple[Element, Element]], region: str | None) -> list[tuple[Element, Element, bool]]:
    """What could be template, its parent, and whether it stands within the main part.

    Headers, footers and asides outside the main part go anyway.
    """
    within: set[int] = set()
    found = []
    for element, parent in order:
        if id(parent) in within or element.name == region:
            within.add(id(element))
        if _may_be_template(element, region) and (element.name not in _EDGES or id(element) in within):
            found.append((element, parent, id(element) in within))
    return found


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The text blocks of a page's main part, one per line, without ``template`` subtrees.

    The main part is the page's articles, or else its main element, or else its body.
    """
    root = parse(html)
    order = hash_subtrees(root) if template else _walk(root)
    region = _region(order)
    blocks: list[list[str]] = [[]]
    todo: list[tuple[Element | str | None, bool]] = [(root, region is None)]
    while todo:
        node, inside = todo.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            if inside:
                blocks[-1].append(node)
        elif node.name == "br":
            blocks[-1].append(" ")
        elif node.name in _EDGES and not (region and inside):
            continue
        elif not _never_main(node) and not (node.digest in template and _may_be_template(node, region)):
            breaks = [(None, inside)] * (node.name not in _INLINE)
            within = inside or node.name == region
            todo += [*breaks, *((child, within) for child in reversed(node.children)), *breaks]
    texts = (_SPACE.sub(" ", unescape("".join(block))).strip() for block in blocks)
    return "\n".join(text for text in texts if text)


def subtree_places(pages: DataFrame) -> DataFrame:
    """Columns host, page, subtree, parent and within: digests of what could be template, and where it stands.

    ``pages`` has ``host``, ``page`` and ``html``.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
                root = parse(html)
                order = _walk(root)
                found = _candidates(order, _region(order))
                if found:
                    hash_subtrees(root)
                rows += {(host, page, element.digest, parent.digest, within) for element, parent, within in found}
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds)],
                ["host", "page", "subtree", "parent", "within"],
            )

    columns = pages.select("host", "page", "html")
    return columns.mapInArrow(places, "host string, page bigint, subtree bigint, parent bigint, within boolean")


def template_subtrees(places: DataFrame, host_pages: DataFrame, min_surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """Per host, and within articles or not, the subtrees that recur in enough different surroundings for its number of pages.

    ``host_pages`` has host and n_pages.
    """
    surroundings = places.select("host", "subtree", "within", "parent").distinct()
    counted = surroundings.groupBy("host", "subtree", "within").count().where(F.col("count") >= LEAST_SURROUNDINGS)
    share = F.greatest(F.lit(LEAST_SURROUNDINGS), F.ceil(F.col("n_pages") * TEMPLATE_SHARE))
    enough = F.when(F.col("within"), F.col("count") > F.col("n_pages") * ARTICLE_SHARE).otherwise(
        F.col("count") >= F.least(F.lit(min_surroundings), share)
    )
    return counted.join(host_pages, "host").where(enough).select("host", "subtree", "within")


def extract_main_text(pages: DataFrame, *, into: str = "text", min_surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """All columns of ``pages`` and the main text of ``html`` in ``into``, which replaces a column of that name."""
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    keyed = pages.withColumn("_page", F.xxhash64("url", "html"))
    places = subtree_places(keyed.select(host.alias("host"), F.col("_page").alias("page"), "html")).checkpoint()
    host_pages = pages.groupBy(host.alias("host")).agg(F.count("*").alias("n_pages"))
    found = places.join(template_subtrees(places, host_pages, min_surroundings), ["host", "subtree", "within"])
    by_page = found.groupBy(F.col("page").alias("_page")).agg(F.collect_set("subtree").alias("_template"))

    @F.arrow_udf("string")
    def text_of(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        pairs = zip(htmls, templates)
        return pa.array([main_text(h.as_py(), frozenset(t.as_py() or ())) for h, t in pairs], pa.string())

    joined = keyed.join(by_page, "_page", "left")
    return joined.withColumn(into, text_of("html", "_template")).drop("_page", "_template")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
