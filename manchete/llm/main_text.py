"""Main text of web pages by removing the site's template.

Every grouping element of a page (``div``, ``nav``, ``section`` and the like)
gets a frame: a hash of its tag, its class, id and role, the frames of its
children, and its text. Furniture and groups that mostly consist of links are
hashed without their texts, as menus differ from page to page. Spark counts on how many pages of a host each
frame occurs. A frame that recurs is part of the site's template and its whole
subtree goes, unless it is or holds the page's article. Inside the article only
parts marked as furniture (comments, forms, adverts) can be template. Hosts with
too few pages show no recurrence; there the marks alone decide.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from manchete.llm.batches import add_text_columns

TEMPLATE_PAGES = 3
"""Pages of one host on which a frame has to occur to count as its template."""

WRAPPED = 10
"""How many times more text a page has than shows outside furniture, for a wrapper to be at fault."""

# Tokens of HTML: comments, declarations, and tags with quoted attribute values.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose contents are not markup up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
HIDDEN = RAW | frozenset("template svg math canvas object audio video head".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
GROUPS = frozenset(
    "div section nav aside header footer form ul ol dl table menu figure fieldset details".split()
)
# Elements that HTML itself gives a role outside the text.
FURNITURE = frozenset("nav aside footer form menu dialog button select fieldset".split())
ARTICLE = frozenset("article main".split())
ENDS_PARAGRAPH = GROUPS | ARTICLE | frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre hr address hgroup".split()
)
# An opening tag that ends an open element of its own kind, and what it cannot leave.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Words in class, id or role that mark menus, notices, adverts, comments and the like.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner"
    " nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer masthead header"
    " cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup"
    " login share sharing social related recommended recommendations comment comments reply"
    " replies disqus respond pagination pager toolbar widget search searchbox copyright legal"
    " disclaimer contentinfo complementary".split()
)
# Words that may stand beside those in one name, as in site-footer or related-posts.
PLACES = frozenset(
    "site page top bottom left right main global primary secondary box bar block list section container"
    " wrapper wrap area slot item items link links posts articles stories form thread inner outer content"
    " buttons button icons unit text".split()
)
BESIDE = LABELS | PLACES
HEADERS = frozenset("header masthead".split())


class Element:
    """One element: its label, its place in the tree, and pieces of its own text."""

    __slots__ = ("tag", "mark", "labels", "parent", "children", "parts", "frame", "article")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        named = {
            name.lower(): a or b or c
            for name, a, b, c in (ATTRIBUTE.findall(attributes) if "=" in attributes else ())
        }
        names = " ".join(named.get(name, "") for name in ("class", "id", "role")).lower().split()
        words = [re.findall("[a-z]+", name) for name in names]
        self.mark = f"{tag} {' '.join(sorted(set(chain.from_iterable(words))))}"
        # A name counts as a whole: share-buttons is furniture, share-price is not.
        self.labels = LABELS.intersection(chain.from_iterable(w for w in words if BESIDE.issuperset(w)))
        self.tag, self.parent = tag, parent
        self.children: list[Element] = []
        self.parts: list[str | Element] = []
        self.frame, self.article = 0, tag in ARTICLE or "main" in named.get("role", "").split()
        if "hidden" in attributes.lower().split():
            self.labels = self.labels | {"popup"}

    @property
    def furniture(self) -> bool:
        """Whether the markup marks the element as something beside the text."""
        if self.article or self.tag in ("body", "html"):
            return False
        if self.tag == "header" or (self.labels and self.labels <= HEADERS and self.tag not in FURNITURE):
            return not any(up.article for up in self.above())
        return self.tag in FURNITURE or not LABELS.isdisjoint(self.labels)

    def above(self) -> Iterator[Element]:
        up = self.parent
        while up is not None:
            yield up
            up = up.parent


def parse(page: str) -> Element:
    """The element tree of a page; unclosed and stray tags are mended as browsers do."""
    root = Element("html", "", None)
    top, at = root, 0
    lowered = None

    def add_text(text: str) -> None:
        if text:
            top.parts.append(html.unescape(text) if "&" in text else text)

    while at < len(page):
        found = TOKEN.search(page, at)
        if not found:
            # An unfinished tag at the very end is no text.
            cut = re.search(r"<[a-zA-Z/!?]", page[at:])
            add_text(page[at:][: cut.start()] if cut else page[at:])
            break
        add_text(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag in ("p", "br"):
                top.parts.append("\n")
            node = top
            while node is not root and node.tag != tag:
                if node.tag in ("td", "th", "article") and tag in INLINE:
                    break
                node = node.parent
            if node is not root and node.tag == tag:
                top = node.parent
            continue
        if tag in RAW:
            lowered = page.lower() if lowered is None and not page.islower() else lowered or page
            if len(lowered) != len(page):  # a letter whose small form is longer
                lowered = re.sub("[A-Z]", lambda m: m[0].lower(), page)
            end = lowered.find(f"</{tag}", at)
            at = len(page) if end < 0 else end
            close = page.find(">", at)
            at = len(page) if close < 0 else close + 1
            continue
        if tag in ("html", "body", "head"):
            continue
        if tag in ENDS_PARAGRAPH:
            node = top
            while node is not root and node.tag in INLINE:
                node = node.parent
            if node.tag == "p":
                top = node.parent
        elif tag in SIBLINGS:
            ends, stay = SIBLINGS[tag]
            node = top
            while node is not root and node.tag not in ends and node.tag not in stay:
                node = node.parent
            if node.tag in ends:
                top = node.parent
        if tag in VOID:
            if tag != "wbr":
                top.parts.append("\n")
            continue
        node = Element(tag, found[3] or "", top)
        top.children.append(node)
        top.parts.append(node)
        if not (found[3] or "").endswith("/") or tag not in HIDDEN:
            top = node
    return root


def postorder(root: Element) -> list[Element]:
    """All elements, children before their parents."""
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        order.append(node)
        todo += node.children
    return order[::-1]


def text_size(node: Element) -> int:
    return sum(len(part.strip()) for part in node.parts if isinstance(part, str))


def mark_frames(root: Element) -> Element:
    """Set the frame of every element; return the element that holds the article.

    That is the ``article`` or ``main`` with the most text, or else the deepest
    element that holds most of the text outside links and furniture. If furniture
    holds nearly all text of a page without an article, such as a form around the
    whole page, it is taken for a plain wrapper.
    """
    sizes: dict[int, int] = {}
    whole: dict[int, int] = {}
    shown: dict[int, int] = {}
    order = postorder(root)
    for node in order:
        frames = dict.fromkeys(str(child.frame) for child in node.children)
        named = f"{node.mark}({','.join(frames)})".encode()
        node.frame = int.from_bytes(blake2b(named, digest_size=8).digest(), "big", signed=True)
        own = 0 if node.tag == "a" or node.tag in HIDDEN else text_size(node)
        below = sum(sizes[id(child)] for child in node.children)
        shown[id(node)] = own + below
        sizes[id(node)] = 0 if node.furniture else own + below
        whole[id(node)] = own + sum(whole[id(child)] for child in node.children)
    articles = [node for node in order if node.article and sizes[id(node)]]
    if articles:
        return max(articles, key=lambda node: sizes[id(node)])
    path, visible, plain = [root], sizes[id(root)], set()
    while WRAPPED * visible < whole[id(root)]:
        inner = next((c for c in path[-1].children if 2 * whole[id(c)] > whole[id(root)]), None)
        if inner is None:
            break
        if inner.furniture:
            inner.labels, inner.tag = frozenset(), "div"
            plain.add(id(inner))
            visible += shown[id(inner)]
        path.append(inner)
    gained = 0
    for node in reversed(path):
        sizes[id(node)] = shown[id(node)] + gained
        gained += shown[id(node)] if id(node) in plain else 0
    best = root
    while True:
        inner = [c for c in best.children if 2 * sizes[id(c)] > sizes[id(root)] and c.tag in GROUPS]
        if not inner:
            return best
        best = inner[0]


def add_texts(top: Element) -> None:
    """Add the text of each group in a subtree to its frame.

    Furniture and groups with more text in links than outside keep their frames
    and do not count for the groups around them.
    """
    held: dict[int, tuple[str, int, int]] = {}
    for node in postorder(top):
        held[id(node)] = "", 0, 0
        if node.tag in HIDDEN or node.furniture:
            continue
        pieces, size, linked = [], 0, 0
        for part in node.parts:
            if isinstance(part, str):
                piece, length, links = " ".join(part.split()), len(part.strip()), 0
            else:
                piece, length, links = held[id(part)]
            if piece:
                pieces.append(piece)
            size, linked = size + length, linked + links
        if node.tag == "a":
            linked = size
        if not pieces or (node.tag in GROUPS and 2 * linked > size):
            continue
        text = " ".join(pieces)
        if node.tag in GROUPS or len(text) > 64:
            digest = blake2b(f"{node.frame} {text}".encode("utf-8", "surrogatepass"), digest_size=8).digest()
            text = digest.hex()
            if node.tag in GROUPS:
                node.frame = int.from_bytes(digest, "big", signed=True)
        held[id(node)] = text, size, linked


def text_runs(page: str) -> tuple[list[dict], list[int]]:
    """Text runs of a page in order, and the frames that a template may claim.

    Each run has the frames around it (none for the article's own text) and
    whether the markup calls one of those elements furniture.
    """
    root = parse(page)
    article = mark_frames(root)
    guarded = {id(article), *(id(up) for up in article.above())}
    for up in article.above():
        if up.furniture:  # an article wrapped in oddly named elements is still the article
            up.labels, up.tag = frozenset(), "body"
    runs: list[dict] = []
    seen: dict[int, None] = {}
    todo: list[tuple] = [(root, (), False, False)]
    while todo:
        part, frames, marked, inside = todo.pop()
        if isinstance(part, str):
            if runs and runs[-1]["frames"] == frames and runs[-1]["marked"] == marked:
                runs[-1]["text"].append(part)
            else:
                runs.append({"text": [part], "frames": frames, "marked": marked})
            continue
        if part.tag in HIDDEN:
            continue
        inside = inside or part is article
        if id(part) not in guarded:
            furniture = part.furniture
            marked = marked or furniture
            if part.tag in GROUPS and not (inside or marked or frames):
                add_texts(part)
            if furniture or (part.tag in GROUPS and not inside):
                seen[part.frame] = None
                frames = (*frames, part.frame)
        state = (frames, marked, inside)
        edge = [] if part.tag in INLINE else [("\n", *state)]
        todo += edge + [(x, *state) for x in reversed(part.parts)] + edge
    for run in runs:
        run["text"] = "".join(run["text"])
    return runs, list(seen)


SPACE = re.compile(r"\s+")


def main_texts(
    pages: DataFrame,
    key: str = "page_id",
    host: str = "host",
    page: str = "html",
    text: str = "text",
    template_pages: int = TEMPLATE_PAGES,
) -> DataFrame:
    """``pages`` with the main text of each page in place of its HTML.

    White space is one space, blocks are joined by one space. A null or empty
    page, or one without text, gives an empty string. ``key`` has to be unique;
    a null host is a host of its own.
    """
    run = StructType(
        [
            StructField("text", StringType()),
            StructField("frames", ArrayType(LongType())),
            StructField("marked", BooleanType()),
        ]
    )

    def start():
        def work(texts: pa.Array) -> list[pa.Array]:
            found = [text_runs(source) for source in texts.fill_null("").to_pylist()]
            longs = pa.list_(pa.int64())
            kind = pa.struct([("text", pa.string()), ("frames", longs), ("marked", pa.bool_())])
            return [
                pa.array([runs for runs, _ in found], pa.list_(kind)),
                pa.array([frames for _, frames in found], longs),
            ]

        return work

    parsed = add_text_columns(
        pages, page, {"_runs": ArrayType(run), "_frames": ArrayType(LongType())}, start
    ).drop(page, text)
    seen = parsed.select(key, F.coalesce(host, F.lit("")).alias("_host"), "_frames")
    seen = seen.select(key, "_host", F.explode("_frames").alias("_frame"))
    recurring = (
        seen.groupBy("_host", "_frame")
        .agg(F.count("*").alias("_pages"))
        .where(F.col("_pages") >= template_pages)
        .select("_host", "_frame")
    )
    templates = (
        seen.join(recurring, ["_host", "_frame"])
        .groupBy(key)
        .agg(F.collect_list("_frame").alias("_template"))
    )
    kept = F.filter(
        "_runs",
        lambda r: ~r["marked"]
        & ~F.arrays_overlap(r["frames"], F.coalesce("_template", F.array().cast("array<bigint>"))),
    )
    joined = F.array_join(F.transform(kept, lambda r: r["text"]), " ")
    # (?U) lets \s match every white space of Unicode, no-break spaces included.
    clean = F.trim(F.regexp_replace(joined, r"(?U)[\s]+", " "))
    return (
        parsed.join(templates, key, "left")
        .withColumn(text, clean)
        .drop("_runs", "_frames", "_template")
    )
